"""Targets by an iterative definition, exact quotas, and a mix that comes near them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import different_documents, mixed_documents
from draftwise.llm.mixing import mix, mix_plan, source_targets, split_quotas, word_count


def reshared(sizes, weights, most):
    """Targets by sharing, stopping at the limit and sharing again."""
    names = sorted(sizes, key=lambda n: (n is None, (n or "").encode()))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while True:
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n for n in free if share[n] > most * sizes[n]}
        if not over:
            return target | share
        for n in over:
            target[n] = most * sizes[n]
            left -= target[n]
        free -= over


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    pick = random.Random(seed)
    sizes = {n: pick.choice([0, 3, 50, 400, 10_000]) for n in ["a", "b", "B", "é", "z9", None, ""]} | {"big": 9_000}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes, (5, 2, 1), 3))


def test_quotas_split_exactly(spark):
    draws = [(s, i) for s, n in (("a", 700), ("b", 200), (None, 61)) for i in range(n)]
    found = split_quotas(spark.createDataFrame(draws, "group string, draw int"), 6, 5).toPandas()
    assert len(found) == 961 and set(found.shard) == set(range(6)) and found.shard.value_counts().between(159, 162).all()
    assert found[found.group == "a"].shard.value_counts().between(95, 138).all()


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    rows = [(i, pick.choice(["x", "x", "x", "y", "z", None]), " w" * int(pick.lognormvariate(4, 1)), "row", i) for i in range(900)]
    rows += [(5_000, "y", "same words here", "row", 0)] * 20 + [(5_001, "z", None, None, None), (None, "z", "", None, None)]
    return (spark.createDataFrame(rows, "doc_id long, source string, text string, row string, block long")
            .withColumn("size", word_count(F.col("text"))))


def test_taken_words_come_near_the_targets(docs):
    plan = mix_plan(docs, "size", shards=5).toPandas()
    assert len(plan) == docs.count() and set(docs.columns) < set(plan.columns)
    plan["taken"] = plan["size"] * plan.mix_shards.str.len()
    assert plan.mix_shards.str.len().max() <= 3
    for _, rows in plan.groupby(plan.source.fillna("none")):
        assert rows.source_size.eq(rows["size"].sum()).all()
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 25
    taken = mix(docs, "size", shards=5).toPandas()
    assert set(taken.columns) == {*docs.columns, "shard"}
    listed = Counter((i, s) for i, shards in zip(plan.doc_id.fillna(-1), plan.mix_shards) for s in shards)
    assert Counter(zip(taken.doc_id.fillna(-1), taken.shard)) == listed
    assert mix(docs, "size", shards=5).toPandas().equals(taken) or Counter(map(str, taken.values)) == Counter(
        map(str, mix(docs, "size", shards=5).toPandas().values))


def test_empty_table_and_words(spark, docs):
    assert mix_plan(docs.limit(0), "size").count() == 0 and mix(docs.limit(0), "size").count() == 0
    rows = spark.createDataFrame([(" a\tb\x0bc d ",), ("",), (None,), (" \n",)], "t string").select(word_count(F.col("t")).alias("n"))
    assert [r.n for r in rows.collect()] == [3, 0, 0, 0]


def test_pipeline_stages_keep_columns_of_any_name(spark, docs):
    named = docs.withColumnsRenamed({"row": "target", "block": "shard"}).withColumn("_document", F.lit("own"))
    for stage in (different_documents, mixed_documents):
        found = stage(spark, named, "")
        assert found.columns == named.columns and found.count() > 0
        assert {r._document for r in found.select("_document").distinct().collect()} == {"own"}
