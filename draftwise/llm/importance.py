"""Importance resampling: drawing the documents that look most like a target collection.

Every run of one to three words is a feature, hashed to one of a fixed number
of buckets. The gain of a bucket is how much commoner it is in the target than
in the documents, as a logarithm; a document's weight is the sum of its
features' gains (Xie et al., 2023). Gumbel noise from a hash of the id turns
"the highest scores" into a draw without replacement by weight.

The cutoff needs no sort of all scores. A quantile sketch brackets it, exact
counts outside the bracket confirm it or widen it, and only the bracket is
sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.text import term_runs
from draftwise.session import checkpoint_root
from draftwise.sources.tables import table_path

BUCKETS = 10_000


def features(text: bytes | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text: its number of words, and the buckets of all features that end there."""
    before = 0
    for words in term_runs(text, overlap=2):
        # The checksum of "a b" goes on from that of "a", so no feature is ever put together.
        spaced = [b" " + word for word in words[1:]]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced, ones))
        threes = list(map(crc32, spaced[1:], twos))
        found = ones[before:] + twos[max(0, before - 1):] + threes
        yield len(words) - before, np.array(found, np.int64) % buckets
        before = min(2, len(words))


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks count for themselves first."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in features(text, buckets):
                    np.add.at(held, found, 1)
        yield pd.DataFrame({"bucket": held.nonzero()[0], "n": held[held > 0]})

    found = (texts.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(counted, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is commoner in the target, one feature added to every bucket."""
    all_docs, all_target, size = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log(float(t + 1) * float(all_docs + size) / (float(s + 1) * float(all_target + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on ``seed`` and the key only."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((draw.cast("long") + 0.5) / float(1 << 32)))).cast("long")


def importance_scores(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                      buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row; a text without words has weight 0."""
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts):
            for words, found in features(text, buckets):
                row += words, len(found), gains.value[found].sum()
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return (docs.select(F.col(id_col).alias("doc_id"), weigh(F.col(text_col).cast("binary")).alias("found"))
            .select("doc_id", "found.*").withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))


def numbered(rows: DataFrame, number: str, *order: Column) -> DataFrame:
    """``rows`` with ``number``: 1, 2, 3 ... in the given order, without bringing them together in one task.

    Sorted parts are stored, and each starts where the parts before it end.
    """
    checkpoint_root(rows.sparkSession)
    # The number of a row within its part stands in the lower 33 bits of this id, the part above them.
    stored = rows.orderBy(*order).checkpoint().withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33).cast("int")
    sizes = stored.groupBy(part.alias("part")).count().toPandas().set_index("part")["count"]
    starts = sizes.reindex(range(sizes.index.max() + 1 if len(sizes) else 1), fill_value=0).cumsum().shift(fill_value=0)
    start = F.get(F.array(*(F.lit(int(n)).cast("long") for n in starts)), part)
    return stored.withColumn(number, start + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_at")


def bracket(scores: DataFrame, take: int, total: int, accuracy: int = 1000) -> tuple[int | None, int | None, int]:
    """Scores ``low`` and ``high`` between which the ``take``-th highest of ``total`` lies, and how many are above ``high``.

    A sketch proposes them. Exact counts of what lies outside decide; where
    they don't hold, the bracket grows until it does. None is an open end.
    """
    place, margin = 1 - take / total, 2 / accuracy
    while True:
        ends = [place - margin if place > margin else None, place + margin if place + margin < 1 else None]
        asked = [end for end in ends if end is not None]
        found = scores.agg(F.percentile_approx("score", asked, accuracy)).first()[0] if asked else []
        low, high = (None if end is None else found[asked.index(end)] for end in ends)
        above = F.lit(False) if high is None else F.col("score") > high
        below = F.lit(False) if low is None else F.col("score") < low
        outside = scores.agg(F.count_if(above).alias("above"), F.count_if(below).alias("below")).first()
        if outside["above"] < take <= total - outside["below"]:
            return low, high, outside["above"]
        margin *= 8


def draw_highest(scored: DataFrame, take: int, accuracy: int = 1000) -> Column:
    """Whether a row of ``scored`` is among the ``take`` with the highest ``score``, ties to the smaller ``doc_id``.

    Rows that equal the last one drawn in both are drawn with it. Read
    ``scored`` from storage: it is scanned several times.
    """
    total = scored.count()
    if not 0 < take <= total:
        return F.lit(take > 0)
    low, high, above = bracket(scored, take, total, accuracy)
    inside = scored.select("score", "doc_id")
    inside = inside if low is None else inside.where(F.col("score") >= low)
    inside = inside if high is None else inside.where(F.col("score") <= high)
    last = numbered(inside, "place", F.desc("score"), F.asc_nulls_last("doc_id")).where(F.col("place") == take - above).first()
    tied = F.lit(True) if last["doc_id"] is None else F.coalesce(F.col("doc_id") <= last["doc_id"], F.lit(False))
    return (F.col("score") > last["score"]) | (F.col("score") == last["score"]) & tied


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, **options) -> DataFrame:
    """The columns of ``importance_scores`` with ``rank``: 1, 2, 3 ... for the drawn rows, null for the others.

    Draws ``percent`` of the rows with at least ``least_words`` words, rounded
    down. Null and empty texts are scored but never drawn. Repeated rows count
    as rows of their own; a null id comes after others with the same score. An
    empty table gives an empty result; with an empty target all weights
    follow from the documents alone.
    """
    checkpoint_root(docs.sparkSession)
    scored = importance_scores(docs, target, **options).checkpoint()
    able = scored.where(F.col("n_words") >= least_words)
    take = percent * able.count() // 100
    drawn = (F.col("n_words") >= least_words) & draw_highest(able, take)
    ranks = numbered(scored.where(drawn), "rank", F.desc("score"), F.asc_nulls_last("doc_id"))
    return (scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
            .unionByName(ranks.withColumn("rank", F.when(F.col("rank") <= take, F.col("rank")))))


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of 5% that resembles the benchmark texts."""
    docs, target = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
