"""Top inner products against all pairs, and the early stop."""

import numpy as np
import pandas as pd
import pytest

from draftwise.llm.top_products import best_of, sorted_lists, top_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def plain_top(rows, asked, most):
    found = []
    for own in asked:
        query = np.floor(256 * np.array(rows[own])).astype(np.int64)
        scores = sorted((-int(np.floor(256 * np.array(row)).astype(np.int64) @ query), key) for key, row in rows.items()
                        if key != own and len(row) == len(query))
        found += [(own, rank, key, -score) for rank, (score, key) in enumerate(scores[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(8)
    rows = draw.normal(size=(900, 12)).round(1)
    rows[100:400] = rows[100]
    rows[500] = 0
    found = {i: row.tolist() for i, row in enumerate(rows)}
    return found | {1000 + i: row.tolist() for i, row in enumerate(draw.normal(size=(3, 5)))}


def test_equals_all_pairs(spark, vectors):
    odd = [(2000, None, "x"), (2001, [float("nan")] * 12, "x"), (2002, [1.0, None] * 6, "x"), (2003, [float("inf")] * 12, "x"), (2004, [], "x"), (None, [1.0] * 12, "x")]
    table = spark.createDataFrame([(i, row, "x") for i, row in vectors.items()] + odd, SCHEMA).repartition(6)
    for components in (1 << 20, 2000):
        found = top_products(table, table.where("vec_id % 50 = 0"), block_components=components)
        assert sorted(map(tuple, found.collect())) == plain_top(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert top_products(table.limit(0), table).count() == 0 == top_products(table, table.limit(0)).count()


def test_repeated_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [2.0, 0.0], ""), (2, [2.0, 0.0], "")], SCHEMA)
    found = top_products(table, table.where("vec_id = 1")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 2, 131072), (2, 2, 131072)]


def test_stops_early_where_few_dimensions_count():
    draw = np.random.default_rng(9)
    rows = (draw.normal(size=(20_000, 8)) * [4000, 1000, 20, 20, 20, 20, 20, 20]).astype(np.int64)
    lists = sorted_lists(pd.DataFrame({"id": range(20_000), "vector": list(rows)}))
    for own in range(20):
        ids, scores, scored = best_of(lists, own, rows[own], 5)
        right = np.lexsort((np.arange(20_000), -(rows @ rows[own])))
        assert ids.tolist() == [i for i in right[:6] if i != own][:5] and scored < 12_000
