"""Neighbours and near-duplicate groups of embeddings against brute force."""

import numpy as np
import pytest

from draftwise.llm.embedding_dedup import near_vectors
from draftwise.llm.neighbours import nearest_neighbours, visits


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(150, 16))
    rows = np.concatenate([centres + draw.normal(scale=0.05, size=centres.shape) for _ in range(8)]).astype(np.float32)
    rows[40:80] = rows[40]
    data = [(i, row.tolist(), i % 3 if i % 50 else None, "x") for i, row in enumerate(rows)]
    data += [(5000, None, 1, "x"), (5001, [0.0] * 16, 1, "x"), (5002, [float("nan")] * 16, 1, "x"), (5003, [1.0, None] * 8, 1, "x"), (5004, [float("inf")] * 16, 1, "x")]
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, score string"), rows.astype(float)


def test_neighbours(vectors):
    table, rows = vectors
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), sample=400).toPandas()
    hits = 0
    for query in range(0, len(rows), 20):
        own = found[found.query_id == query].sort_values("rank")
        away = np.sqrt(((rows - rows[query]) ** 2).sum(1))
        assert own["rank"].tolist() == list(range(1, 11)) and np.array_equal(own.score, away[own.vec_id])
        away[query] = np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(len(rows)), away))[:10]))
    assert hits / len(found) > 0.9 and set(found.query_id) == set(range(0, len(rows), 20))


def test_neighbours_beside_near_copies(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(1800, 16))
    rows[:600] = rows[0] + draw.normal(scale=1e-4, size=(600, 16))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query in range(600, 1800, 20):
        away = ((rows - rows[query]) ** 2).sum(1)
        away[query] = np.inf
        hits += len(set(found[found.query_id == query].vec_id) & set(away.argsort()[:10]))
    assert (found.groupby("query_id").size() == 10).all() and found.query_id.nunique() == 90 and hits / 600 > 0.9


def test_search_goes_on_until_enough_are_met():
    held = np.array([[1, 0], [0, 12]])
    near = visits(np.array([0.0, 5.0]), np.array([0.0, 4.0]), 1.0, held, 11)
    assert near == {0: [0, 1], 1: [0, 1]} and visits(np.array([0.0, 5.0]), np.array([0.0, 4.0]), 1.0, held, 1) == {0: [0]}


def test_few_or_no_candidates(vectors):
    table = vectors[0].where("vec_id < 4 or vec_id >= 5000")
    assert nearest_neighbours(table, table).groupBy("query_id").count().toPandas()["count"].tolist() == [3] * 4
    assert nearest_neighbours(table.limit(0), table).count() == 0 == nearest_neighbours(table, table.limit(0)).count()


def test_groups(vectors):
    table, rows = vectors
    found = near_vectors(table).toPandas().set_index("vec_id")
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    labels = np.array([i % 3 if i % 50 else -1 - i for i in range(len(rows))])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(near, False)
    right = found.n_links[:len(rows)].sort_index().to_numpy() == near.sum(1)
    assert len(found) == table.count() and right.mean() > 0.99
    group = np.arange(len(rows))
    for _ in range(20):
        group = np.array([min(group[i], *group[row], i) if row.any() else group[i] for i, row in enumerate(near)])
    assert (found.component_id[range(len(rows))].to_numpy() == group).mean() > 0.99
    assert (found.loc[5000:, "n_links"] == 0).all() and (found.loc[5000:, "component_id"] == found.loc[5000:].index).all()
    assert near_vectors(table.limit(0)).count() == 0


def test_links_at_the_limit(spark):
    draw = np.random.default_rng(6)
    for length in (16, 64):
        rows, aside = draw.normal(size=(2, 500, length)) + np.array([1.5, 0])[:, None, None]
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        aside -= (aside * rows).sum(1, keepdims=True) * rows
        others = 0.981 * rows + np.sqrt(1 - 0.981 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        units = np.concatenate([rows, others])
        near = (units @ units.T >= 0.98).sum(1) - 1
        table = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(units)], "vec_id long, embedding array<double>, label int")
        found = near_vectors(table).toPandas().sort_values("vec_id").n_links.to_numpy()
        assert (found <= near).all() and found.sum() >= 0.998 * near.sum(), length


def test_groups_of_one_vector_its_copies_and_other_lengths(spark):
    schema = "vec_id long, embedding array<double>, label int"
    for copies in (1, 3):
        found = near_vectors(spark.createDataFrame([(i, [1.0, 2.0, 3.0], 1) for i in range(copies)], schema)).collect()
        assert sorted(map(tuple, found)) == [(i, copies - 1, 0) for i in range(copies)]
    rows = [(1, [1.0, 2.0], 1), (2, [1.0, 2.001], 1), (3, [1.0, 2.0, 0.0], 1), (4, [1.0, 2.001, 0.0], 1), (5, [3.0], 1), (6, [4.0], 1), (7, [-4.0], 1)]
    found = near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 1, 5), (6, 1, 5), (7, 0, 7)]
