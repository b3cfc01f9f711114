"""Nearest neighbours, neighbour imputation and identity clusters against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from draftwise.operators.neighbors import approx_knn, build_leaves, exact_knn, nearest
from draftwise.plans import similarity as S
from draftwise.sources import tables


def brute_knn(frame: pd.DataFrame, dims, k):
    out = []
    for _, grp in frame.groupby("position_group"):
        x = grp[dims].to_numpy(dtype=float)
        ids = grp["entry_id"].to_numpy()
        for i in range(len(grp)):
            d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            order = sorted((d[j], ids[j]) for j in range(len(grp)) if j != i)[:k]
            out += [(int(ids[i]), r + 1, int(n), float(dist)) for r, (dist, n) in enumerate(order)]
    return sorted(out)


def close(got, want):
    return len(got) == len(want) and all(a[:3] == b[:3] and math.isclose(a[3], b[3], abs_tol=1e-9)
                                         for a, b in zip(got, want))


@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_similar_prospect_comps_equal_brute_force(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    got = sorted(tuple(r) for r in S.similar_prospect_comps(spark, data_dir).collect())
    z = S.standardized_measurements(tables.combines(spark, data_dir)).toPandas()
    assert close(got, brute_knn(z, S.MEASUREMENTS, 5))


def test_exact_knn_on_piles_of_identical_points(spark):
    # Made-up points: a pile of ten identical points, a few spread ones, one lone group.
    rows = [(i, "a", 1.0, 1.0) for i in range(10)] + [(10, "a", 1.5, 1.0), (11, "a", 9.0, 9.0),
                                                      (12, "a", -3.0, 2.0), (13, "b", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "entry_id long, position_group string, x double, y double")
    got = sorted(tuple(r) for r in exact_knn(df, "entry_id", "position_group", ["x", "y"], 3).collect())
    want = brute_knn(df.toPandas(), ["x", "y"], 3)
    assert close(got, want)


def test_knn_imputation_equals_brute_force(spark, sf001):
    got = {r[0]: tuple(r[1:]) for r in S.knn_combine_imputation(spark, sf001).collect()}
    entries = S.sized_entries(tables.combines(spark, sf001)).toPandas()
    located = entries.dropna(subset=["position_group", "height_in", "weight"])
    neighbours = defaultdict(list)
    for q, _, n, _ in brute_knn(located, ["height_in", "weight"], 5):
        neighbours[q].append(n)
    values = entries.set_index("entry_id")
    for _, row in entries.iterrows():
        want = []
        for c in S.FILLED_BY_NEIGHBORS:
            v = row[c]
            if pd.isna(v):
                xs = [values.loc[n, c] for n in neighbours.get(row.entry_id, []) if not pd.isna(values.loc[n, c])]
                v = float(np.median(xs)) if len(xs) >= 3 else None
            want.append(v)
        for a, b in zip(got[row.entry_id], want):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-9)


@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_identity_clusters_equal_union_find(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    got = {r[0]: (r[1], r[2]) for r in S.prospect_identity_clusters(spark, data_dir).collect()}
    entries = S.distinct_entries(tables.combines(spark, data_dir)).toPandas()
    parent = {i: i for i in entries.entry_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for _, r in entries.iterrows():
        keys = []
        if r.url is not None:
            keys.append(("url", r.url))
        name = None if r.player is None else re.sub(r"\s+", " ", r.player.lower().replace(".", "").strip(" ")).strip()
        if name is not None and r.year is not None and not pd.isna(r.year):
            keys.append(("name", name, r.year))
        for key in keys:
            if key in first:
                a, b = find(r.entry_id), find(first[key])
                parent[max(a, b)] = min(a, b)
            else:
                first[key] = r.entry_id
    comp = {i: find(i) for i in entries.entry_id}
    size = Counter(comp.values())
    assert got == {i: (c, size[c]) for i, c in comp.items()}


def test_hashed_imputation_agrees_with_exact_on_most_cells(spark, sf001):
    raw = {r[0]: tuple(r[4:]) for r in S.sized_entries(tables.combines(spark, sf001)).collect()}
    exact = {r[0]: tuple(r[1:]) for r in S.knn_combine_imputation(spark, sf001).collect()}
    approx = {r[0]: tuple(r[1:]) for r in S.knn_combine_imputation_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    cells = [(a, b) for key in exact for a, b, seen in zip(exact[key], approx[key], raw[key]) if seen is None]
    filled = [(a, b) for a, b in cells if a is not None]
    assert filled and sum(b is not None and math.isclose(a, b) for a, b in filled) / len(filled) >= 0.95
    assert sum(b is None for a, b in filled) <= 0.01 * len(filled)


def test_isolated_points_have_hashed_neighbours_too(spark):
    rows = [(i, "a", float(i), 0.0) for i in range(20)] + [(100, "a", 5000.0, 9.0), (101, "a", -700.0, 800.0), (200, "b", 0.0, 0.0), (201, "b", 1e6, 0.0)]
    points = spark.createDataFrame(rows, "id long, grp string, x double, y double")
    found = approx_knn(points, "id", "grp", ["x", "y"], 3, bucket_length=5.0).toPandas()
    assert found.groupby("id").size().to_dict() == {i: 1 if i >= 200 else 3 for i, *_ in rows}
    assert found[found.id == 100].neighbor_id.tolist() == [19, 18, 17]


def test_groups_cut_into_many_regions_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    spread = draw.normal(size=(1500, 3)).round(1)  # rounded, so that many distances are equal
    spread[:400] = spread[0]
    rows = [(i, "ab"[i % 7 == 0], *map(float, row)) for i, row in enumerate(spread)] + [(5000, "c", 0.0, 0.0, 0.0), (5001, "a", None, 0.0, 0.0), (5002, None, 0.0, 0.0, 0.0)]
    points = spark.createDataFrame(rows, "entry_id long, position_group string, x double, y double, z double").repartition(5)
    want = brute_knn(points.na.drop().toPandas(), ["x", "y", "z"], 5)
    for region_rows in (20, 300, 10_000):
        assert close(sorted(map(tuple, exact_knn(points, "entry_id", "position_group", ["x", "y", "z"], 5, region_rows).collect())), want)


def test_few_points_of_a_group_are_compared():
    points = np.random.default_rng(4).normal(size=(15_000, 7))
    leaves = build_leaves(points, np.arange(15_000))
    distances, ids, compared = nearest(leaves, points[:500], np.full(500, np.inf), 6)
    away = np.sqrt(((points[:500, None] - points[None]) ** 2).sum(-1))
    assert np.allclose(distances, np.sort(away, axis=1)[:, :6]) and (ids[:, 0] == np.arange(500)).all()
    assert compared < 0.1 * away.size
