"""Stability selection on made-up rows with known features, and the single lasso against its optimality conditions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from draftwise.operators.stability import half_limits, lasso, selection_stability


@pytest.fixture(scope="module")
def made_up(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(401, 8)) * [1, 1, 1, 1, 1, 1, 1, 0] + [0, 0, 0, 50, 0, 0, 0, 3]
    y = 2 * x[:, 0] - x[:, 1] + draw.normal(size=401)
    rows = spark.createDataFrame([(f"k{i}", float(t), row.tolist()) for i, (t, row) in enumerate(zip(y, x))], "key string, label double, x array<double>")
    return x, y, rows.select("key", "label", array_to_vector("x").alias("features"))


def test_lasso_is_optimal(made_up):
    x, y, _ = made_up
    rows = np.column_stack([np.ones(len(y)), x, y])
    weights = lasso(rows.T @ rows, 0.1)
    left = y - x @ weights
    slope = x.T @ (left - left.mean()) / len(y)
    assert np.allclose(slope[weights != 0], 0.1 * np.sign(weights[weights != 0]), atol=1e-8)
    assert (np.abs(slope) <= 0.1 + 1e-8).all() and weights[7] == 0


def test_planted_features_survive_and_noise_does_not(spark, made_up):
    names = list("abcdefgh")
    found = {r.feature: r for r in selection_stability(made_up[2].repartition(5), names, 0.15).collect()}
    assert found["a"].share == found["b"].share == 1 and found["a"]["rank"] == 1 and found["b"]["rank"] == 2 and found["h"].share == 0
    assert all(found[f].share < 0.5 for f in "cdefg") and found["a"].mean_coefficient == pytest.approx(1.85, abs=0.15)
    again = {r.feature: r for r in selection_stability(made_up[2].repartition(2), names, 0.15).collect()}
    assert all(again[f].selected == found[f].selected for f in names)
    other = {r.feature: r.share for r in selection_stability(made_up[2], names, 0.15, seed=31).collect()}
    assert all(abs(other[f] - found[f].share) <= 0.3 for f in names)


def test_halves_have_exactly_half_of_the_rows(spark, made_up):
    limits = half_limits(made_up[2], 6, 1)
    sizes = made_up[2].agg(*[F.count_if(F.xxhash64(F.lit(1), F.lit(draw), "key") <= limit) for draw, limit in enumerate(limits)]).first()
    assert list(sizes) == [200] * 6
