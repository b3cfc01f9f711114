"""Approximate jobs against exact answers computed here: distinct counts and quantile ranks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from draftwise.functions.columns import nan_to_null, team_of_game
from draftwise.plans import combines, game_lines
from draftwise.sources import tables


@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_distinct_player_estimates_within_tolerance(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    est = {(r.team_code, r.year): r.players_est
           for r in game_lines.approx_team_season_players(spark, data_dir).collect()}
    exact = {(r.team_code, r.year): r.n for r in tables.game_stats(spark, data_dir)
             .groupBy(team_of_game().alias("team_code"), "year")
             .agg(F.count_distinct("player_code").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values: list[float], estimate: float, q: float, slack: float) -> bool:
    """True when some position holding ``estimate`` is within ``slack`` ranks of ceil(q * n)."""
    ordered = sorted(values)
    target = math.ceil(q * len(ordered))
    positions = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


def test_forty_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.pos: r for r in combines.approx_forty_quantiles(spark, sf001).collect()}
    values = {}
    for r in (tables.combines(spark, sf001).select("pos", nan_to_null("forty").alias("forty"))
              .where(F.col("pos").isNotNull() & F.col("forty").isNotNull()).collect()):
        values.setdefault(r.pos, []).append(r.forty)
    assert got.keys() == values.keys()
    for pos, vals in values.items():
        row = got[pos]
        assert row.rows == len(vals)
        slack = max(1.0, 0.01 * len(vals))
        assert _rank_ok(vals, row.p50, 0.5, slack) and _rank_ok(vals, row.p90, 0.9, slack)


def test_rush_yard_percentiles_within_one_percent_of_rank(spark, sf001):
    got = {r.year: r for r in game_lines.approx_rush_yard_percentiles(spark, sf001).collect()}
    values = {}
    for r in (tables.game_stats(spark, sf001).where((F.col("rush_att") > 0) & F.col("rush_yard").isNotNull())
              .select("year", "rush_yard").collect()):
        values.setdefault(r.year, []).append(float(r.rush_yard))
    assert got.keys() == values.keys()
    for year, vals in values.items():
        row = got[year]
        slack = max(1.0, 0.01 * len(vals))
        assert row.lines == len(vals)
        assert all(_rank_ok(vals, est, q, slack) for est, q in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)])
