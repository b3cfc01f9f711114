"""Refreshed career totals: any cut into deliveries, repeated deliveries and stops give the totals of a rebuild."""

from __future__ import annotations

import tempfile

import pytest
from table_checks import spark_rows
from pyspark.sql import functions as F

from draftwise.plans import deliveries as D
from draftwise.plans.careers import player_lines
from draftwise.plans.game_lines import resolve_current_lines
from draftwise.sources import tables


@pytest.fixture(scope="module")
def lines(spark, odd):
    return player_lines(tables.game_stats(spark, odd)).where("year >= 2011").cache()


def test_any_cuts_give_the_same_totals(spark, odd, lines):
    rebuilt = spark_rows(D.updated_totals(None, lines, lines).drop("change"))
    games = resolve_current_lines(lines).groupBy("player_code").count()
    assert sorted(map(tuple, games.collect())) == sorted(row[:2] for row in rebuilt)
    parts = [lines.where(F.pmod(F.xxhash64("game_code", "loaded_at"), F.lit(3)) == part) for part in range(3)]
    root = tempfile.mkdtemp(prefix="draftwise-deliveries-")
    for order in ([0, 1, 2], [2, 0, 1], [0, 1, 2]):
        assert spark_rows(D.refresh_totals(spark, [parts[i] for i in order], root).drop("change")) == rebuilt


def test_a_stop_between_lines_and_totals_changes_nothing(spark, lines, monkeypatch):
    old, new = lines.where("loaded_at < '2012-11-01'"), lines.where("loaded_at >= '2012-11-01'")
    root, right = tempfile.mkdtemp(prefix="draftwise-stop-"), D.updated_totals

    def stopped(before, *rest):
        if before is not None:
            raise RuntimeError("stopped")
        return right(before, *rest)

    monkeypatch.setattr(D, "updated_totals", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        D.refresh_totals(spark, [old, new], root)
    monkeypatch.setattr(D, "updated_totals", right)
    first = spark_rows(D.refresh_totals(spark, [old, new], root))
    assert first == spark_rows(D.refresh_totals(spark, [old, new], tempfile.mkdtemp(prefix="draftwise-whole-")))
    assert {row[1] for row in first} == {"new", "changed", "same"}
    assert first == spark_rows(D.refresh_totals(spark, [old, new], root))


def test_lines_are_shuffled_once_for_versions_and_sums(lines):
    plan = D.updated_totals(None, lines, lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
