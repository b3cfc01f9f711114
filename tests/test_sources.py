"""Stored-table semantics: atomic replacement, create-only writes, CSV round trips and resumable folds."""

from __future__ import annotations

import tempfile

import pytest
from table_checks import assert_matches_sql, spark_rows
from pyspark.sql import functions as F

from draftwise.operators import clean
from draftwise.operators.fingerprint import content_fingerprint
from draftwise.plans import careers, game_lines
from draftwise.sources import store, tables


def test_replace_table_keeps_previous_version_when_a_write_fails(spark):
    root = tempfile.mkdtemp(prefix="draftwise-store-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    store.replace_table(first, root)
    failing = spark.createDataFrame([(3, "c")], "id long, v string").select(
        "id", F.when(F.col("id") == 3, F.raise_error(F.lit("write fails")).cast("string")).alias("v"))
    with pytest.raises(Exception):
        store.replace_table(failing, root)
    assert sorted(tuple(r) for r in store.read_table(spark, root).collect()) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(9, "z")], "id long, v string")
    store.replace_table(second, root)
    assert [tuple(r) for r in store.read_table(spark, root).collect()] == [(9, "z")]


def test_partitioned_ingest_refuses_existing_target(spark, tiny):
    target = f"{tempfile.mkdtemp(prefix='draftwise-ingest-')}/lines"
    lines = tables.game_stats(spark, tiny)
    game_lines.ingest_game_lines(lines, target)
    stored = store.list_children(spark, target)
    assert any(name.startswith("year=") for name in stored)
    with pytest.raises(Exception):
        game_lines.ingest_game_lines(lines, target)
    assert store.list_children(spark, target) == stored
    back = game_lines.read_ingested_lines(spark, target, lines.schema)
    assert spark_rows(back) == spark_rows(lines.select(*tables.GAME_LINE_COLUMNS))


def folded(spark, root):
    return {name for name in store.list_children(spark, root) if name.startswith("season-") and store.current_snapshot(spark, f"{root}/{name}")}


def test_fold_goes_on_after_a_stop_and_folds_changed_seasons_again(spark, sf001):
    root = tempfile.mkdtemp(prefix="draftwise-fold-")
    lines = tables.game_stats(spark, sf001)
    # Lines of 2009 that come in late, and all of the last seasons.
    late = (F.col("year") == 2009) & (F.col("game_code") % 7 == 0) | (F.col("year") > 2010)
    careers.fold_careers(spark, lines.where(~late), root)
    first = folded(spark, root)
    final = careers.fold_careers(spark, lines, root)
    assert_matches_sql(final, sf001, careers.CAREER_STAT_FOLD_SQL)
    added = sorted(name.split("-")[1] for name in folded(spark, root) - first)
    assert added == ["2009", "2010", "2011", "2012", "2013"]
    everything = folded(spark, root)
    assert spark_rows(careers.fold_careers(spark, lines, root)) == spark_rows(final) and folded(spark, root) == everything
    replaced = lines.where((F.col("year") == 2006) & (F.col("player_code") != 999)).withColumn("rush_td", F.lit(1))
    assert spark_rows(careers.fold_careers(spark, replaced, root)) == spark_rows(careers.career_totals(replaced))
    assert careers.fold_careers(spark, lines.limit(0), root).count() == 0


def test_fingerprints_notice_values_copies_and_nulls(spark):
    def mark(rows):
        return spark.createDataFrame(rows, "a int, b int").repartition(3).agg(content_fingerprint(["a", "b"])).first()[0]
    rows = [(1, None), (2, 3), (2, 3)]
    assert mark(rows) == mark(rows[::-1])
    assert len({mark(rows), mark([(None, 1), (2, 3), (2, 3)]), mark(rows[:2]), mark([(1, None), (1, None), (2, 3)]), mark([(1, 2), (3, 2), (2, 3)])}) == 5


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(1, None, "x", "7"), (2, 3, None, "x")], "id long, a int, b string, c string")
    with pytest.raises(ValueError):
        clean.drop_columns(df, ["nope"])
    assert clean.drop_columns(df, ["a"]).columns == ["id", "b", "c"]
    filled = clean.fill_defaults(df, {"a": 8, "b": "Unknown"})
    assert [tuple(r) for r in filled.select("a", "b").collect()] == [(8, "x"), (3, "Unknown")]
    assert [r[0] for r in clean.lenient_cast(df, {"c": "int"}).select("c").collect()] == [7, None]
    merged = clean.coalesce_columns(df.withColumn("b2", F.lit("y")), "b", ["b", "b2"])
    assert [r[0] for r in merged.select("b").collect()] == ["x", "y"]
    assert [r[0] for r in clean.complete_records(df, "id", ["a", "b"]).collect()] == []
    updates = spark.createDataFrame([(2, None, "new", None)], "id long, a int, b string, c string")
    patched = clean.update_from(df, updates, "id", ["a", "b"])
    assert sorted(tuple(r) for r in patched.collect()) == [(1, None, "x", "7"), (2, 3, "new", "x")]
    with pytest.raises(ValueError):
        clean.rename_columns(df, {"a": "b"})
