"""Streaming jobs: whole-table results equal the batch definitions, across micro-batches and restarts."""

from __future__ import annotations

import glob
import tempfile

import pytest
from table_checks import assert_matches_sql
from pyspark.sql import functions as F

from draftwise.plans.careers import CAREER_STAT_FOLD_SQL, career_stat_fold
from draftwise.plans.game_lines import GAME_LINES_CURRENT_SQL
from draftwise.streaming import game_lines as S

RUNS = [
    (S.run_current_upsert, GAME_LINES_CURRENT_SQL),
    (S.run_line_dedup, S.STREAM_GAME_LINE_DEDUP_SQL),
    (S.run_season_totals, S.STREAM_SEASON_TOTALS_LATE_CUTOFF_SQL),
    (S.run_weekly_counts, S.STREAM_WEEKLY_LINE_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def season_files(spark, sf001):
    """The game lines cut into four files by season, written in two rounds by the test."""
    lines = spark.read.parquet(f"{sf001}/game_stats.parquet")
    groups = [[2005, 2006], [2007, 2008], [2009, 2010]]
    parts = [lines.where(F.col("year").isin(*g)) for g in groups]
    parts.append(lines.where(~F.col("year").isin(*[y for g in groups for y in g])))
    return parts


@pytest.mark.parametrize("run, sql", RUNS, ids=[r.__name__ for r, _ in RUNS])
def test_restart_after_new_files_gives_batch_result(spark, sf001, season_files, run, sql, monkeypatch):
    monkeypatch.setattr(S, "FOLD_EVERY", 2)
    source = tempfile.mkdtemp(prefix="draftwise-src-")
    root = tempfile.mkdtemp(prefix="draftwise-stream-")
    pattern = f"{source}/part*/*.parquet"
    for i, part in enumerate(season_files[:2]):
        part.write.parquet(f"{source}/part{i}")
    run(spark, pattern, root, max_files_per_trigger=1)
    for i, part in enumerate(season_files[2:], start=2):
        part.write.parquet(f"{source}/part{i}")
    result = run(spark, pattern, root, max_files_per_trigger=1)
    assert_matches_sql(result, sf001, sql)
    again = run(spark, pattern, root, max_files_per_trigger=1)
    assert again.count() == result.count()


@pytest.mark.parametrize("job, sql", [
    (S.stream_season_totals_late_cutoff, S.STREAM_SEASON_TOTALS_LATE_CUTOFF_SQL),
    (S.stream_game_line_dedup, S.STREAM_GAME_LINE_DEDUP_SQL),
    (S.stream_current_line_upsert, GAME_LINES_CURRENT_SQL),
    (S.stream_weekly_line_counts, S.STREAM_WEEKLY_LINE_COUNTS_SQL),
])
def test_stream_over_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_a_job_called_again_goes_on_from_its_state(spark, odd):
    first = career_stat_fold(spark, odd)
    again = career_stat_fold(spark, odd)
    assert_matches_sql(again, odd, CAREER_STAT_FOLD_SQL)
    assert again.inputFiles() == first.inputFiles()


@pytest.mark.parametrize("run, sql", RUNS, ids=[r.__name__ for r, _ in RUNS])
def test_a_replaced_file_starts_the_stream_anew(spark, odd, season_files, run, sql):
    source, root = tempfile.mkdtemp(prefix="draftwise-src-"), tempfile.mkdtemp(prefix="draftwise-stream-")
    season_files[0].write.mode("overwrite").parquet(f"{source}/lines")
    run(spark, f"{source}/lines", root)
    spark.read.parquet(f"{odd}/game_stats.parquet").write.mode("overwrite").parquet(f"{source}/lines")
    assert_matches_sql(run(spark, f"{source}/lines", root), odd, sql)


def test_line_versions_are_shuffled_once(spark, sf001):
    plan = S.resolve_current_lines(spark.read.parquet(f"{sf001}/game_stats.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_line_dedup_holds_no_state_and_a_repeated_batch_adds_nothing(spark, season_files):
    source, root = tempfile.mkdtemp(prefix="draftwise-src-"), tempfile.mkdtemp(prefix="draftwise-stream-")
    season_files[0].union(season_files[0]).write.parquet(f"{source}/part0")
    stored = S.run_line_dedup(spark, f"{source}/part*/*.parquet", root)
    assert stored.count() == season_files[0].distinct().count()
    assert not glob.glob(f"{root}/state-*/checkpoint/state/*")
    table = glob.glob(f"{root}/state-*/table")[0]
    # A stop after the write and before the checkpoint brings batch 0 again; copies can also come in a later batch.
    for batch in (0, 7):
        S.append_new_lines(table)(season_files[0], batch)
    assert spark.read.parquet(table).count() == stored.count()
