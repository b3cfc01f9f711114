"""Physical-plan checks: no Python in the hot path, no cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from draftwise.plans import careers, combines, drafts, game_lines, prospects
from draftwise.sources import tables

JOBS = [
    prospects.college_tier_assignment, prospects.position_group_draft_summary, prospects.prospect_source_coverage,
    prospects.college_stat_pivot, prospects.draft_value_by_college_conference, prospects.combine_retest_changes,
    combines.combine_group_imputation, combines.position_group_measure_moments, combines.fastest_forty_top5,
    combines.combine_measure_correlations, combines.forty_histogram, combines.forty_density,
    drafts.rare_college_rollup, drafts.position_value_counts, careers.season_player_totals,
    careers.conference_rushing_leaders, careers.season_passing_leaders, careers.roster_team_stints,
    careers.player_weight_progression, careers.orphan_game_lines, careers.home_state_talent_map,
    game_lines.game_lines_current, game_lines.restated_game_lines, game_lines.team_season_totals,
    game_lines.late_game_lines, game_lines.approx_team_season_players,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{operator} in plan of {job.__name__}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    lines = tables.game_stats(spark, sf001).where(F.col("year") == 2008).select("player_code", "rush_yard")
    plan = physical_plan(lines)
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2008)]" in plan
    assert "ReadSchema: struct<player_code:bigint,rush_yard:int,year:int>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = physical_plan(combines.fastest_forty_top5(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_team_lines_are_combined_map_side(spark, sf001):
    plan = physical_plan(careers.season_player_totals(spark, sf001))
    assert "partial_sum" in plan
