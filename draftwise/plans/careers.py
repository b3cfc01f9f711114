"""College career jobs: season and career totals, roster demographics, leaders and stints.

Game lines are the large input. Every roll-up here is a hash aggregation on the
player (and season) key with map-side partial aggregation, so the team lines
under player_code 999 -- a tenth of all rows on one key -- are combined in the
map tasks rather than in one reducer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.functions.positions import class_rank
from draftwise.operators.fingerprint import chained_groups
from draftwise.operators.reshape import first_row_by, sum_columns, sum_exprs, top_k_per_group
from draftwise.session import workspace
from draftwise.sources import store, tables
from draftwise.sources.tables import FRACTIONAL_STATS, STAT_COLUMNS, TEAM_LINE_PLAYER

DEMOGRAPHIC_COLUMNS = [
    "player_code", "first_name", "last_name", "class", "position", "height", "weight", "home_town",
    "home_state", "home_country", "last_school", "year", "team_name", "conference",
]


def season_totals(lines: DataFrame, columns=STAT_COLUMNS) -> DataFrame:
    """Per (player_code, year): each statistic summed over the season's lines (all-null gives 0)."""
    return sum_columns(lines, ["player_code", "year"], columns, FRACTIONAL_STATS)


def season_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-game statistic summed for each player and season, team lines included."""
    return season_totals(tables.game_stats(spark, data_dir))


SEASON_PLAYER_TOTALS_SQL = (
    "SELECT player_code, year, "
    + ", ".join(f"coalesce(sum({c}), 0){'::DOUBLE' if c in FRACTIONAL_STATS else '::BIGINT'} AS {c}"
                for c in STAT_COLUMNS)
    + " FROM game_stats GROUP BY player_code, year")


def career_totals(lines: DataFrame) -> DataFrame:
    """Per player: each statistic summed over all lines and the last season played, in one pass."""
    return lines.groupBy("player_code").agg(F.max("year").alias("year"),
                                            *sum_exprs(STAT_COLUMNS, FRACTIONAL_STATS))


def _fold(state: DataFrame | None, season: DataFrame) -> DataFrame:
    """Add one season's per-player totals to the stored totals; year becomes the latest season seen."""
    if state is None:
        return season.select("player_code", "year", *STAT_COLUMNS)
    merged = state.unionByName(season.select("player_code", "year", *STAT_COLUMNS))
    aggs = [F.max("year").alias("year")]
    aggs += [F.sum(c).alias(c) for c in STAT_COLUMNS]
    return merged.groupBy("player_code").agg(*aggs).select("player_code", "year", *STAT_COLUMNS)


def _stored_season_totals(spark: SparkSession, lines: DataFrame, state_root: str) -> DataFrame:
    """Per (player, season) totals from one scan of the lines, stored by season for this run."""
    path = f"{state_root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}/season_totals"
    totals = season_totals(lines)
    store.write_new(totals, path, partition_by=["year"])
    return spark.read.schema(totals.schema).parquet(path)


def fold_careers(spark: SparkSession, lines: DataFrame, state_root: str) -> DataFrame:
    """Fold season totals into stored career totals, one season at a time, in ascending order.

    The totals after a season are stored under a name made from the content of
    that season and of all before it. A later run takes up the last season
    whose name still holds, whether the run before was stopped or new seasons
    were added, and folds from the first changed season on when late lines have
    arrived or the table was replaced. So nothing is counted twice or missed.

    Season totals come from a single scan of the seasons to fold and are stored
    by season, so each fold reads one season's partition plus the previous
    totals. Reading each fold back from storage keeps the plan short however
    many seasons there are.
    """
    seasons = [(year, f"{state_root.rstrip('/')}/season-{year:04d}-{name}") for year, name in chained_groups(lines, "year")]
    folded = [at for at, (_, root) in enumerate(seasons, start=1) if store.current_snapshot(spark, root)]
    first = max(folded, default=0)
    state = store.read_table(spark, seasons[first - 1][1]) if first else None
    if first < len(seasons):
        totals = _stored_season_totals(spark, lines.where(F.col("year") >= seasons[first][0]), state_root)
        for year, root in seasons[first:]:
            store.replace_table(_fold(state, totals.where(F.col("year") == year)), root)
            state = store.read_table(spark, root)
    if state is None:
        return career_totals(lines.where(F.lit(False)))
    return state.select("player_code", "year", *STAT_COLUMNS)


def career_stat_fold(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Career totals per player, folded season by season; a later call for the same table folds only what has changed."""
    root = state_root or workspace(spark, "state", "career_fold", store.input_id(spark, tables.table_path(data_dir, "game_stats")))
    return fold_careers(spark, tables.game_stats(spark, data_dir), root)


CAREER_STAT_FOLD_SQL = (
    "SELECT player_code, max(year) AS year, "
    + ", ".join(f"coalesce(sum({c}), 0){'::DOUBLE' if c in FRACTIONAL_STATS else '::BIGINT'} AS {c}"
                for c in STAT_COLUMNS)
    + " FROM game_stats GROUP BY player_code")


def latest_demographics(rosters: DataFrame, teams: DataFrame, conferences: DataFrame) -> DataFrame:
    """One row per player from their most senior roster season (latest year on ties).

    The pick is a per-player ``max(struct(rank, year, ...))``, aggregated
    partially before the shuffle. Teams and conferences are fixed dimensions
    of at most a few hundred rows, broadcast once a count confirms it.
    """
    cols = ["team_code", "first_name", "last_name", "class", "position", "height", "weight", "home_town",
            "home_state", "home_country", "last_school", "year"]
    ranked = rosters.withColumn("_rank", class_rank("class"))
    kept = first_row_by(ranked, ["player_code"], [F.col("_rank"), F.col("year")], cols, largest=True)
    team = tables.small_dimension(
        teams.select("team_code", F.col("name").alias("team_name"), "conference_code"))
    conf = tables.small_dimension(conferences.select("conference_code", F.col("name").alias("conference")))
    return (kept.join(team, on="team_code", how="left").join(conf, on="conference_code", how="left")
            .select(*DEMOGRAPHIC_COLUMNS))


def load_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_demographics(tables.rosters(spark, data_dir), tables.teams(spark, data_dir),
                               tables.conferences(spark, data_dir))


def roster_latest_demographics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latest demographics per college player, stored as the player demographics table."""
    root = out or workspace(spark, "tables", "player_demographics")
    store.replace_table(load_demographics(spark, data_dir), root)
    return store.read_table(spark, root).select(*DEMOGRAPHIC_COLUMNS)


PROFILE_COLUMNS = [c for c in DEMOGRAPHIC_COLUMNS if c != "year"] + ["roster_year", "last_season", *STAT_COLUMNS]


def build_career_profiles(careers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Career totals joined to each player's latest demographics (players with both only)."""
    d = demographics.withColumnRenamed("year", "roster_year")
    c = careers.withColumnRenamed("year", "last_season")
    return d.join(c, on="player_code", how="inner").select(*PROFILE_COLUMNS)


def load_career_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_career_profiles(career_totals(tables.game_stats(spark, data_dir)),
                                 load_demographics(spark, data_dir))


def career_profile_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Career totals with latest demographics, team and conference, stored as the combined career table."""
    root = out or workspace(spark, "tables", "player_stats_combined")
    store.replace_table(load_career_profiles(spark, data_dir), root)
    return store.read_table(spark, root).select(*PROFILE_COLUMNS)


def home_state_talent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home state: profiled players and their mean career rushing and receiving yards."""
    return load_career_profiles(spark, data_dir).groupBy("home_state").agg(
        F.count(F.lit(1)).alias("players"), F.avg("rush_yard").alias("mean_rush_yard"),
        F.avg("rec_yards").alias("mean_rec_yards"))


RATIOS = {
    "completion_pct": ("pass_comp", "pass_att"),
    "field_goal_pct": ("field_goal_made", "field_goal_att"),
    "extra_point_pct": ("off_xp_kick_made", "off_xp_kick_att"),
    "yards_per_carry": ("rush_yard", "rush_att"),
    "yards_per_catch": ("rec_yards", "rec"),
    "passing_ypc": ("pass_yard", "pass_comp"),
}


def ratio_columns() -> dict[str, Column]:
    """Efficiency ratios by name; a zero or null denominator gives null."""
    return {name: F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
            for name, (num, den) in RATIOS.items()}


def ratio_features(totals: DataFrame) -> DataFrame:
    """Each player's efficiency ratios from career totals."""
    return totals.select("player_code", "year", *[ratio.alias(name) for name, ratio in ratio_columns().items()])


def career_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion, kicking and per-touch efficiency ratios from career totals."""
    return ratio_features(career_totals(tables.game_stats(spark, data_dir)))


CAREER_RATIO_FEATURES_SQL = (
    f"WITH t AS ({CAREER_STAT_FOLD_SQL}) SELECT player_code, year, "
    + ", ".join(f"CASE WHEN {den} = 0 THEN NULL ELSE {num}::DOUBLE / {den} END AS {name}"
                for name, (num, den) in RATIOS.items())
    + " FROM t")


def player_lines(lines: DataFrame) -> DataFrame:
    """Game lines attributed to a player (team lines removed)."""
    return lines.where(F.col("player_code") != TEAM_LINE_PLAYER)


def conference_rushing_leaders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top rushers by season rushing yards in each conference and season."""
    rush = season_totals(player_lines(tables.game_stats(spark, data_dir)), ["rush_yard"])
    team_of = (tables.rosters(spark, data_dir).groupBy("player_code", "year")
               .agg(F.max("team_code").alias("team_code")))
    teams = tables.small_dimension(tables.teams(spark, data_dir).select("team_code", "conference_code"))
    confs = tables.small_dimension(tables.conferences(spark, data_dir).select("conference_code",
                                                                   F.col("name").alias("conference")))
    placed = rush.join(team_of, on=["player_code", "year"]).join(teams, on="team_code").join(confs, "conference_code")
    top = top_k_per_group(placed, ["conference", "year"], [F.desc("rush_yard"), F.asc("player_code")], k)
    return top.select("conference", "year", "rank", "player_code", "team_code", "rush_yard")


CONFERENCE_RUSHING_LEADERS_SQL = """
WITH s AS (SELECT player_code, year, coalesce(sum(rush_yard), 0)::BIGINT AS rush_yard FROM game_stats
           WHERE player_code <> 999 GROUP BY 1, 2),
t AS (SELECT player_code, year, max(team_code) AS team_code FROM rosters GROUP BY 1, 2),
p AS (SELECT c.name AS conference, s.year, s.player_code, t.team_code, s.rush_yard FROM s
      JOIN t ON s.player_code = t.player_code AND s.year = t.year
      JOIN teams tm ON tm.team_code = t.team_code JOIN conferences c ON c.conference_code = tm.conference_code),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY conference, year ORDER BY rush_yard DESC, player_code)
                     AS INTEGER) AS rank FROM p)
SELECT conference, year, rank, player_code, team_code, rush_yard FROM r WHERE rank <= 3
"""


def season_passing_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Players with the most passing yards each season, by dense rank (ties share a rank)."""
    passing = season_totals(player_lines(tables.game_stats(spark, data_dir)), ["pass_yard"])
    passing = passing.where(F.col("pass_yard") != 0)
    top = top_k_per_group(passing, ["year"], [F.desc("pass_yard")], k, dense=True)
    return top.select("year", "player_code", "pass_yard", "rank")


SEASON_PASSING_LEADERS_SQL = """
WITH s AS (SELECT player_code, year, coalesce(sum(pass_yard), 0)::BIGINT AS pass_yard FROM game_stats
           WHERE player_code <> 999 GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY pass_yard DESC) AS INTEGER) AS rank
      FROM s WHERE pass_yard <> 0)
SELECT year, player_code, pass_yard, rank FROM r WHERE rank <= 10
"""


def team_stints(rosters: DataFrame) -> DataFrame:
    """Maximal runs of listed seasons with one team per player (gaps in the years do not break a run).

    The window is per player and ordered by season, so each window partition
    holds one player's seasons only.
    """
    seasons = (rosters.where(F.col("year").isNotNull() & F.col("team_code").isNotNull())
               .groupBy("player_code", "year").agg(F.min("team_code").alias("team_code")))
    w = Window.partitionBy("player_code").orderBy("year")
    starts = seasons.withColumn(
        "_new", F.when(F.lag("team_code").over(w).eqNullSafe(F.col("team_code")), 0).otherwise(1))
    runs = starts.withColumn("_stint", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("player_code", "_stint").agg(
        F.min("team_code").alias("team_code"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.count(F.lit(1)).alias("seasons")).drop("_stint")


def roster_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's consecutive spells with one team."""
    return team_stints(tables.rosters(spark, data_dir)).select(
        "player_code", "team_code", "first_year", "last_year", "seasons")


ROSTER_TEAM_STINTS_SQL = """
WITH s AS (SELECT player_code, year, min(team_code) AS team_code FROM rosters
           WHERE year IS NOT NULL AND team_code IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, CASE WHEN lag(team_code) OVER (PARTITION BY player_code ORDER BY year) = team_code
                     THEN 0 ELSE 1 END AS new FROM s),
g AS (SELECT *, sum(new) OVER (PARTITION BY player_code ORDER BY year ROWS UNBOUNDED PRECEDING) AS stint FROM n)
SELECT player_code, min(team_code) AS team_code, min(year) AS first_year, max(year) AS last_year,
       count(*) AS seasons FROM g GROUP BY player_code, stint
"""


def teams_missing_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with no conference, or one the conference table does not know."""
    teams = tables.teams(spark, data_dir)
    confs = tables.conferences(spark, data_dir).select("conference_code")
    missing = teams.join(tables.small_dimension(confs), on="conference_code", how="left_anti")
    return missing.select("team_code", "name", "conference_code",
                          F.when(F.col("conference_code").isNull(), "none").otherwise("unknown").alias("problem"))


TEAMS_MISSING_CONFERENCE_SQL = """
SELECT team_code, name, conference_code, CASE WHEN conference_code IS NULL THEN 'none' ELSE 'unknown' END AS problem
FROM teams WHERE conference_code IS NULL OR conference_code NOT IN (SELECT conference_code FROM conferences)
"""


def player_weight_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed weight in each player's first and last roster season, and the gain between them."""
    weighed = tables.rosters(spark, data_dir).where(F.col("weight").isNotNull())
    per_player = weighed.groupBy("player_code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min(F.struct("year", (-F.col("weight")).alias("neg"))).alias("first"),
        F.max(F.struct("year", "weight")).alias("last"))
    first_weight = -F.col("first.neg")
    return per_player.select("player_code", "first_year", "last_year", first_weight.alias("first_weight"),
                             F.col("last.weight").alias("last_weight"),
                             (F.col("last.weight") - first_weight).alias("gain"))


PLAYER_WEIGHT_PROGRESSION_SQL = """
WITH w AS (SELECT * FROM rosters WHERE weight IS NOT NULL),
b AS (SELECT player_code, min(year) AS first_year, max(year) AS last_year FROM w GROUP BY 1),
f AS (SELECT b.player_code, first_year, last_year,
             (SELECT max(weight) FROM w WHERE w.player_code = b.player_code AND w.year = b.first_year) AS first_weight,
             (SELECT max(weight) FROM w WHERE w.player_code = b.player_code AND w.year = b.last_year) AS last_weight
      FROM b)
SELECT player_code, first_year, last_year, first_weight, last_weight, last_weight - first_weight AS gain FROM f
"""


def orphan_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player game lines with no roster row for that player and season, counted per (player, season)."""
    lines = player_lines(tables.game_stats(spark, data_dir)).select("player_code", "year")
    listed = tables.rosters(spark, data_dir).select("player_code", "year").distinct()
    counted = lines.groupBy("player_code", "year").agg(F.count(F.lit(1)).alias("lines"))
    return counted.join(listed, on=["player_code", "year"], how="left_anti")


ORPHAN_GAME_LINES_SQL = """
SELECT g.player_code, g.year, count(*) AS lines FROM game_stats g
WHERE g.player_code <> 999
  AND NOT EXISTS (SELECT 1 FROM rosters r WHERE r.player_code = g.player_code AND r.year = g.year)
GROUP BY 1, 2
"""


_LATEST_ROSTER_SQL = """
ranked AS (SELECT *, CASE class WHEN 'FR' THEN 1 WHEN 'SO' THEN 2 WHEN 'JR' THEN 3 WHEN 'SR' THEN 4 ELSE 0 END AS rk
           FROM rosters),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_code ORDER BY rk DESC, year DESC) AS rn
                          FROM ranked) WHERE rn = 1),
demographics AS (
  SELECT l.player_code, l.first_name, l.last_name, l.class, l.position, l.height, l.weight, l.home_town, l.home_state,
         l.home_country, l.last_school, l.year, t.name AS team_name, c.name AS conference
  FROM latest l LEFT JOIN teams t ON t.team_code = l.team_code
  LEFT JOIN conferences c ON c.conference_code = t.conference_code)
"""

ROSTER_LATEST_DEMOGRAPHICS_SQL = f"WITH {_LATEST_ROSTER_SQL} SELECT * FROM demographics"

_PROFILES_SQL = f"""
{_LATEST_ROSTER_SQL},
careers AS ({CAREER_STAT_FOLD_SQL}),
profiles AS (
  SELECT d.player_code, first_name, last_name, class, position, height, weight, home_town, home_state, home_country,
         last_school, team_name, conference, d.year AS roster_year, c.year AS last_season,
         {', '.join(f'c.{s}' for s in STAT_COLUMNS)}
  FROM demographics d JOIN careers c ON c.player_code = d.player_code)
"""

CAREER_PROFILE_BUILD_SQL = f"WITH {_PROFILES_SQL} SELECT * FROM profiles"

HOME_STATE_TALENT_MAP_SQL = f"""
WITH {_PROFILES_SQL}
SELECT home_state, count(*) AS players, avg(rush_yard) AS mean_rush_yard, avg(rec_yards) AS mean_rec_yards
FROM profiles GROUP BY home_state
"""
