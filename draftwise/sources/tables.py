"""Readers for the raw prospect tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers only
fix types the jobs rely on; column pruning and filter pushdown are left to the
optimizer, so callers should select and filter on the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 39 per-game statistic columns of a game line, in table order; all are
# integer counts except sack, which comes in halves.
STAT_COLUMNS = [
    "rush_att", "rush_yard", "rush_td", "pass_att", "pass_comp", "pass_yard", "pass_td", "pass_int",
    "rec", "rec_yards", "rec_td", "field_goal_att", "field_goal_made", "off_xp_kick_att",
    "off_xp_kick_made", "tackle_solo", "tackle_assist", "sack", "tackle_for_loss", "int_ret",
    "pass_broken_up", "fumble_forced", "fumble_lost", "punt", "punt_yard", "kickoff_ret",
    "kickoff_ret_yard", "punt_ret", "punt_ret_yard", "int_ret_yard", "tackle_for_loss_yard",
    "sack_yard", "qb_hurry", "kickoff", "kickoff_yard", "kickoff_touchback", "fumble",
    "kick_punt_blocked", "off_2xp_att",
]
FRACTIONAL_STATS = {"sack"}

GAME_LINE_COLUMNS = ["player_code", "game_code", *STAT_COLUMNS, "year", "loaded_at"]

# Combine measurements used by the imputation, correlation and similarity jobs.
MEASUREMENTS = ["weight", "forty", "vertical", "broad", "bench", "threecone", "shuttle"]

# player_code of team / unattributed game lines.
TEAM_LINE_PLAYER = 999

TABLES = [
    "drafts", "combines", "college_stats", "rosters", "game_stats", "combine_entries", "teams", "conferences",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; ``game_stats`` gets its delivery time as a timestamp."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name == "game_stats":
        df = normalize_game_lines(df)
    return df


def normalize_game_lines(df: DataFrame) -> DataFrame:
    """Zone-less delivery times become session timestamps with the same wall clock."""
    if dict(df.dtypes).get("loaded_at") == "timestamp_ntz":
        df = df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    return df


# Largest dimension broadcast to every task; a larger one is joined by shuffle.
BROADCAST_ROW_LIMIT = 100_000


def small_dimension(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when a count shows it has at most ``max_rows`` rows.

    Teams and conferences are fixed-size dimensions; the count makes that a
    checked fact at run time, and a larger table falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drafts")


def combines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "combines")


def college_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "college_stats")


def rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rosters")


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_stats")


def combine_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "combine_entries")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """College teams: a fixed dimension of about 140 rows that does not grow with the data."""
    return read_table(spark, data_dir, "teams")


def conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conferences: a fixed dimension of about a dozen rows."""
    return read_table(spark, data_dir, "conferences")
