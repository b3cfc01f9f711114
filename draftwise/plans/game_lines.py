"""Game-line jobs: ingest, version resolution, validation, lateness and team roll-ups.

A game line is one delivery of a player's statistics for one game. Lines can
arrive again as copies, be restated later with changed numbers, or arrive
late; these jobs resolve, check and summarise them.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.functions.columns import game_date, team_of_game
from draftwise.operators.reshape import sum_exprs
from draftwise.session import fresh_folder, workspace
from draftwise.sources import store, tables
from draftwise.sources.files import normalize_columns
from draftwise.sources.tables import FRACTIONAL_STATS, GAME_LINE_COLUMNS, STAT_COLUMNS

LINE_KEY = ["player_code", "game_code"]


def ingest_game_lines(lines: DataFrame, target: str) -> str:
    """Write game lines, values unchanged, as a table partitioned by season.

    Fails without writing anything when ``target`` already exists.
    """
    return store.write_new(normalize_columns(lines), target, partition_by=["year"])


def read_ingested_lines(spark: SparkSession, target: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(target).select(*GAME_LINE_COLUMNS)


def game_stats_year_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load raw game lines into a new season-partitioned table and return what was stored."""
    lines = tables.game_stats(spark, data_dir)
    target = target or fresh_folder(spark, "tables", "game_stats_by_year")
    ingest_game_lines(lines, target)
    return read_ingested_lines(spark, target, lines.schema)


GAME_STATS_YEAR_INGEST_SQL = f"SELECT {', '.join(GAME_LINE_COLUMNS)} FROM game_stats"


def dealt_by(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lines`` dealt out by ``keys`` to as many tasks as the session has shuffle partitions.

    The number is given, since a game line is small when compressed and large in
    memory: partitions joined by their compressed size wouldn't fit there.
    """
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per (player_code, game_code): each statistic's largest non-null value in the latest delivery.

    With the latest delivery first, the running maximum at a key's first row
    covers just the rows delivered at the same time.
    """
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(F.desc("loaded_at"))
    newest = [F.max(c).over(latest_first).alias(c) for c in [*STAT_COLUMNS, "year"]]
    found = lines.select(*LINE_KEY, "loaded_at", *newest, F.row_number().over(latest_first).alias("_latest"))
    return found.where(F.col("_latest") == 1).select(*GAME_LINE_COLUMNS)


def resolve_current_lines(lines: DataFrame) -> DataFrame:
    """The latest delivered version of each (player_code, game_code) line.

    Most lines come once, so combining them before the shuffle would only fill
    the memory of the tasks that read them. They are shuffled once, then sorted
    and combined in one pass. Adding older deliveries in any order changes
    nothing, so the rule can be applied to batches and then to their union.
    """
    return latest_versions(dealt_by(lines, LINE_KEY))


def game_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve restated game lines to the latest delivered version per player and game."""
    return resolve_current_lines(tables.game_stats(spark, data_dir))


def current_lines_sql(source: str) -> str:
    picks = ", ".join(f"max({c}) FILTER (WHERE loaded_at = m) AS {c}" for c in [*STAT_COLUMNS, "year"])
    return f"""
WITH t AS (SELECT *, max(loaded_at) OVER (PARTITION BY player_code, game_code) AS m FROM {source})
SELECT player_code, game_code, {', '.join(c for c in STAT_COLUMNS)}, year, loaded_at FROM (
  SELECT player_code, game_code, {picks}, max(loaded_at) AS loaded_at FROM t GROUP BY player_code, game_code)
"""


GAME_LINES_CURRENT_SQL = current_lines_sql("game_stats")


def restatements(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once with different values, with the rushing-yard change.

    Distinct value tuples per key come from a hash ``distinct`` over the
    value columns; deliveries are rolled up per (key, loaded_at) with their
    rushing yards resolved as in ``resolve_current_lines`` (largest non-null),
    then per key. Both sides aggregate partially before their shuffles and
    meet in a join on the key.
    """
    variants = (lines.select(*LINE_KEY, *STAT_COLUMNS, "year").distinct()
                .groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_variants"))
                .where(F.col("_variants") >= 2))
    deliveries = lines.groupBy(*LINE_KEY, "loaded_at").agg(F.max("rush_yard").alias("rush_yard"))
    per_key = deliveries.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.min_by("rush_yard", "loaded_at").alias("first_ry"), F.max_by("rush_yard", "loaded_at").alias("last_ry"))
    return per_key.join(variants, on=LINE_KEY, how="left_semi").select(
        *LINE_KEY, "versions", "first_loaded", "last_loaded",
        (F.col("last_ry").cast("bigint") - F.col("first_ry").cast("bigint")).alias("rush_yard_change"))


def restated_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game lines restated with different values, with the size of each restatement."""
    return restatements(tables.game_stats(spark, data_dir))


RESTATED_GAME_LINES_SQL = f"""
WITH t AS (SELECT *, min(loaded_at) OVER k AS f, max(loaded_at) OVER k AS l FROM game_stats
           WINDOW k AS (PARTITION BY player_code, game_code)),
g AS (SELECT player_code, game_code,
             count(DISTINCT ({', '.join(STAT_COLUMNS)}, year)) AS variants,
             count(DISTINCT loaded_at) AS versions, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
             max(rush_yard) FILTER (WHERE loaded_at = l) AS last_ry,
             max(rush_yard) FILTER (WHERE loaded_at = f) AS first_ry
      FROM t GROUP BY 1, 2)
SELECT player_code, game_code, versions, first_loaded, last_loaded, (last_ry - first_ry)::BIGINT AS rush_yard_change
FROM g WHERE variants >= 2
"""

# Statistics measured in yards may be negative; every other count may not.
COUNT_STATS = [c for c in STAT_COLUMNS if not (c.endswith("yard") or c.endswith("yards"))]


def line_rules() -> list[tuple[str, Column]]:
    """The counting rules, in reporting order, as (name, failing condition)."""
    negative = functools.reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in COUNT_STATS])
    return [
        ("negative", negative),
        ("pass_comp", F.col("pass_comp") > F.col("pass_att")),
        ("field_goal", F.col("field_goal_made") > F.col("field_goal_att")),
        ("extra_point", F.col("off_xp_kick_made") > F.col("off_xp_kick_att")),
        ("touchback", F.col("kickoff_touchback") > F.col("kickoff")),
        ("year", ~F.col("year").between(2005, 2013)),
    ]


def failed_rules(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Names of the rules a line breaks, in rule order; a comparison with a null never fails."""
    rules = rules if rules is not None else line_rules()
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def check_game_lines(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Check every line in one pass and store the outcome as one table partitioned by ``outcome``.

    ``outcome=clean`` holds the passing lines unchanged (with an empty
    ``reasons``); ``outcome=quarantine`` holds the failing lines with the
    rules they broke. One scan of the input feeds both.
    """
    checked = lines.withColumn("reasons", failed_rules())
    checked = checked.withColumn("outcome", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine"))
    return store.replace_table(checked, root, partition_by=["outcome"])


def read_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean table: passing lines exactly as delivered (partition ``outcome=clean``)."""
    stored = store.read_table(spark, root)
    return stored.where(F.col("outcome") == "clean").select(*GAME_LINE_COLUMNS)


def read_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: failing lines with the names of the rules they broke."""
    stored = store.read_table(spark, root)
    return stored.where(F.col("outcome") == "quarantine").select(*GAME_LINE_COLUMNS, "reasons")


def game_line_validation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine game lines that break basic counting rules; passing lines go to the clean table."""
    root = out or workspace(spark, "tables", "game_line_checks")
    check_game_lines(spark, tables.game_stats(spark, data_dir), root)
    return read_quarantined_lines(spark, root)


def _validation_sql() -> str:
    counts = " OR ".join(f"coalesce({c} < 0, false)" for c in COUNT_STATS)
    arms = [("negative", counts), ("pass_comp", "pass_comp > pass_att"),
            ("field_goal", "field_goal_made > field_goal_att"),
            ("extra_point", "off_xp_kick_made > off_xp_kick_att"),
            ("touchback", "kickoff_touchback > kickoff"), ("year", "NOT (year BETWEEN 2005 AND 2013)")]
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in arms)
    return f"""
WITH r AS (SELECT *, list_filter([{items}], lambda x: x IS NOT NULL) AS reasons FROM game_stats)
SELECT {', '.join(GAME_LINE_COLUMNS)}, reasons FROM r WHERE len(reasons) > 0
"""


GAME_LINE_VALIDATION_SQL = _validation_sql()


def team_totals(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Per (team_code, season): distinct games, lines and rushing, passing and tackling sums.

    Lines are first rolled up per game, then per team and season, which turns
    the distinct-game count into a plain count without expanding the rows.
    """
    measures = ["rush_yard", "pass_yard", "tackle_solo"]
    per_game = (lines.withColumn("team_code", team_of_game())
                .groupBy("team_code", "year", "game_code")
                .agg(F.count(F.lit(1)).alias("lines"), *sum_exprs(measures, FRACTIONAL_STATS)))
    per_team = per_game.groupBy("team_code", "year").agg(
        F.count(F.lit(1)).alias("games"), F.sum("lines").alias("lines"), *[F.sum(m).alias(m) for m in measures])
    names = tables.small_dimension(teams.select("team_code", F.col("name").alias("team_name")))
    return per_team.join(names, on="team_code", how="left").select(
        "team_code", "year", "team_name", "games", "lines", *measures)


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: games, lines and total rushing, passing and solo tackles."""
    return team_totals(tables.game_stats(spark, data_dir), tables.teams(spark, data_dir))


TEAM_SEASON_TOTALS_SQL = """
WITH g AS (SELECT floor(game_code / 100000000)::BIGINT AS team_code, * FROM game_stats)
SELECT g.team_code, year, t.name AS team_name, count(DISTINCT game_code) AS games, count(*) AS lines,
       coalesce(sum(rush_yard), 0)::BIGINT AS rush_yard, coalesce(sum(pass_yard), 0)::BIGINT AS pass_yard,
       coalesce(sum(tackle_solo), 0)::BIGINT AS tackle_solo
FROM g LEFT JOIN teams t ON t.team_code = g.team_code GROUP BY g.team_code, year, t.name
"""

DAY_MICROS = 86_400_000_000


def delivery_delay_micros(loaded_at: str = "loaded_at", game_code: str = "game_code") -> Column:
    return F.unix_micros(F.col(loaded_at)) - F.unix_micros(game_date(game_code))


def late_lines(lines: DataFrame, days: int = 30) -> DataFrame:
    """Per season: lines, lines delivered more than ``days`` after the game, their share, the longest delay."""
    delay = delivery_delay_micros()
    per_year = lines.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(delay > days * DAY_MICROS).alias("late"),
        F.max(delay).alias("_max"))
    return per_year.select("year", "lines", "late", (F.col("late") / F.col("lines")).alias("late_share"),
                           F.floor(F.col("_max") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days"))


def late_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how many game lines arrived more than thirty days after their game."""
    return late_lines(tables.game_stats(spark, data_dir))


LATE_GAME_LINES_SQL = f"""
WITH d AS (SELECT year, epoch_us(loaded_at)
                  - epoch_us(strptime(lpad(CAST(game_code % 100000000 AS VARCHAR), 8, '0'), '%Y%m%d')) AS delay
           FROM game_stats)
SELECT year, count(*) AS lines, count(*) FILTER (WHERE delay > 30 * {DAY_MICROS}) AS late,
       (count(*) FILTER (WHERE delay > 30 * {DAY_MICROS})) / count(*) AS late_share,
       CAST(floor(max(delay) / {DAY_MICROS}) AS INTEGER) AS max_delay_days
FROM d GROUP BY year
"""


def approx_team_season_players(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct players per team and season, estimated with HyperLogLog++ sketches of bounded size."""
    lines = tables.game_stats(spark, data_dir).withColumn("team_code", team_of_game())
    return lines.groupBy("team_code", "year").agg(
        F.approx_count_distinct("player_code", rsd).alias("players_est"))


def approx_rush_yard_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of per-game rushing yards per season over lines with carries."""
    carries = (tables.game_stats(spark, data_dir)
               .where((F.col("rush_att") > 0) & F.col("rush_yard").isNotNull()))
    q = F.percentile_approx(F.col("rush_yard").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (carries.groupBy("year").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("year", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
