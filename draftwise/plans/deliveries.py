"""Career totals kept up to date as game lines are delivered.

A delivery brings new lines, late ones, copies, and restated versions of lines
already counted. So it can't simply be added to the totals. Only players with
a line in the delivery are counted again, from the latest versions of all their
lines; everyone else's totals are taken over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators.fingerprint import chain, content_fingerprint
from draftwise.operators.reshape import sum_exprs
from draftwise.plans.careers import player_lines
from draftwise.plans.game_lines import current_lines_sql, dealt_by, latest_versions
from draftwise.session import workspace
from draftwise.sources import store, tables
from draftwise.sources.tables import FRACTIONAL_STATS, GAME_LINE_COLUMNS, STAT_COLUMNS

TOTAL_COLUMNS = ["games", "last_season", *STAT_COLUMNS]


def counted_totals(current: DataFrame) -> DataFrame:
    """``games``, ``last_season`` and statistic sums per player, from the latest versions of their lines."""
    return current.groupBy("player_code").agg(F.count(F.lit(1)).alias("games"), F.max("year").alias("last_season"),
                                              *sum_exprs(STAT_COLUMNS, FRACTIONAL_STATS))


def first_totals(current: DataFrame) -> DataFrame:
    return counted_totals(current).select("player_code", F.lit("new").alias("change"), *TOTAL_COLUMNS)


def updated_totals(before: DataFrame | None, delivered: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals after a delivery: one row per player, with how they ``change`` the totals ``before`` it.

    ``delivered`` are the delivery's lines, ``lines`` those of all deliveries so far.
    """
    if before is None:
        return first_totals(latest_versions(dealt_by(lines, ["player_code"])))
    players = delivered.select("player_code").distinct()
    # Dealt by player once, for the choice of lines, their versions and the sums. The players are few beside the lines.
    theirs = dealt_by(lines, ["player_code"]).join(players.hint("shuffle_hash"), "player_code", "left_semi")
    counted = counted_totals(latest_versions(theirs))
    change = (F.when(F.col("before").isNull(), "new").when(F.col("before") == F.struct(*TOTAL_COLUMNS), "same").otherwise("changed"))
    counted = counted.join(before.select("player_code", F.struct(*TOTAL_COLUMNS).alias("before")), "player_code", "left")
    others = before.join(players, "player_code", "left_anti").withColumn("change", F.lit("same"))
    return counted.select("player_code", change.alias("change"), *TOTAL_COLUMNS).unionByName(others)


def refresh_totals(spark: SparkSession, deliveries: Sequence[DataFrame], state_root: str) -> DataFrame:
    """Career totals after the last of ``deliveries`` and how it changed them; each is counted once, in order.

    Lines and totals of a delivery are stored under a name made from its
    content and from the deliveries before it. So a delivery that comes again
    finds its own result, and a run that was stopped goes on where it ended.
    """
    name, parts, totals = "", [], None
    for delivery in deliveries:
        name = chain(name, delivery.agg(content_fingerprint(GAME_LINE_COLUMNS)).first()[0])
        delivered = store.made_once(spark, f"{state_root}/{name}/lines", lambda: latest_versions(dealt_by(delivery, ["player_code"])))
        parts.append(delivered)
        lines = parts[0]
        for part in parts[1:]:
            lines = lines.unionByName(part)
        totals = store.made_once(spark, f"{state_root}/{name}/totals", lambda: (
            first_totals(delivered) if totals is None else updated_totals(totals, delivered, lines)))
    return totals


# The summer after the last full season: what comes later is late or restated.
LAST_DELIVERY = "2013-07-01 00:00:00"


def career_totals_refresh(spark: SparkSession, data_dir: str, cuts: Sequence[str] = (LAST_DELIVERY,), state_root: str | None = None) -> DataFrame:
    """Players' career totals after the lines delivered since the last of ``cuts``, and which of them these changed."""
    root = state_root or workspace(spark, "state", "career_totals", store.input_id(spark, tables.table_path(data_dir, "game_stats")))
    lines = player_lines(tables.game_stats(spark, data_dir))
    starts = [F.lit(True), *(F.col("loaded_at") >= F.to_timestamp(F.lit(cut)) for cut in cuts)]
    ends = [*(F.col("loaded_at") < F.to_timestamp(F.lit(cut)) for cut in cuts), F.lit(True)]
    return refresh_totals(spark, [lines.where(start & end) for start, end in zip(starts, ends)], root)


def _totals_sql(lines: str) -> str:
    sums = ", ".join(f"coalesce(sum({c}), 0){'::DOUBLE' if c in FRACTIONAL_STATS else '::BIGINT'} AS {c}" for c in STAT_COLUMNS)
    return (f"SELECT player_code, count(*) AS games, max(year) AS last_season, {sums} "
            f"FROM ({current_lines_sql(lines)}) GROUP BY player_code")


CAREER_TOTALS_REFRESH_SQL = f"""
WITH old AS ({_totals_sql(f"(SELECT * FROM game_stats WHERE player_code <> 999 AND loaded_at < TIMESTAMP '{LAST_DELIVERY}')")}),
now AS ({_totals_sql("(SELECT * FROM game_stats WHERE player_code <> 999)")})
SELECT now.player_code, CASE WHEN old.player_code IS NULL THEN 'new'
         WHEN {' AND '.join(f'old.{c} = now.{c}' for c in TOTAL_COLUMNS)} THEN 'same' ELSE 'changed' END AS change,
       {', '.join(f'now.{c}' for c in TOTAL_COLUMNS)}
FROM now LEFT JOIN old ON old.player_code = now.player_code
"""
