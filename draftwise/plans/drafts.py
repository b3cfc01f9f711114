"""Draft pick jobs: age bands, recoded positions, college roll-ups and the stored draft history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.functions.columns import age_band, nan_to_null
from draftwise.functions.positions import corrected_position, position_group, position_group_sql
from draftwise.operators.features import rare_category_labels
from draftwise.operators.reshape import value_counts
from draftwise.session import workspace
from draftwise.sources import store, tables

DRAFT_COLUMNS = ["year", "round", "pick", "team", "player", "college", "pos", "age", "url"]


def prospect_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft picks per age band."""
    return (tables.drafts(spark, data_dir).groupBy(age_band("age").alias("age_bin"))
            .agg(F.count(F.lit(1)).alias("picks")))


PROSPECT_AGE_BINS_SQL = """
SELECT CASE WHEN NOT isnan(age) AND age < 22 THEN 'under_22yo'
            WHEN NOT isnan(age) AND age >= 24 THEN 'over_23yo' ELSE '22-23yo' END AS age_bin,
       count(*) AS picks
FROM drafts GROUP BY 1
"""


def recoded_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks per position after recoding to the corrected scheme (null positions as their own row)."""
    return (tables.drafts(spark, data_dir).groupBy(corrected_position("pos").alias("position"))
            .agg(F.count(F.lit(1)).alias("picks")))


RECODED_POSITION_COUNTS_SQL = """
SELECT CASE WHEN pos IN ('P', 'K', 'LS') THEN 'ST' WHEN pos = 'T' THEN 'OT' WHEN pos = 'G' THEN 'OG'
            WHEN pos = 'S' THEN 'FS' WHEN pos = 'NT' THEN 'DT' ELSE pos END AS position,
       count(*) AS picks
FROM drafts GROUP BY 1
"""


def rollup_rare_colleges(drafts: DataFrame) -> DataFrame:
    """Picks per college class: frequent colleges keep their name, others become size classes."""
    counts = value_counts(drafts, "college", "n")
    labelled = rare_category_labels(counts, "college", "n", "college_class")
    named = labelled.groupBy("college_class").agg(F.sum("n").alias("picks"))
    missing = (drafts.where(F.col("college").isNull())
               .groupBy(F.lit(None).cast("string").alias("college_class"))
               .agg(F.count(F.lit(1)).alias("picks")))
    return named.unionByName(missing)


def rare_college_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace uncommon college names by size classes from the z-score of their frequency."""
    return rollup_rare_colleges(tables.drafts(spark, data_dir))


RARE_COLLEGE_ROLLUP_SQL = """
WITH c AS (SELECT college, count(*) AS n FROM drafts WHERE college IS NOT NULL GROUP BY college),
s AS (SELECT avg(n) AS m, stddev_pop(n) AS sd FROM c),
l AS (SELECT CASE WHEN sd = 0 THEN 'Small School'
                  WHEN (n - m) / sd >= 2 THEN college
                  WHEN (n - m) / sd >= 0 THEN 'Mid-sized School' ELSE 'Small School' END AS college_class, n
      FROM c, s)
SELECT college_class, sum(n) AS picks FROM l GROUP BY 1
UNION ALL
SELECT NULL AS college_class, count(*) AS picks FROM drafts WHERE college IS NULL HAVING count(*) > 0
"""


def draft_age_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round: picks, picks with an age, mean age and its sample deviation."""
    age = nan_to_null("age")
    return tables.drafts(spark, data_dir).groupBy("round").agg(
        F.count(F.lit(1)).alias("picks"), F.count(age).alias("aged"),
        F.avg(age).alias("mean_age"), F.stddev_samp(age).alias("stddev_age"))


DRAFT_AGE_BY_ROUND_SQL = """
WITH d AS (SELECT round, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM drafts)
SELECT round, count(*) AS picks, count(age) AS aged, avg(age) AS mean_age, stddev_samp(age) AS stddev_age
FROM d GROUP BY round
"""


def draft_team_position_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks each pro team spent on each position group, with the first and last year."""
    return (tables.drafts(spark, data_dir)
            .groupBy("team", position_group("pos").alias("position_group"))
            .agg(F.count(F.lit(1)).alias("picks"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))


DRAFT_TEAM_POSITION_MIX_SQL = f"""
SELECT team, {position_group_sql('pos')} AS position_group, count(*) AS picks,
       min(year) AS first_year, max(year) AS last_year
FROM drafts GROUP BY 1, 2
"""


def position_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each draft position code, ranked most frequent first.

    The ranking window runs over the aggregated counts, one row per distinct
    code, never over the picks themselves.
    """
    counts = value_counts(tables.drafts(spark, data_dir), "pos", "picks")
    rank = F.row_number().over(Window.orderBy(F.desc("picks"), F.asc("pos")))
    return counts.select("pos", "picks", rank.alias("rank"))


POSITION_VALUE_COUNTS_SQL = """
SELECT pos, count(*) AS picks, CAST(row_number() OVER (ORDER BY count(*) DESC, pos) AS INTEGER) AS rank
FROM drafts WHERE pos IS NOT NULL GROUP BY pos
"""


def clean_draft_history(drafts: DataFrame) -> DataFrame:
    return drafts.select(*[nan_to_null(c).alias(c) if c == "age" else F.col(c) for c in DRAFT_COLUMNS])


def draft_history_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Copy the draft history into a stored table, replacing any earlier version atomically."""
    root = out or workspace(spark, "tables", "draft_history")
    store.replace_table(clean_draft_history(tables.drafts(spark, data_dir)), root)
    return store.read_table(spark, root).select(*DRAFT_COLUMNS)


DRAFT_HISTORY_LOAD_SQL = """
SELECT year, round, pick, team, player, college, pos, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, url
FROM drafts
"""


def draft_url_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draft year: picks, picks without a profile url, and their share (they fall back to name keys)."""
    return (tables.drafts(spark, data_dir).groupBy("year")
            .agg(F.count(F.lit(1)).alias("picks"), F.count_if(F.col("url").isNull()).alias("without_url"))
            .withColumn("without_url_share", F.col("without_url") / F.col("picks")))


DRAFT_URL_COVERAGE_SQL = """
SELECT year, count(*) AS picks, count(*) FILTER (WHERE url IS NULL) AS without_url,
       (count(*) FILTER (WHERE url IS NULL)) / count(*) AS without_url_share
FROM drafts GROUP BY year
"""
