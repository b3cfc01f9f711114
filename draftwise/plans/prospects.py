"""Prospect jobs: merge draft picks, combine results and college statistics into one row per prospect.

A prospect's key is its profile url, else ``player-year``. Combine results are
deduplicated per key (smallest ``entry_id``), college statistics are pivoted
into a ``stats`` map per url, and drafts and combines are full-outer joined on
the key. Everything downstream -- features, tiers, summaries, models -- starts
from that merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.columns import age_band, height_to_inches, nan_to_null, prospect_key
from draftwise.functions.positions import position_group, position_group_sql
from draftwise.operators.features import apply_group_fill, fit_group_fill, quartile_tiers
from draftwise.operators.reshape import first_row_by
from draftwise.session import workspace
from draftwise.sources import store, tables
from draftwise.sources.tables import MEASUREMENTS

STATS_MAP_TYPE = "map<string,double>"

PROSPECT_COLUMNS = [
    "key", "year", "round", "pick", "team", "player", "college", "pos", "age", "combine_participant",
    "height", *MEASUREMENTS, "stats",
]


def clean_stat_name(c="stat"):
    """Statistic names use '_' where the source sometimes writes '.'."""
    return F.replace(F.col(c), F.lit("."), F.lit("_"))


def pivot_college_stats(stats: DataFrame) -> DataFrame:
    """One row per non-null url: ``n_rows`` (all its rows) and ``stats`` {clean name: largest value}.

    Names are cleaned before the maximum, so ``a.b`` and ``a_b`` are one
    statistic. NaN counts as missing. Both aggregations combine map-side; a url's map is bounded by
    the number of distinct statistic names.
    """
    per_name = (stats.where(F.col("url").isNotNull())
                .groupBy("url", clean_stat_name().alias("name"))
                .agg(F.max(nan_to_null("value")).alias("value"), F.count(F.lit(1)).alias("n")))
    entry = F.when(F.col("value").isNotNull(), F.struct(F.col("name"), F.col("value")))
    return per_name.groupBy("url").agg(
        F.sum("n").alias("n_rows"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).cast(STATS_MAP_TYPE).alias("stats"))


def keyed_drafts(drafts: DataFrame) -> DataFrame:
    return drafts.select(prospect_key().alias("key"), "year", "round", "pick", "team", "player", "college",
                         "pos", nan_to_null("age").alias("age"))


def kept_combines(combines: DataFrame) -> DataFrame:
    """One combine row per non-null key (smallest entry_id); rows without a key stay as they are."""
    cols = ["entry_id", "year", "player", "pos", "college", "height", *MEASUREMENTS]
    keyed = combines.select(prospect_key().alias("key"), *cols)
    kept = first_row_by(keyed.where(F.col("key").isNotNull()), ["key"], ["entry_id"], cols)
    return kept.unionByName(keyed.where(F.col("key").isNull()))


def full_outer_on_key(left: DataFrame, right: DataFrame, key: str = "key") -> DataFrame:
    """Full outer join of ``left`` with ``right`` (at most one row per non-null key) on ``key``.

    Columns come back prefixed ``d_`` (left) and ``c_`` (right). Written as a
    left join plus the right rows whose key the left lacks (an anti join
    against the left's distinct keys), because adaptive execution can split a
    skewed key of a left join but not of a full outer join. Null keys never
    match, so their rows stay on their own side.
    """
    lcols = [F.col(c).alias(f"d_{c}") for c in left.columns]
    rcols = [F.col(c).alias(f"c_{c}") for c in right.columns]
    l_side = left.select(*lcols)
    r_side = right.select(*rcols)
    matched = l_side.join(r_side, F.col(f"d_{key}") == F.col(f"c_{key}"), "left")
    left_keys = left.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    only_right = r_side.join(left_keys, F.col(f"c_{key}") == F.col("_k"), "left_anti")
    return matched.unionByName(only_right, allowMissingColumns=True)


def merge_prospects(drafts: DataFrame, combines: DataFrame, stats: DataFrame) -> DataFrame:
    """The merged prospect table: every draft row plus unmatched combine results, with their stats map."""
    d = keyed_drafts(drafts).withColumn("_drafted", F.lit(True))
    c = kept_combines(combines).withColumn("_tested", F.lit(True))
    joined = full_outer_on_key(d, c)
    merged = joined.select(
        F.coalesce("d_key", "c_key").alias("key"),
        F.coalesce("d_year", "c_year").alias("year"),
        F.coalesce("d_round", F.lit(8)).alias("round"),
        F.coalesce("d_pick", F.lit(0)).alias("pick"),
        F.coalesce("d_team", F.lit("Unknown")).alias("team"),
        F.coalesce("d_player", "c_player").alias("player"),
        F.coalesce("d_college", "c_college").alias("college"),
        F.coalesce("d_pos", "c_pos").alias("pos"),
        F.col("d_age").alias("age"),
        F.when(F.col("c__tested"), 1).otherwise(0).alias("combine_participant"),
        F.col("c_height").alias("height"),
        *[nan_to_null(f"c_{m}").alias(m) for m in MEASUREMENTS],
    ).where(F.col("pos").isNotNull())
    pivot = pivot_college_stats(stats).select(F.col("url").alias("key"), "stats")
    with_stats = merged.join(pivot, on="key", how="left")
    return with_stats.select(
        *PROSPECT_COLUMNS[:-1],
        F.coalesce("stats", F.create_map().cast(STATS_MAP_TYPE)).alias("stats"))


def load_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_prospects(tables.drafts(spark, data_dir), tables.combines(spark, data_dir),
                           tables.college_stats(spark, data_dir))


def draft_source_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the three prospect sources and store the result as the prospect table."""
    root = out or workspace(spark, "tables", "prospects")
    store.replace_table(load_prospects(spark, data_dir), root)
    return store.read_table(spark, root)


def college_stat_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """College statistics as one row per prospect page with a map of statistic values."""
    return pivot_college_stats(tables.college_stats(spark, data_dir))


def college_stats_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """College statistic pages whose url appears in neither drafts nor combines."""
    stats = tables.college_stats(spark, data_dir).where(F.col("url").isNotNull())
    known = (tables.drafts(spark, data_dir).select("url")
             .unionByName(tables.combines(spark, data_dir).select("url"))
             .where(F.col("url").isNotNull()))
    return (stats.join(known, on="url", how="left_anti")
            .groupBy("url").agg(F.count(F.lit(1)).alias("rows")))


COLLEGE_STATS_ORPHANS_SQL = """
SELECT url, count(*) AS rows FROM college_stats
WHERE url IS NOT NULL
  AND url NOT IN (SELECT url FROM drafts WHERE url IS NOT NULL
                  UNION SELECT url FROM combines WHERE url IS NOT NULL)
GROUP BY url
"""


def prospect_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prospect keys by source (drafts only, combines only, both) and how many have statistics."""
    d = tables.drafts(spark, data_dir).select(prospect_key().alias("key")).where("key IS NOT NULL").distinct()
    c = tables.combines(spark, data_dir).select(prospect_key().alias("key")).where("key IS NOT NULL").distinct()
    both = (d.withColumn("in_d", F.lit(True))
            .join(c.withColumn("in_c", F.lit(True)), on="key", how="full")
            .select("key", F.when(F.col("in_d") & F.col("in_c"), "both")
                    .when(F.col("in_d"), "draft_only").otherwise("combine_only").alias("source")))
    urls = (tables.college_stats(spark, data_dir).where(F.col("url").isNotNull())
            .select(F.col("url").alias("key")).distinct().withColumn("has_stats", F.lit(1)))
    counts = (both.join(urls, on="key", how="left")
              .groupBy("source")
              .agg(F.count(F.lit(1)).alias("keys"), F.count("has_stats").alias("with_stats")))
    classes = spark.createDataFrame([("draft_only",), ("combine_only",), ("both",)], "source string")
    return (classes.join(counts, on="source", how="left")
            .select("source", F.coalesce("keys", F.lit(0)).alias("keys"),
                    F.coalesce("with_stats", F.lit(0)).alias("with_stats")))


_KEY_SQL = "coalesce(url, player || '-' || CAST(year AS VARCHAR))"

PROSPECT_SOURCE_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY_SQL} AS key FROM drafts WHERE {_KEY_SQL} IS NOT NULL),
c AS (SELECT DISTINCT {_KEY_SQL} AS key FROM combines WHERE {_KEY_SQL} IS NOT NULL),
k AS (SELECT coalesce(d.key, c.key) AS key,
             CASE WHEN d.key IS NOT NULL AND c.key IS NOT NULL THEN 'both'
                  WHEN d.key IS NOT NULL THEN 'draft_only' ELSE 'combine_only' END AS source
      FROM d FULL OUTER JOIN c ON d.key = c.key),
s AS (SELECT DISTINCT url FROM college_stats WHERE url IS NOT NULL),
agg AS (SELECT source, count(*) AS keys, count(s.url) AS with_stats
        FROM k LEFT JOIN s ON k.key = s.url GROUP BY source),
classes AS (SELECT * FROM (VALUES ('draft_only'), ('combine_only'), ('both')) t(source))
SELECT classes.source, coalesce(keys, 0) AS keys, coalesce(with_stats, 0) AS with_stats
FROM classes LEFT JOIN agg ON classes.source = agg.source
"""

# The merged prospect rows in DuckDB SQL, without the stats map; shared by the
# SQL statements of the jobs that start from the merge.
MERGED_PROSPECTS_SQL = f"""
d AS (SELECT {_KEY_SQL} AS key, year, round, pick, team, player, college, pos,
             CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM drafts),
c0 AS (SELECT {_KEY_SQL} AS key, * FROM combines),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY entry_id) AS rn
                     FROM c0 WHERE key IS NOT NULL) WHERE rn = 1
      UNION ALL SELECT *, 1 AS rn FROM c0 WHERE key IS NULL),
m AS (SELECT coalesce(d.key, c.key) AS key, coalesce(d.year, c.year) AS year,
             coalesce(d.round, 8) AS round, coalesce(d.pick, 0) AS pick, coalesce(d.team, 'Unknown') AS team,
             coalesce(d.player, c.player) AS player, coalesce(d.college, c.college) AS college,
             coalesce(d.pos, c.pos) AS pos, d.age,
             CASE WHEN c.entry_id IS NOT NULL THEN 1 ELSE 0 END AS combine_participant, c.height,
             {', '.join(f'CASE WHEN isnan(c.{m}) THEN NULL ELSE c.{m} END AS {m}' for m in MEASUREMENTS)}
      FROM d FULL OUTER JOIN c ON d.key = c.key),
merged AS (SELECT * FROM m WHERE pos IS NOT NULL)
"""


def college_tiers(prospects: DataFrame) -> DataFrame:
    """Per non-null college: drafted prospects (round not 8) and the quartile tier, 1 highest."""
    counts = (prospects.where(F.col("college").isNotNull()).groupBy("college")
              .agg(F.count(F.when(F.col("round") != 8, 1)).alias("draftees")))
    return quartile_tiers(counts, "draftees", "tier")


def college_tier_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleges ranked into four tiers by how many of their merged prospects were drafted."""
    return college_tiers(load_prospects(spark, data_dir))


COLLEGE_TIER_ASSIGNMENT_SQL = f"""
WITH {MERGED_PROSPECTS_SQL},
counts AS (SELECT college, count(*) FILTER (WHERE round <> 8) AS draftees FROM merged
           WHERE college IS NOT NULL GROUP BY college),
edges AS (SELECT quantile_cont(draftees, 0.25) AS e1, quantile_cont(draftees, 0.5) AS e2,
                 quantile_cont(draftees, 0.75) AS e3 FROM counts)
SELECT college, draftees,
       CAST(4 - ((CASE WHEN e1 < draftees THEN 1 ELSE 0 END) + (CASE WHEN e2 < draftees THEN 1 ELSE 0 END)
                 + (CASE WHEN e3 < draftees THEN 1 ELSE 0 END)) AS INTEGER) AS tier
FROM counts, edges
"""


def summarize_by_position_group(prospects: DataFrame) -> DataFrame:
    grouped = prospects.withColumn("position_group", position_group("pos")).groupBy("position_group")
    return grouped.agg(F.count(F.lit(1)).alias("players"),
                       F.avg(F.when(F.col("round") != 8, 1.0).otherwise(0.0)).alias("drafted_share"),
                       F.avg("round").alias("mean_round"))


def position_group_draft_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position group: merged prospects, share drafted and mean round (undrafted count as 8)."""
    return summarize_by_position_group(load_prospects(spark, data_dir))


POSITION_GROUP_DRAFT_SUMMARY_SQL = f"""
WITH {MERGED_PROSPECTS_SQL}
SELECT {position_group_sql('pos')} AS position_group, count(*) AS players,
       avg(CASE WHEN round <> 8 THEN 1.0 ELSE 0.0 END) AS drafted_share, avg(round) AS mean_round
FROM merged GROUP BY 1
"""


def draft_value_by_college_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conference of the college team a prospect's college names: prospects, share drafted, mean round.

    Teams and conferences are fixed dimensions of a few hundred rows at most, so
    they are broadcast once a count confirms their size.
    """
    teams = tables.teams(spark, data_dir).select(F.col("name").alias("college"), "conference_code")
    confs = tables.conferences(spark, data_dir).select("conference_code", F.col("name").alias("conference"))
    prospects = load_prospects(spark, data_dir)
    linked = (prospects.join(tables.small_dimension(teams), on="college", how="inner")
              .join(tables.small_dimension(confs), on="conference_code", how="left"))
    return linked.groupBy("conference").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(F.when(F.col("round") != 8, 1.0).otherwise(0.0)).alias("drafted_share"),
        F.avg("round").alias("mean_round"))


DRAFT_VALUE_BY_COLLEGE_CONFERENCE_SQL = f"""
WITH {MERGED_PROSPECTS_SQL}
SELECT conferences.name AS conference, count(*) AS players,
       avg(CASE WHEN round <> 8 THEN 1.0 ELSE 0.0 END) AS drafted_share, avg(round) AS mean_round
FROM merged JOIN teams ON teams.name = merged.college
LEFT JOIN conferences ON conferences.conference_code = teams.conference_code
GROUP BY 1
"""

FEATURE_FILL_COLUMNS = ["height", *MEASUREMENTS]

FEATURE_COLUMNS = [
    "key", "year", "round", "pick", "team", "player", "college", "pos", "age", "combine_participant",
    "height", *MEASUREMENTS, "stats", "position_group", "college_tier",
]


def build_features(prospects: DataFrame) -> DataFrame:
    """Model features for merged prospects.

    Height text becomes inches, the position its group, age its band, and the
    college its tier. Missing height and measurements take their position
    group's mean minus one sample deviation (fitted over the merged rows).
    Rows still missing any value (stats aside) are dropped.
    """
    tiers = college_tiers(prospects).select("college", F.col("tier").alias("college_tier"))
    base = (prospects.withColumn("height", height_to_inches("height").cast("double"))
            .withColumn("age", age_band("age"))
            .withColumn("position_group", position_group("pos"))
            .join(tiers, on="college", how="left"))
    fills = F.broadcast(fit_group_fill(base, "position_group", FEATURE_FILL_COLUMNS))  # the groups are a fixed list
    filled = apply_group_fill(base, fills, "position_group", FEATURE_FILL_COLUMNS)
    required = [c for c in FEATURE_COLUMNS if c != "stats"]
    return filled.select(*FEATURE_COLUMNS).na.drop(how="any", subset=required)


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(load_prospects(spark, data_dir))


def prospect_feature_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the prospect feature table and store it."""
    root = out or workspace(spark, "tables", "prospect_features")
    store.replace_table(load_features(spark, data_dir), root)
    return store.read_table(spark, root)


def combine_retest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospects tested more than once, with the change in forty time from first to last test."""
    entries = (tables.combines(spark, data_dir)
               .select(prospect_key().alias("key"), "entry_id", nan_to_null("forty").alias("forty"))
               .where(F.col("key").isNotNull()).dropDuplicates(["entry_id"]))
    per_key = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("tests"),
        F.min(F.struct("entry_id", "forty")).alias("first"),
        F.max(F.struct("entry_id", "forty")).alias("last"))
    return per_key.where(F.col("tests") >= 2).select(
        "key", "tests", F.col("first.entry_id").alias("first_id"), F.col("last.entry_id").alias("last_id"),
        (F.col("last.forty") - F.col("first.forty")).alias("forty_change"))


COMBINE_RETEST_CHANGES_SQL = f"""
WITH e AS (SELECT DISTINCT ON (entry_id) entry_id, {_KEY_SQL} AS key,
                  CASE WHEN isnan(forty) THEN NULL ELSE forty END AS forty FROM combines),
g AS (SELECT key, count(*) AS tests, min(entry_id) AS first_id, max(entry_id) AS last_id
      FROM e WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2)
SELECT g.key, g.tests, g.first_id, g.last_id, l.forty - f.forty AS forty_change
FROM g JOIN e f ON f.entry_id = g.first_id JOIN e l ON l.entry_id = g.last_id
"""


def prospect_round_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged prospects per draft round (8 = undrafted) with each round's share: the models' class balance."""
    per_round = load_prospects(spark, data_dir).groupBy("round").agg(F.count(F.lit(1)).alias("prospects"))
    total = per_round.select(F.sum("prospects")).scalar()
    return per_round.select("round", "prospects", (F.col("prospects") / total).alias("share"))


PROSPECT_ROUND_BALANCE_SQL = f"""
WITH {MERGED_PROSPECTS_SQL}
SELECT round, count(*) AS prospects, count(*) / sum(count(*)) OVER () AS share FROM merged GROUP BY round
"""
