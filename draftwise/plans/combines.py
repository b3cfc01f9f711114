"""Combine jobs: height parsing, group imputation, measurement profiles and distributions."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.functions.columns import height_is_wellformed, height_to_inches, nan_to_null
from draftwise.functions.positions import position_group, position_group_sql
from draftwise.operators.features import apply_group_fill, fit_group_fill
from draftwise.operators.reshape import top_k_per_group
from draftwise.session import workspace
from draftwise.sources import store, tables
from draftwise.sources.tables import MEASUREMENTS

ARCHIVE_COLUMNS = [
    "index", "year", "first_name", "last_name", "position", "college", "heightfeet", "heightinches",
    "heightinchestotal", "weight", "forty", "round", "pickround", "picktotal", "wonderlic", "nflgrade",
]


def _nan_null_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def impute_combine_measurements(combines: DataFrame) -> DataFrame:
    """Missing measurements take the position group's mean minus one sample deviation."""
    base = combines.select("entry_id", "pos", position_group("pos").alias("position_group"),
                           *[nan_to_null(m).alias(m) for m in MEASUREMENTS])
    fills = F.broadcast(fit_group_fill(base, "position_group", MEASUREMENTS))  # the groups are a fixed list
    return apply_group_fill(base, fills, "position_group", MEASUREMENTS)


def combine_group_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing combine measurements from position-group statistics; one row per input row."""
    return impute_combine_measurements(tables.combines(spark, data_dir))


COMBINE_GROUP_IMPUTATION_SQL = f"""
WITH b AS (SELECT entry_id, pos, {position_group_sql('pos')} AS position_group,
                  {', '.join(f'{_nan_null_sql(m)} AS {m}' for m in MEASUREMENTS)} FROM combines),
f AS (SELECT position_group,
             {', '.join(f'CASE WHEN count({m}) >= 2 THEN avg({m}) - stddev_samp({m}) END AS {m}_fill'
                        for m in MEASUREMENTS)}
      FROM b WHERE position_group IS NOT NULL GROUP BY position_group)
SELECT entry_id, pos, b.position_group, {', '.join(f'coalesce(b.{m}, f.{m}_fill) AS {m}' for m in MEASUREMENTS)}
FROM b LEFT JOIN f ON b.position_group = f.position_group
"""


def parse_heights(combines: DataFrame) -> DataFrame:
    height = F.col("height")
    return combines.select(
        "entry_id", "height", height_to_inches(height).alias("height_in"),
        (height.isNull() | height_is_wellformed(height)).alias("valid"))


def height_parse_quarantine(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse ``F-I`` heights into inches; rows with malformed height text go to a quarantine table."""
    parsed = parse_heights(tables.combines(spark, data_dir))
    root = quarantine or workspace(spark, "tables", "height_quarantine")
    height = F.col("height")
    bad = tables.combines(spark, data_dir).where(height.isNotNull() & ~height_is_wellformed(height))
    store.replace_table(bad, root)
    return parsed


HEIGHT_PARSE_QUARANTINE_SQL = """
SELECT entry_id, height,
       CASE WHEN regexp_full_match(trim(height), '[0-9]+-[0-9]+')
            THEN TRY_CAST(12 * TRY_CAST(split_part(trim(height), '-', 1) AS BIGINT)
                          + TRY_CAST(split_part(trim(height), '-', 2) AS BIGINT) AS INTEGER) END AS height_in,
       height IS NULL OR regexp_full_match(trim(height), '[0-9]+-[0-9]+') AS valid
FROM combines
"""


def measurement_moments(combines: DataFrame) -> DataFrame:
    """Per (position group, measurement): non-null count, mean and sample deviation.

    Aggregated wide in one pass (one partial aggregate per group), then turned
    long; the long form only ever has groups x 7 rows.
    """
    grouped = (combines.withColumn("position_group", position_group("pos"))
               .where(F.col("position_group").isNotNull())
               .groupBy("position_group"))
    wide = grouped.agg(*[F.struct(F.count(nan_to_null(m)).alias("n"), F.avg(nan_to_null(m)).alias("mean"),
                                  F.stddev_samp(nan_to_null(m)).alias("stddev")).alias(m) for m in MEASUREMENTS])
    long = wide.unpivot(["position_group"], MEASUREMENTS, "measure", "m")
    return long.select("position_group", "measure", "m.n", "m.mean", "m.stddev")


def position_group_measure_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each combine measurement per position group."""
    return measurement_moments(tables.combines(spark, data_dir))


POSITION_GROUP_MEASURE_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT {position_group_sql('pos')} AS position_group, '{m}' AS measure, count({_nan_null_sql(m)}) AS n,
        avg({_nan_null_sql(m)}) AS mean, stddev_samp({_nan_null_sql(m)}) AS stddev
        FROM combines WHERE {position_group_sql('pos')} IS NOT NULL GROUP BY 1"""
    for m in MEASUREMENTS)


def distinct_entries(combines: DataFrame) -> DataFrame:
    """One row per entry_id (rows sharing an entry_id are copies)."""
    return combines.dropDuplicates(["entry_id"])


def fastest_forty_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five fastest forty times of each combine year."""
    timed = (distinct_entries(tables.combines(spark, data_dir))
             .select("year", "entry_id", "player", "pos", nan_to_null("forty").alias("forty"))
             .where(F.col("forty").isNotNull() & F.col("year").isNotNull()))
    top = top_k_per_group(timed, ["year"], [F.asc("forty"), F.asc("entry_id")], 5)
    return top.select("year", "rank", "entry_id", "player", "pos", "forty")


FASTEST_FORTY_TOP5_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM combines),
t AS (SELECT year, entry_id, player, pos, forty,
             CAST(row_number() OVER (PARTITION BY year ORDER BY forty, entry_id) AS INTEGER) AS rank
      FROM e WHERE forty IS NOT NULL AND NOT isnan(forty) AND year IS NOT NULL)
SELECT year, rank, entry_id, player, pos, forty FROM t WHERE rank <= 5
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls per column (NaN counted as null) with the column's type, plus a ``_total`` row.

    One aggregation pass over the table; the result has one row per column.
    """
    types = dict(df.dtypes)
    counts = []
    for name, kind in df.dtypes:
        missing = F.col(name).isNull()
        if kind in ("double", "float"):
            missing = missing | F.isnan(F.col(name))
        counts.append(F.count_if(missing).alias(name))
    wide = df.agg(*counts)
    long = wide.unpivot([], list(types), "column", "nulls")
    type_map = F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in types.items()))
    per_column = long.select("column", type_map[F.col("column")].alias("type"), "nulls")
    total = long.agg(F.lit("_total").alias("column"), F.lit(None).cast("string").alias("type"),
                     F.sum("nulls").alias("nulls"))
    return per_column.unionByName(total)


def combine_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every combine column, and in total."""
    return null_profile(tables.combines(spark, data_dir))


def _combine_null_profile_sql() -> str:
    cols = [("entry_id", "bigint"), ("year", "int"), ("player", "string"), ("pos", "string"),
            ("college", "string"), ("height", "string")] + [(m, "double") for m in MEASUREMENTS] + [("url", "string")]
    parts = []
    for name, kind in cols:
        cond = f"{name} IS NULL" + (f" OR isnan({name})" if kind == "double" else "")
        parts.append(f"SELECT '{name}' AS \"column\", '{kind}' AS type, count(*) FILTER (WHERE {cond}) AS nulls "
                     f"FROM combines")
    body = " UNION ALL ".join(parts)
    return f"WITH p AS ({body}) SELECT * FROM p UNION ALL SELECT '_total', NULL, sum(nulls) FROM p"


COMBINE_NULL_PROFILE_SQL = _combine_null_profile_sql()

MEASUREMENT_PAIRS = list(itertools.combinations(MEASUREMENTS, 2))


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every column pair over rows where both are present (NaN counts as missing).

    All pairs are computed in a single aggregation pass from numerically
    stable co-moments; r is null below two rows or when either side has no
    variance there (no division by zero).
    """
    clean = df.select(*[nan_to_null(c).alias(c) for c in columns])
    aggs = []
    for a, b in itertools.combinations(columns, 2):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
        aggs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.count_if(both).alias("n"),
                             r.alias("r")).alias(f"{a}__{b}"))
    wide = clean.agg(*aggs)
    long = wide.unpivot([], [f"{a}__{b}" for a, b in itertools.combinations(columns, 2)], "pair", "p")
    return long.select("p.a", "p.b", "p.n", F.when(F.col("p.n") >= 2, F.col("p.r")).alias("r"))


def combine_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of combine measurements."""
    return pairwise_correlations(tables.combines(spark, data_dir), MEASUREMENTS)


def _correlations_sql() -> str:
    parts = []
    for a, b in MEASUREMENT_PAIRS:
        parts.append(
            f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
            f"AND stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
            f"AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS r FROM c")
    clean = ", ".join(f"{_nan_null_sql(m)} AS {m}" for m in MEASUREMENTS)
    return f"WITH c AS (SELECT {clean} FROM combines) " + " UNION ALL ".join(parts)


COMBINE_MEASURE_CORRELATIONS_SQL = _correlations_sql()


def strongly_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most strongly (but not perfectly) correlated measurement pairs."""
    corr = combine_measure_correlations(spark, data_dir)
    strong = corr.where((F.abs("r") > 0.5) & (F.abs("r") < 1.0)).select(
        F.concat_ws("-", "a", "b").alias("pair"), "r")
    ranked = strong.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.abs("r")), F.asc("pair"))))
    return ranked.where(F.col("rank") <= 5)


STRONGLY_CORRELATED_PAIRS_SQL = f"""
WITH corr AS ({COMBINE_MEASURE_CORRELATIONS_SQL}),
s AS (SELECT a || '-' || b AS pair, r FROM corr WHERE abs(r) > 0.5 AND abs(r) < 1.0),
ranked AS (SELECT pair, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, pair) AS INTEGER) AS rank FROM s)
SELECT * FROM ranked WHERE rank <= 5
"""


def forty_values(combines: DataFrame) -> DataFrame:
    return combines.select(nan_to_null("forty").alias("v")).where(F.col("v").isNotNull())


def equal_width_histogram(values: DataFrame, bins: int = 8) -> DataFrame:
    """``bins`` equal-width bins over [min, max] of column ``v``, as counts and densities.

    Bin i covers [min + (i-1)w, min + iw); the maximum falls in the last bin.
    With all values equal, w is 1 and everything lands in bin 1. Empty bins are
    reported with zero rows.
    """
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi, n = stats.select("lo").scalar(), stats.select("hi").scalar(), stats.select("n").scalar()
    width = F.when(hi == lo, F.lit(1.0)).otherwise((hi - lo) / bins)
    binned = values.select(F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    spark = values.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    joined = grid.join(counts, on="bin", how="left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return joined.select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
        "rows", F.try_divide(F.col("rows"), n * width).alias("density")).where(n > 0)


def forty_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight equal-width bins of forty-yard times, as densities."""
    return equal_width_histogram(forty_values(tables.combines(spark, data_dir)))


FORTY_HISTOGRAM_SQL = """
WITH v AS (SELECT forty AS v FROM combines WHERE forty IS NOT NULL AND NOT isnan(forty)),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n,
             CASE WHEN max(v) = min(v) THEN 1.0 ELSE (max(v) - min(v)) / 8 END AS w FROM v),
b AS (SELECT CAST(least(floor((v - lo) / w) + 1, 8) AS INTEGER) AS bin FROM v, s),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 9) t(i))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(rows, 0) AS rows,
       coalesce(rows, 0) / (n * w) AS density
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


def gaussian_kde(values: DataFrame, start: float, stop: float, step: float) -> DataFrame:
    """Gaussian kernel density of column ``v`` on the grid start, start+step, ..., stop.

    Bandwidth h = s * n^(-1/5) with s the sample deviation. Values are first
    collapsed to (distinct value, count), which combines map-side; each
    distinct value then contributes to every grid point through a generator,
    and the contributions are summed per grid point.
    """
    points = int(round((stop - start) / step)) + 1
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"))
    n, s = stats.select("n").scalar(), stats.select("s").scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    scale = round(1 / step)
    grid = distinct.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = ((F.lit(round(start * scale)) + F.col("i")) / F.lit(float(scale)))
    kernel = F.exp(-0.5 * F.pow(F.try_divide(x - F.col("v"), h), 2))
    contrib = grid.select(x.alias("x"), (F.col("c") * kernel).alias("k"))
    return contrib.groupBy("x").agg(F.try_divide(F.sum("k"), n * h * math.sqrt(2 * math.pi)).alias("density"))


def forty_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density estimate of forty-yard times on 4.00, 4.01, ..., 6.00."""
    return gaussian_kde(forty_values(tables.combines(spark, data_dir)), 4.0, 6.0, 0.01)


FORTY_DENSITY_SQL = """
WITH v AS (SELECT forty AS v FROM combines WHERE forty IS NOT NULL AND NOT isnan(forty)),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT (400 + i) / 100.0 AS x FROM range(0, 201) t(i))
SELECT g.x, sum(exp(-0.5 * pow((g.x - v.v) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN v CROSS JOIN s GROUP BY g.x, s.n, s.h
"""


def approx_forty_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of forty time per position, in bounded memory.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most rows / accuracy.
    """
    timed = (tables.combines(spark, data_dir).select("pos", nan_to_null("forty").alias("forty"))
             .where(F.col("pos").isNotNull() & F.col("forty").isNotNull()))
    q = F.percentile_approx("forty", [0.5, 0.9], accuracy)
    return (timed.groupBy("pos").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("pos", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def combine_archive_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Copy the older combine archive into a stored table, replacing any earlier version atomically."""
    root = out or workspace(spark, "tables", "combine_archive")
    store.replace_table(tables.combine_entries(spark, data_dir).select(*ARCHIVE_COLUMNS), root)
    return store.read_table(spark, root).select(*ARCHIVE_COLUMNS)


COMBINE_ARCHIVE_LOAD_SQL = f"SELECT {', '.join(ARCHIVE_COLUMNS)} FROM combine_entries"
