"""Fitted feature operators: group imputation, tiers, rare-category roll-up, scaling, one-hot.

Fitting produces a small statistics table (one row per group, or one row in
all); applying it joins that table back. Group statistics are aggregated with
partial aggregation, never by sorting a whole group into one task. Global
statistics are attached as scalar subqueries, which Spark evaluates once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.functions.columns import nan_to_null


def group_moments(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per group and column: count of non-null values, mean and sample standard deviation.

    Output is wide: ``group, <c>_n, <c>_mean, <c>_sd`` for each column. The
    deviation is null below two observations.
    """
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"{c}_n"), F.avg(v).alias(f"{c}_mean"), F.stddev_samp(v).alias(f"{c}_sd")]
    return df.groupBy(group).agg(*aggs)


def fit_group_fill(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Fill values per group: mean minus one sample deviation; null under two observations or for a null group."""
    moments = group_moments(df.where(F.col(group).isNotNull()), group, columns)
    fills = [F.when(F.col(f"{c}_n") >= 2, F.col(f"{c}_mean") - F.col(f"{c}_sd")).alias(f"{c}_fill")
             for c in columns]
    return moments.select(group, *fills)


def apply_group_fill(df: DataFrame, fills: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Replace nulls (and NaN) in ``columns`` by the group's fill value; observed values never change.

    ``fills`` has one row per group, so the join is many-to-one. Where the
    groups are a fixed list, mark ``fills`` for broadcast: rows then stay where
    they are and are never gathered by group.
    """
    joined = df.join(fills, on=group, how="left")
    return joined.select(*[F.coalesce(nan_to_null(c), F.col(f"{c}_fill")).alias(c) if c in columns else F.col(c)
                           for c in df.columns])


def quartile_tiers(counts: DataFrame, value: str, tier_name: str = "tier") -> DataFrame:
    """Cut categories into four tiers by the 25th/50th/75th percentiles of ``value`` across them.

    Percentiles interpolate linearly between order statistics. tier = 4 minus
    the number of edges strictly below the value, so 1 is the highest and ties
    share a tier. The edges are one scalar subquery; Spark's exact percentile
    keeps one counter per distinct value, which stays small for counts.
    """
    edges = counts.select(F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75]).alias("e")).scalar()
    v = F.col(value)
    below = sum((F.when(edges[i] < v, 1).otherwise(0) for i in range(3)), F.lit(0))
    return counts.withColumn(tier_name, F.when(v.isNotNull(), (F.lit(4) - below).cast("int")))


def rare_category_labels(counts: DataFrame, category: str, count: str, label: str,
                         mid_label: str = "Mid-sized School", small_label: str = "Small School") -> DataFrame:
    """Label categories by the population z-score of their frequency.

    z >= 2 keeps the category's own name, 0 <= z < 2 gives ``mid_label``,
    anything else (and a zero deviation) gives ``small_label``.
    """
    stats = counts.select(F.avg(count).alias("m"), F.stddev_pop(count).alias("s"))
    mean = stats.select("m").scalar()
    sd = stats.select("s").scalar()
    z = F.try_divide(F.col(count) - mean, sd)
    labelled = (F.when(sd == 0, F.lit(small_label))
                .when(z >= 2, F.col(category))
                .when(z >= 0, F.lit(mid_label))
                .otherwise(F.lit(small_label)))
    return counts.withColumn(label, labelled)


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: mean and sample deviation of each column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    return df.agg(*aggs)


def apply_standardizer(df: DataFrame, params, columns: Sequence[str]) -> DataFrame:
    """z-score each column with fitted parameters; a constant column gives 0.

    ``params`` is the single fitted row (two numbers per column), passed as
    literals so the plan does not carry one subquery per column.
    """
    out = []
    for c in df.columns:
        if c in columns:
            mean, sd = params[f"{c}_mean"], params[f"{c}_sd"]
            if sd is None or sd == 0 or mean is None:
                out.append(F.lit(0.0).alias(c))
            else:
                out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def map_deviations(df: DataFrame, values: str) -> dict[str, float]:
    """Sample deviation of each named value over all rows of ``df``; a row without the name counts as 0."""
    rows = df.count()
    per_name = df.select(F.explode(values).alias("name", "value")).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    absent = F.lit(rows) - F.col("n")
    squares = F.col("n") * F.col("variance") + F.pow("mean", F.lit(2)) * F.col("n") * absent / F.lit(max(1, rows))
    return {r["name"]: r["sd"] for r in per_name.select("name", F.sqrt(squares / F.lit(max(1, rows - 1))).alias("sd")).collect()}


def level_names(levels: Sequence, prefix: str | None = None, drop_first: bool = True) -> dict:
    """The column that ``one_hot`` makes for each level; the first is the baseline when ``drop_first``."""
    return {level: "_".join((f"{prefix}_{level}" if prefix else str(level)).lower().split())
            for level in sorted(levels)[1 if drop_first else 0:]}


def one_hot(df: DataFrame, column: str, levels: Sequence, prefix: str | None = None,
            drop_first: bool = True) -> DataFrame:
    """0/1 columns for the sorted ``levels``; the first level is the baseline when ``drop_first``.

    Null and unseen values give all zeros. Levels are passed in (collected by
    the caller from a bounded vocabulary), so the output schema is explicit.
    """
    cols = [F.coalesce((F.col(column) == F.lit(level)).cast("int"), F.lit(0)).alias(name)
            for level, name in level_names(levels, prefix, drop_first).items()]
    return df.select("*", *cols)
