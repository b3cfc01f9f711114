"""Roll-ups, keyed dedup, pivots and per-group top-k.

All of these aggregate on their keys with map-side partial aggregation, so a
hot key (a third of all rows on one key) is combined before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sum_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                fractional: Sequence[str] = ()) -> DataFrame:
    """One row per key; each column is its sum, nulls adding nothing and an all-null group giving 0.

    Integer columns sum to bigint, ``fractional`` ones to double.
    """
    return df.groupBy(*keys).agg(*sum_exprs(columns, fractional))


def sum_exprs(columns: Sequence[str], fractional: Sequence[str] = ()) -> list[Column]:
    """The aggregate expressions of ``sum_columns``, for use alongside other aggregates."""
    aggs = []
    for c in columns:
        kind = "double" if c in fractional else "bigint"
        aggs.append(F.coalesce(F.sum(F.col(c).cast(kind)), F.lit(0).cast(kind)).alias(c))
    return aggs


def first_row_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 columns: Sequence[str] | None = None, largest: bool = False) -> DataFrame:
    """One row per key: the row whose ``order`` values are smallest (or largest).

    Written as ``min_by(row, struct(order..., rest...))`` per key, which
    aggregates partially before the shuffle instead of sorting whole groups in
    one task. Every orderable column joins the ordering after ``order``, so ties
    resolve the same way on every run.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    orderable = [c for c in columns if not _has_map(df.schema[c].dataType)]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in orderable])
    row = F.struct(*[F.col(c) for c in columns])
    pick = F.max_by(row, ordering) if largest else F.min_by(row, ordering)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def _has_map(kind: T.DataType) -> bool:
    if isinstance(kind, T.MapType):
        return True
    if isinstance(kind, T.ArrayType):
        return _has_map(kind.elementType)
    if isinstance(kind, T.StructType):
        return any(_has_map(f.dataType) for f in kind.fields)
    return False


def pivot_to_map(df: DataFrame, key: str, name: Column, value: str, map_name: str = "stats") -> DataFrame:
    """Long (key, name, value) rows to one row per key with ``{name: max value}``.

    Names whose values are all null are left out. Entries are sorted by name so
    the map is the same whatever the input order. Each key's map holds at most
    one entry per distinct name, so no group grows with the number of rows.
    """
    per_name = (df.select(F.col(key), name.alias("_name"), F.col(value).alias("_value"))
                .groupBy(key, "_name").agg(F.max("_value").alias("_value"))
                .where(F.col("_value").isNotNull()))
    return per_name.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_name", "_value")))).alias(map_name))


def top_k_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", dense: bool = False) -> DataFrame:
    """Rows ranked 1..k within each group.

    ``row_number`` (or ``dense_rank``) filtered by ``<= k`` lets Spark insert a
    partial group limit before the shuffle, so only k rows per group and map
    task are exchanged even when one group is huge.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    ranker = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_name, ranker.over(window)).where(F.col(rank_name) <= k)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates and padding missing columns with null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
