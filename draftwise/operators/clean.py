"""Cleaning operators: checked column drops and renames, defaults, coalescing, lenient casts, patching.

These keep Spark's own operations but add the checks a pipeline needs:
Spark silently ignores unknown names in ``drop``; here a missing column is an
error, so a renamed source column cannot slip through unnoticed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _require(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, failing on names the frame does not have."""
    _require(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename from a mapping, failing on unknown source names and on resulting duplicates."""
    _require(df, list(mapping))
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming gives duplicate columns: {names}")
    return df.withColumnsRenamed(dict(mapping))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a default (e.g. round 8, pick 0, team 'Unknown')."""
    _require(df, list(defaults))
    return df.na.fill(dict(defaults))


def coalesce_columns(df: DataFrame, target: str, sources: Sequence[str], drop_sources: bool = True) -> DataFrame:
    """``target`` = first non-null of ``sources`` in order, aligned row by row (never by position)."""
    _require(df, sources)
    out = df.withColumn(target, F.coalesce(*[F.col(c) for c in sources]))
    extra = [c for c in sources if c != target]
    return out.drop(*extra) if drop_sources else out


def lenient_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, turning values that do not convert into null instead of failing the job."""
    _require(df, list(types))
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def complete_records(df: DataFrame, id_col: str, required: Sequence[str]) -> DataFrame:
    """Ids of rows whose ``required`` columns are all present."""
    _require(df, [id_col, *required])
    return df.na.drop(how="any", subset=list(required)).select(id_col)


def update_from(base: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of ``base`` with the non-null values of matching ``updates`` rows.

    Adds no rows: base rows without an update keep their values. ``updates``
    must hold at most one row per key.
    """
    _require(base, [key, *columns])
    _require(updates, [key, *columns])
    patch = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = base.join(patch, on=key, how="left")
    return joined.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in base.columns])
