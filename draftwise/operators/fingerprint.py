"""Fingerprints of rows, to tell whether what a job has already counted is still the same."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregates rows to one text that depends on their number and values, not on their order.

    Hashes are summed, so repeated rows count. Which values are null is hashed
    as well, since hashing itself passes over nulls.
    """
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return F.concat_ws(":", F.count(F.lit(1)), F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)))


def chain(previous: str, fingerprint: str) -> str:
    """Names a step by its own input and all steps before it."""
    return hashlib.sha256(f"{previous}|{fingerprint}".encode()).hexdigest()[:16]


def chained_groups(rows: DataFrame, group: str) -> list[tuple[object, str]]:
    """Each value of ``group`` in ascending order, with a name for all rows up to it; for columns with few values."""
    found = rows.groupBy(group).agg(content_fingerprint(sorted(rows.columns)).alias("fingerprint")).orderBy(group).collect()
    steps, name = [], ""
    for row in found:
        name = chain(name, f"{row[group]}={row['fingerprint']}")
        steps.append((row[group], name))
    return steps
