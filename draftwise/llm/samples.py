"""Bounded samples to fit a model on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(table: DataFrame, id_col: str, most: int, among: DataFrame | None = None) -> pd.DataFrame:
    """At most ``most`` rows of ``table`` with different ids, chosen by a hash of the id, in the order of the ids.

    ``among`` has the ids to choose from, if not all. Ids are chosen first, so
    no more than the chosen rows leave their tasks. Null ids are never chosen.
    """
    ids, draw = (table if among is None else among).select(id_col).where(F.col(id_col).isNotNull()), F.xxhash64(id_col)
    # Half as many again as needed pass the filter; the limit cuts them to size.
    share = 1.5 * most / max(1, ids.count())
    chosen = ids.where(F.pmod(draw, F.lit(1 << 20)) < share * (1 << 20)).distinct().orderBy(draw, id_col).limit(most)
    found = table.join(F.broadcast(chosen), id_col, "left_semi").dropDuplicates([id_col]).toPandas()
    return found.sort_values(id_col, ignore_index=True)


def text_window(text: Column, key: Column, longest: int) -> Column:
    """A text of up to ``longest`` characters whole, and so many from a longer one, from a place that a hash of the key chooses."""
    start = F.pmod(F.xxhash64(key), F.greatest(F.length(text) - longest, F.lit(0)) + 1) + 1
    return F.substring(text, start.cast("int"), F.lit(longest))
