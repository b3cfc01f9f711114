"""Connected components by star contraction.

The links are rewritten in alternating passes until every id points straight
at the smallest id it can reach. A *large-star* pass links each id's larger
neighbours to the smallest id around it, a *small-star* pass does the same
for its smaller neighbours (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). A chain of n links is resolved in about log2(n)
passes. Each pass is a grouped minimum, combined before its shuffle, and a
join that adaptive execution can split, so an id that a third of all records
link to costs no single task its whole neighbourhood. The links are
checkpointed after every pass.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftwise.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    around = links.select("node", "near").union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    lowest = around.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("low", "node").alias("low"))
    return around.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("near").alias("low"))
    moved = links.join(lowest, "node").where("near > low").select(F.col("near").alias("node"), F.col("low").alias("near"))
    return moved.union(lowest.select("node", F.col("low").alias("near"))).distinct()


def edge_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``id, component`` for every id that ``edges`` link to another one; component = smallest id reachable.

    Edges with a null end or both ends equal link nothing, so their ids do not
    appear unless another edge has them.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select("near").distinct().select(F.col("near").alias("id"), F.col("near").alias("component"))
    return links.select(F.col("node").alias("id"), F.col("near").alias("component")).union(roots)


def connected_components(records: DataFrame, id_col: str, links: Sequence[Column]) -> DataFrame:
    """``id_col, component`` with component = the smallest id connected to the record.

    Records sharing a value of any of ``links`` (string-valued expressions;
    null links nothing) belong together, transitively. Instead of every pair
    that shares a value, each record is linked to the smallest record with it.
    Records must be unique on ``id_col``.
    """
    members = functools.reduce(DataFrame.union, [
        records.select(F.col(id_col).alias("id"), F.lit(i).alias("attr"), link.cast("string").alias("value"))
        for i, link in enumerate(links)]).where(F.col("value").isNotNull())
    first = members.groupBy("attr", "value").agg(F.min("id").alias("first"))
    found = edge_components(members.join(first, ["attr", "value"]), "id", "first")
    return (records.select(F.col(id_col).alias("id")).distinct().join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("component")))
