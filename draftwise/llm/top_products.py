"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks that fit a task. A block keeps one list of its
vectors per dimension, sorted by that component. A query reads all lists from
their best ends, scores each vector where it first turns up, and knows that
what it hasn't met is at most as good as the components it has come to,
together. It stops when that bound cannot beat its kth result.

Components are rounded down to integers first, so scores are exact.

How early a query stops depends on the data: a few strong dimensions end it
soon; vectors spread evenly over many dimensions make it read most of a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.sources.tables import table_path

# Components of all vectors in a block: 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 20


class Lists(NamedTuple):
    """A block of vectors and, for each dimension, its rows from the smallest component to the largest."""

    ids: np.ndarray
    vectors: np.ndarray
    order: np.ndarray


def sorted_lists(rows: pd.DataFrame) -> Lists:
    vectors = np.stack(rows["vector"].to_numpy())
    return Lists(rows["id"].to_numpy(), vectors, np.ascontiguousarray(vectors.argsort(axis=0).T))


def best_of(lists: Lists, own: int, query: np.ndarray, most: int, first: int = 64) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the ``most`` best vectors for ``query``, ties to smaller ids, and how many it scored.

    Vectors with the id ``own`` are left out. Each turn reads the lists about five times as deep as the one before.
    """
    count, rising = len(lists.ids), query < 0
    open_rows = lists.ids != own
    ids, scores, depth, scored = np.array([], np.int64), np.array([], np.int64), 0, 0
    while depth < count:
        end = min(count, 5 * depth + first)
        met = np.zeros(count, bool)
        met[lists.order[rising, depth:end]] = True
        met[lists.order[~rising, count - end:count - depth]] = True
        rows = np.flatnonzero(met & open_rows)
        open_rows[rows] = False
        found, scored = lists.vectors[rows] @ query, scored + len(rows)
        if len(ids) == most:
            rows, found = rows[found >= scores[-1]], found[found >= scores[-1]]
        ids, scores = np.concatenate([ids, lists.ids[rows]]), np.concatenate([scores, found])
        best = np.lexsort((ids, -scores))[:most]
        ids, scores, depth = ids[best], scores[best], end
        reached = np.where(rising, lists.order[:, end - 1], lists.order[:, count - end])
        bound = lists.vectors[reached, np.arange(len(query))] @ query
        # A vector at the bound could still win a tie by its id.
        if len(ids) == most and bound < scores[-1]:
            break
    return ids, scores, scored


def _block_search(most: int):
    """Answers queries as they stream in after the vectors of their block, so a task holds one block and no more."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, lists = None, [], None
        for batch in batches:
            found = []
            for key, rows in batch.groupby(["length", "block"], sort=False):
                if key != block:
                    block, held, lists = key, [], None
                held += [rows[~rows["asks"]]] if not rows["asks"].all() else []
                queries = rows[rows["asks"]]
                if held and len(queries):
                    lists = lists or sorted_lists(pd.concat(held))
                    for own, query in zip(queries["id"], queries["vector"]):
                        ids, scores, _ = best_of(lists, own, query, most)
                        found += zip([own] * len(ids), ids, scores)
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return search


def top_products(vectors: DataFrame, queries: DataFrame, most: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: int = 256, block_components: int = BLOCK_COMPONENTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` vectors with the greatest inner product for each query, itself left out.

    A component x counts as floor(``scale`` * x). Ties go to the smaller id.
    Vectors that are null, empty, or hold null or non-finite components take no
    part, nor do rows without an id. A query is compared with vectors of its
    own length. Repeated rows are found as rows of their own; a query leaves
    out all rows with its id. Scores are exact while they fit 64 bits.
    """
    def whole(rows: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & finite & (F.size(vector_col) > 0))
                .select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
                .withColumn("length", F.size("vector")))

    stored, asked = whole(vectors), whole(queries)
    blocks = (stored.agg(F.sum("length")).first()[0] or 0) // block_components + 1
    # Only queries go to every block; each vector is sent once.
    rows = (stored.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"))
            .unionByName(asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asks"))))
    found = (rows.repartition("length", "block").sortWithinPartitions("length", "block", "asks")
             .mapInPandas(_block_search(most), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth one, by id."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
