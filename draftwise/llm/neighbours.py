"""Approximate nearest neighbours by an inverted multi-index.

Both halves of the vectors are quantised separately, so a few centroids make
many cells. A query visits cells by the summed distance of their two centroids,
taken from a heap, and compares the original vectors there. It stops where its
neighbours are no longer to be expected. These are at most as far as its
neighbours within the fitted sample. A vector at distance d lies in a cell at
most 2 d farther than the query's nearest cell, by the triangle inequality; the
share of that which nearly all neighbours in other cells need is measured on
the sample. A query goes on beyond that until it has met enough vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm.samples import sample_rows
from draftwise.llm.vectors import stack, usable
from draftwise.sources.tables import table_path

# Vectors in one block of comparisons.
BLOCK = 20_000


class MultiIndex(NamedTuple):
    """Centroids of both halves, the fitted sample, and how much farther than the nearest cell to look, per distance."""

    halves: tuple[np.ndarray, np.ndarray]
    ids: np.ndarray
    sample: np.ndarray
    reach: float

    def limit(self, nearest_cell: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """The largest summed distance of cells to visit for neighbours within ``distance`` (all squared)."""
        return (np.sqrt(nearest_cell) + self.reach * np.sqrt(distance)) ** 2 + 1e-9


def squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between all rows of two matrices."""
    return np.maximum((left ** 2).sum(1)[:, None] - 2 * left @ right.T + (right ** 2).sum(1)[None], 0)


def centroids(rows: np.ndarray, count: int, rounds: int = 15, seed: int = 5) -> np.ndarray:
    """K-means centroids, at most one per row."""
    found = rows[np.random.default_rng(seed).permutation(len(rows))[:count]].copy()
    for _ in range(rounds):
        nearest = squares(rows, found).argmin(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(found))
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


def split(index: MultiIndex, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of each row's halves to the centroids of that half."""
    middle = rows.shape[1] // 2
    return squares(rows[:, :middle], index.halves[0]), squares(rows[:, middle:], index.halves[1])


def fit_index(ids: np.ndarray, sample: np.ndarray, count: int, neighbours: int, recall: float) -> MultiIndex:
    """An index whose queries visit the cells of a share ``recall`` of their true neighbours in other cells, judged by the sample.

    Neighbours in a query's own cell are found anyway; many near copies would
    make the others seem as close.
    """
    middle = sample.shape[1] // 2
    index = MultiIndex((centroids(sample[:, :middle], count), centroids(sample[:, middle:], count)), ids, sample, 0.0)
    first, second = split(index, sample)
    asked = np.random.default_rng(5).permutation(len(sample))[:500]
    away = squares(sample[asked], sample)
    away[np.arange(len(asked)), asked] = np.inf
    near = away.argsort(axis=1)[:, :min(neighbours, len(sample) - 1)]
    cells = first[asked[:, None], first.argmin(1)[near]] + second[asked[:, None], second.argmin(1)[near]]
    farther = np.sqrt(cells) - np.sqrt(first[asked].min(1) + second[asked].min(1))[:, None]
    reach = (farther / np.sqrt(np.maximum(np.take_along_axis(away, near, 1), 1e-12)))[farther > 0]
    return index._replace(reach=min(2.0, float(np.quantile(reach, recall))) if reach.size else 2.0)


def visits(first: np.ndarray, second: np.ndarray, limit: float, held: np.ndarray, least: int) -> dict[int, list[int]]:
    """Cells by first half for one query: all with a summed distance up to ``limit``, nearest first.

    Farther cells follow until all together hold ``least`` vectors; ``held`` has the number in each cell.
    """
    rows, columns, cells, met = first.argsort(), second.argsort(), {}, 0
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while heap:
        away, i, j = heapq.heappop(heap)
        if away > limit and met >= least:
            break
        met += held[rows[i], columns[j]]
        cells.setdefault(int(rows[i]), []).append(int(columns[j]))
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


class Block(NamedTuple):
    """The vectors of one first half, or of a part of them, by ascending id."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray


def load_block(rows: pd.DataFrame) -> Block:
    rows = rows.sort_values("id")
    return Block(rows["id"].to_numpy(), rows["second"].to_numpy(np.int64), stack(rows["vector"]))


def nearest(block: Block, queries: pd.DataFrame, cells: int, neighbours: int) -> Iterator[pd.DataFrame]:
    """The nearest vectors in the cells that each query visits."""
    ids, vectors = block.ids, block.vectors
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        asked = stack(part["vector"])
        open_cells = np.zeros((len(part), cells), bool)
        for row, own in zip(open_cells, part["seconds"]):
            row[own] = True
        away = squares(asked, vectors)
        away[~open_cells[:, block.cells] | (part["id"].to_numpy()[:, None] == ids[None])] = np.inf
        last = np.partition(away, min(neighbours, len(ids)) - 1, axis=1)[:, min(neighbours, len(ids)) - 1]
        for query, vector, row, limit in zip(part["id"], asked, away, last):
            # Rounding of the fast distances must not decide ties, so those just beyond the last are measured again.
            near = np.flatnonzero((row <= limit + 1e-9 * (1 + limit)) & np.isfinite(row)) if np.isfinite(limit) else np.flatnonzero(np.isfinite(row))
            score = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:neighbours]
            yield pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": score[best]})


def search_blocks(cells: int, neighbours: int):
    """Answers queries as they stream in after the vectors of their block, so a task holds one block, and queries have no limit."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, block = None, [], None
        for batch in batches:
            found = []
            for own, rows in batch.groupby(["first", "part"], sort=False):
                if own != key:
                    key, held, block = own, [], None
                asks = rows["asks"].to_numpy(bool)
                if not asks.all():
                    held.append(rows[~asks])
                if asks.any() and held:
                    block = block or load_block(pd.concat(held))
                    found += nearest(block, rows[asks], cells, neighbours)
            if found:
                yield pd.concat(found)
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = 10,
                       count: int | None = None, sample: int = 10_000, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors of each query by Euclidean distance, itself left out.

    Ties go to the smaller id. Rows without id or usable vector take no part,
    nor do vectors of another length than most. The index is fitted on at most
    ``sample`` vectors, or 20 for each of its centroids, and holds all. It has
    ``count`` centroids a half; by default so many that a cell has about 64
    vectors, 32 at least and 1,024 at most.
    """
    def usable_rows(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    spark, rows, asked = vectors.sparkSession, usable_rows(vectors), usable_rows(queries)
    count = count or min(1024, max(32, math.isqrt(rows.count() // 64)))
    known = sample_rows(rows, "id", max(sample, 20 * count))
    if known.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(known["vector"].str.len().mode()[0])
    known = known[known["vector"].str.len() == length]
    rows, asked = (side.where(F.size("vector") == length) for side in (rows, asked))
    index = fit_index(known["id"].to_numpy(), stack(known["vector"]), count, neighbours, recall)
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("first int, second int")
    def cell(column: pd.Series) -> pd.DataFrame:
        first, second = split(shared.value, stack(column)) if len(column) else (np.zeros((0, 1)),) * 2
        return pd.DataFrame({"first": first.argmin(1), "second": second.argmin(1)})

    placed = rows.select("id", "vector", cell("vector").alias("cell")).select("id", "vector", "cell.*")
    held = np.zeros([len(half) for half in index.halves], np.int64)
    for row in placed.groupBy("first", "second").count().collect():
        held[row["first"], row["second"]] = row["count"]

    @F.pandas_udf("array<struct<first: int, seconds: array<int>>>")
    def cells(ids: pd.Series, column: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(ids), 500):
            own = stack(column[start:start + 500])
            away = squares(own, shared.value.sample)
            away[ids[start:start + 500].to_numpy()[:, None] == shared.value.ids[None]] = np.inf
            bound = np.sort(away, axis=1)[:, neighbours - 1] if away.shape[1] >= neighbours else np.full(len(own), np.inf)
            first, second = split(shared.value, own)
            limits = shared.value.limit(first.min(1) + second.min(1), bound)
            found += [[{"first": i, "seconds": j} for i, j in visits(a, b, limit, held, neighbours + 1).items()] for a, b, limit in zip(first, second, limits)]
        return pd.Series(found, dtype=object)

    # Blocks: by first half, further by a hash where many vectors share it. Vectors go to one block, queries to all that they visit.
    sizes = {first: int(number) // BLOCK + 1 for first, number in enumerate(held.sum(axis=1)) if number}
    parts = F.element_at(F.create_map(*(F.lit(int(x)) for pair in sizes.items() for x in pair)), F.col("first"))
    stored = placed.select("first", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), "id", "vector", "second",
                           F.lit(None).cast("array<int>").alias("seconds"), F.lit(False).alias("asks"))
    sent = (asked.select("id", "vector", F.inline(cells("id", "vector"))).where(F.col("first").isin(list(sizes)))
            .select("first", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "id", "vector",
                    F.lit(None).cast("int").alias("second"), "seconds", F.lit(True).alias("asks")))
    found = (stored.unionByName(sent).repartition("first", "part").sortWithinPartitions("first", "part", "asks")
             .mapInPandas(search_blocks(len(index.halves[1]), neighbours), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by id."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
