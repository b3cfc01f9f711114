"""Exact and approximate k-nearest neighbours within groups, without comparing all pairs.

Points are dealt to regions that fit one task. A task cuts its region into
small leaves with a k-d tree and keeps the box around each. A point visits
leaves from the nearest on, and leaves out every box farther away than the
neighbours it already has.

For exact neighbours the regions are the leaves of a coarse k-d tree, fitted on
a sample of a large group. A point searches its own region first. Only if
another region's box is nearer than its farthest neighbour so far does it go
there too. For approximate ones the regions are hash buckets along random
lines; a point that finds too few neighbours there is searched exactly.

Points at one place search once, and only the k+1 smallest ids of a place can
be anyone's neighbours, so piles of identical points cost nothing extra.
Distances are taken on the given coordinates, so equal distances stay equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise.operators.reshape import top_k_per_group
from draftwise.session import checkpoint_root

# Points that a task holds at once, and points sampled to fit the coarse tree.
REGION_ROWS, SAMPLE_ROWS = 20_000, 50_000
LEAF_ROWS = 16
NO_REGION = -1


class Leaves(NamedTuple):
    """Small leaves of a k-d tree: the box around each, and its points, padded to one length with points at infinity."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    ids: np.ndarray


def halves(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """``rows`` cut at the median of the coordinate in which they vary most, and that coordinate."""
    axis = int(points[rows].var(axis=0).argmax())
    order = rows[points[rows, axis].argsort(kind="stable")]
    return order[:len(rows) // 2], order[len(rows) // 2:], axis


def build_leaves(points: np.ndarray, ids: np.ndarray, most: int = LEAF_ROWS) -> Leaves:
    parts = [np.arange(len(points))]
    while max(map(len, parts)) > most:
        parts = [half for part in parts for half in (halves(points, part)[:2] if len(part) > 1 else [part])]
    size = max(map(len, parts))
    held, names = np.full((len(parts), size, points.shape[1]), np.inf), np.full((len(parts), size), np.iinfo(np.int64).max)
    for leaf, part in enumerate(parts):
        held[leaf, :len(part)], names[leaf, :len(part)] = points[part], ids[part]
    return Leaves(held.min(axis=1), np.stack([points[part].max(axis=0) for part in parts]), held, names)


def length(steps: Iterator[np.ndarray]) -> np.ndarray:
    """Euclidean length from the steps along each coordinate, added in their order."""
    return np.sqrt(sum(step * step for step in steps))


def gaps(low: np.ndarray, high: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance from each point to each box; 0 inside. Never above the distance to a point in the box, rounding included."""
    return length(np.maximum(np.maximum(low[:, d] - points[:, d, None], points[:, d, None] - high[:, d]), 0) for d in range(points.shape[1]))


def nearest(leaves: Leaves, points: np.ndarray, reach: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Distances and ids of the ``most`` nearest for each point, ties to smaller ids, and how many were compared.

    What lies beyond ``reach`` may be left out. Missing neighbours are at infinity.
    """
    away = gaps(leaves.low, leaves.high, points)
    order, limit = away.argsort(axis=1, kind="stable"), reach.copy()
    distances, ids = np.full((len(points), most), np.inf), np.full((len(points), most), np.iinfo(np.int64).max)
    searching, compared = np.arange(len(points)), 0
    for turn in range(order.shape[1]):
        leaf = order[searching, turn]
        near = away[searching, leaf] <= limit[searching]
        searching, leaf = searching[near], leaf[near]
        if not len(searching):
            break
        found = length(leaves.points[leaf, :, d] - points[searching, d, None] for d in range(points.shape[1]))
        compared += found.size
        found, names = np.hstack([distances[searching], found]), np.hstack([ids[searching], leaves.ids[leaf]])
        best = np.lexsort((names, found))[:, :most]
        distances[searching], ids[searching] = np.take_along_axis(found, best, 1), np.take_along_axis(names, best, 1)
        limit[searching] = np.minimum(limit[searching], distances[searching, -1])
    return distances, ids, compared


def _search(dims: Sequence[str], most: int):
    """Answers the points of a region as they stream in after those stored there, so a task holds one region at a time."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        region, held, leaves = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["grp", "region"], sort=False):
                if key != region:
                    region, held, leaves = key, [], None
                asks = rows["asks"].to_numpy()
                if not asks.all():
                    held.append(rows[~asks])
                asked = rows[asks]
                if leaves is None and held and len(asked):
                    stored = pd.concat(held)
                    leaves = build_leaves(stored[dims].to_numpy(), stored["id"].to_numpy())
                for start in range(0, len(asked) if leaves else 0, 1000):
                    part = asked[start:start + 1000]
                    distances, ids, _ = nearest(leaves, part[dims].to_numpy(), part["reach"].to_numpy(), most)
                    own, place = np.nonzero(distances <= part["reach"].to_numpy()[:, None])
                    real = np.isfinite(distances[own, place])
                    own, place = own[real], place[real]
                    yield pd.DataFrame({"place": part["id"].to_numpy()[own], "neighbor_id": ids[own, place], "distance": distances[own, place]})
    return search


def search_regions(stored: DataFrame, asked: DataFrame, dims: Sequence[str], most: int) -> DataFrame:
    """``place, neighbor_id, distance``: the nearest stored points of each asking point in the region it is sent to.

    Both sides have ``grp, region, id`` and ``dims``; ``asked`` has ``reach`` as well.
    """
    columns = ["grp", "region", "id", *dims]
    rows = (stored.select(*columns, F.lit(0.0).alias("reach"), F.lit(False).alias("asks"))
            .unionByName(asked.select(*columns, "reach", F.lit(True).alias("asks"))))
    return (rows.repartition("grp", "region").sortWithinPartitions("grp", "region", "asks")
            .mapInPandas(_search(list(dims), most), "place long, neighbor_id long, distance double"))


class CoarseTree(NamedTuple):
    """Cuts of the large groups: a node sends points above ``cut`` to ``above`` and others to the node after it."""

    roots: dict
    axis: np.ndarray
    cut: np.ndarray
    above: np.ndarray

    def region(self, groups: pd.Series, points: np.ndarray) -> np.ndarray:
        """The leaf of each point; a group that isn't cut has no tree."""
        node = groups.map(self.roots).fillna(NO_REGION).to_numpy(np.int64)
        while True:
            rows = np.flatnonzero((node >= 0) & (self.above[node] > 0))
            if not len(rows):
                return node
            own = node[rows]
            node[rows] = np.where(points[rows, self.axis[own]] > self.cut[own], self.above[own], own + 1)


def fit_coarse_tree(sample: pd.DataFrame, dims: Sequence[str], rows_each: float, region_rows: int) -> CoarseTree:
    """Cuts the sampled groups until a region has about ``region_rows`` points, each sampled one standing for ``rows_each``."""
    roots, nodes = {}, []

    def grow(points: np.ndarray) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, 0])
        if len(points) * rows_each > region_rows and len(points) >= 8:
            below, _, axis = halves(points, np.arange(len(points)))
            cut = points[below, axis].max()
            upper = points[:, axis] > cut
            if upper.any():
                grow(points[~upper])
                nodes[at] = [axis, cut, grow(points[upper])]
        return at

    for group, rows in sample.groupby("grp"):
        if len(rows) * rows_each > region_rows:
            roots[group] = grow(rows[dims].to_numpy())
    axis, cut, above = zip(*nodes) if nodes else ([0], [0.0], [0])
    return CoarseTree(roots, np.array(axis), np.array(cut), np.array(above))


def _places(points: DataFrame, id_col: str, group_col: str, dims: Sequence[str], k: int) -> tuple[DataFrame, DataFrame]:
    """All points, and the k+1 smallest ids of each place with the smallest as the ``place``."""
    checkpoint_root(points.sparkSession)
    base = points.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("grp"),
                         *[F.col(d).cast("double").alias(d) for d in dims]).na.drop().checkpoint()
    near = top_k_per_group(base, ["grp", *dims], [F.asc("id")], k + 1, rank_name="_nth")
    return base, near.withColumn("place", F.min("id").over(Window.partitionBy("grp", *dims))).checkpoint()


def _exact(stored: DataFrame, asked: DataFrame, dims: Sequence[str], most: int, region_rows: int) -> DataFrame:
    """``place, neighbor_id, distance`` for each asking place: at least its ``most`` nearest stored points."""
    spark, count = stored.sparkSession, stored.count()
    draw = F.xxhash64("id")
    sample = stored.orderBy(draw).limit(SAMPLE_ROWS).toPandas() if count > region_rows else stored.limit(0).toPandas()
    tree = spark.sparkContext.broadcast(fit_coarse_tree(sample, dims, count / max(1, len(sample)), region_rows))

    @F.pandas_udf("long")
    def region(groups: pd.Series, points: pd.DataFrame) -> pd.Series:
        return pd.Series(tree.value.region(groups, points.to_numpy()))

    spot = region("grp", F.struct(*dims)) if tree.value.roots else F.lit(NO_REGION).cast("long")
    stored = stored.withColumn("region", spot)
    asked = asked.withColumn("region", spot)
    first = search_regions(stored, asked.withColumn("reach", F.lit(float("inf"))), dims, most)
    if not tree.value.roots:
        return first
    first = first.checkpoint()
    boxes = stored.groupBy("grp", "region").agg(*[F.min(d).alias(f"low_{d}") for d in dims], *[F.max(d).alias(f"high_{d}") for d in dims]).toPandas()
    boxes = spark.sparkContext.broadcast({group: (rows["region"].to_numpy(), rows[[f"low_{d}" for d in dims]].to_numpy(), rows[[f"high_{d}" for d in dims]].to_numpy())
                                          for group, rows in boxes.groupby("grp")})

    @F.pandas_udf("array<long>")
    def others(groups: pd.Series, own: pd.Series, reach: pd.Series, points: pd.DataFrame) -> pd.Series:
        found = pd.Series([[]] * len(groups), dtype=object)
        for group, rows in groups.groupby(groups).indices.items():
            regions, low, high = boxes.value[group]
            for part in np.array_split(rows, len(rows) // 500 + 1):
                near = gaps(low, high, points.to_numpy()[part]) <= reach.to_numpy()[part, None]
                near &= regions != own.to_numpy()[part, None]
                for row, hits in zip(part, near):
                    found[row] = regions[hits].tolist()
        return found

    # A place that found fewer than it wants goes to all regions of its group.
    reach = first.groupBy("place").agg(F.when(F.count("*") >= most, F.max("distance")).otherwise(float("inf")).alias("reach"))
    onward = (asked.join(reach.withColumnRenamed("place", "id"), "id")
              .withColumn("region", F.explode(others("grp", "region", "reach", F.struct(*dims)))))
    return first.unionByName(search_regions(stored, onward, dims, most))


def _per_point(base: DataFrame, near: DataFrame, found: DataFrame, id_col: str, dims: Sequence[str], k: int) -> DataFrame:
    """From the neighbours of each place to those of each point there, itself left out."""
    nearest_first = F.array_sort(F.collect_set(F.struct("distance", "neighbor_id")))
    lists = found.groupBy("place").agg(F.slice(nearest_first, 1, k + 1).alias("found"))
    places = near.where("id = place").join(lists, "place").select("grp", *dims, "found")
    others = F.slice(F.filter("found", lambda n: n["neighbor_id"] != F.col("id")), 1, k)
    return (base.join(places, ["grp", *dims]).select("id", F.posexplode(others).alias("at", "n"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("rank"), "n.neighbor_id", "n.distance"))


def exact_knn(points: DataFrame, id_col: str, group_col: str, dims: Sequence[str], k: int,
              region_rows: int = REGION_ROWS) -> DataFrame:
    """The k nearest other points of each point within its group, by Euclidean distance over ``dims``.

    Ties go to the smaller neighbour id. Returns ``id, rank, neighbor_id,
    distance``, fewer than k rows for a point whose group is smaller than k+1.
    Points with a null id, group or coordinate take no part. Ids are integers.
    """
    base, near = _places(points, id_col, group_col, dims, k)
    found = _exact(near, near.where("id = place"), dims, k + 1, region_rows)
    return _per_point(base, near, found, id_col, dims, k)


def _bucket(dims: Sequence[str], line: Sequence[float], width: float) -> Column:
    """The stretch of ``width`` in which a point falls along a line."""
    return F.floor(sum((F.col(d) * float(a) for d, a in zip(dims, line)), F.lit(0.0)) / width)


def approx_knn(points: DataFrame, id_col: str, group_col: str, dims: Sequence[str], k: int,
               bucket_length: float, tables: int = 4, seed: int = 30) -> DataFrame:
    """As ``exact_knn``, but neighbours come from hash buckets along ``tables`` random lines, each of a group's own.

    There is no limit to a neighbour's distance. Points that find fewer than k
    neighbours in their buckets, as isolated ones do, are searched exactly.
    Longer buckets find more true neighbours and compare more.
    """
    base, near = _places(points, id_col, group_col, dims, k)
    lines = np.random.default_rng(seed).normal(size=(tables, len(dims)))
    lines /= np.linalg.norm(lines, axis=1, keepdims=True)
    # The number of the line is part of the bucket.
    keys = F.array(*[_bucket(dims, line, bucket_length) * tables + n for n, line in enumerate(lines)])
    hashed = near.withColumn("region", F.explode(keys))
    asked = hashed.where("id = place").withColumn("reach", F.lit(float("inf")))
    found = search_regions(hashed, asked, dims, k + 1).distinct().checkpoint()
    enough = found.groupBy("place").count().where(F.col("count") > k).select(F.col("place").alias("id"))
    few = near.where("id = place").join(enough, "id", "left_anti")
    found = found.unionByName(_exact(near, few, dims, k + 1, REGION_ROWS))
    return _per_point(base, near, found, id_col, dims, k)


def median_of_neighbors(neighbors: DataFrame, values: DataFrame, id_col: str, columns: Sequence[str],
                        min_present: int) -> DataFrame:
    """Per query: the median of each column over its neighbours' values, when at least ``min_present`` have one.

    The median of an even count is the mean of the middle two. Each query has
    at most k neighbours, so the per-query groups are small.
    """
    joined = neighbors.join(values.select(F.col(id_col).alias("neighbor_id"), *columns), on="neighbor_id")
    aggs = []
    for c in columns:
        aggs.append(F.when(F.count(c) >= min_present, F.percentile(c, 0.5)).alias(c))
    return joined.groupBy(id_col).agg(*aggs)
