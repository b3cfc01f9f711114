"""Which features an L1-penalised regression selects reliably: the fit is repeated on random halves of the rows.

Least squares need no more of the rows than the products of their columns. So
one pass over the rows adds these up for every half at once, and each half is
then fitted in a task of its own by coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1 << 12


def half_limits(rows: DataFrame, draws: int, seed: int) -> list[int]:
    """For each draw a number such that half of the keys, rounded down, have a hash up to it.

    Hashes are counted in slices, and only the slice with the middle is ranked.
    """
    take = rows.count() // 2
    hashed = (rows.select("key", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"))
              .select("draw", F.xxhash64(F.lit(seed), "draw", "key").alias("hash"))
              .withColumn("slice", F.shiftright("hash", 64 - SLICES.bit_length() + 1)))
    before = F.sum("n").over(Window.partitionBy("draw").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    middle = (hashed.groupBy("draw", "slice").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
              .where((F.col("before") < take) & (F.col("before") + F.col("n") >= take)))
    place = F.col("before") + F.row_number().over(Window.partitionBy("draw").orderBy("hash"))
    found = hashed.join(middle, ["draw", "slice"]).withColumn("place", place).where(F.col("place") == take).toPandas()
    limits = dict(zip(found["draw"], found["hash"]))
    return [int(limits.get(draw, -1 << 63)) for draw in range(draws)]


def lasso(products: np.ndarray, alpha: float, sweeps: int = 20_000, tolerance: float = 1e-10) -> np.ndarray:
    """Coefficients that minimise 1/(2n) squared error plus ``alpha`` times their absolute sum, with an intercept.

    ``products`` is X'X of the rows (1, features, label).
    """
    count = products[0, 0]
    if count == 0:
        return np.zeros(len(products) - 2)
    centred = products / count - np.outer(products[0], products[0]) / count ** 2
    squares, target = centred[1:-1, 1:-1], centred[1:-1, -1]
    spread = squares.diagonal()
    # What is left of a constant column is rounding.
    live = np.flatnonzero(spread > 1e-12 * np.maximum(1, products.diagonal()[1:-1] / count))
    weights, slope = np.zeros(len(target)), target.copy()
    for _ in range(sweeps):
        largest = 0.0
        for j in live:
            wish = slope[j] + spread[j] * weights[j]
            new = np.sign(wish) * max(0.0, abs(wish) - alpha) / spread[j]
            if new != weights[j]:
                slope -= squares[j] * (new - weights[j])
                largest, weights[j] = max(largest, abs(new - weights[j]) * spread[j] ** 0.5), new
        if largest < tolerance:
            break
    return weights


def selection_stability(train: DataFrame, features: Sequence[str], alpha: float, draws: int = 100, seed: int = 30) -> DataFrame:
    """``feature, selected, share, mean_coefficient, rank`` over ``draws`` random halves of ``train`` (``key, features, label``).

    Suits up to a few thousand features: products of all pairs are kept per half.
    """
    limits, size = np.array(half_limits(train, draws, seed)), len(features) + 2
    own = F.array(*[F.xxhash64(F.lit(seed), F.lit(draw), "key") <= F.lit(int(limit)) for draw, limit in enumerate(limits)])
    rows = train.select(own.alias("halves"), F.concat(F.array(F.lit(1.0)), vector_to_array("features"), F.array("label")).alias("row"))

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((draws, size, size))
        for batch in batches:
            if len(batch):
                values, halves = np.stack(batch["row"]), np.stack(batch["halves"])
                for draw in range(draws):
                    part = values[halves[:, draw]]
                    sums[draw] += part.T @ part
        for draw, products in enumerate(sums):
            yield pd.DataFrame({"draw": [draw], "products": [products.ravel()]})

    def fitted(parts: pd.DataFrame) -> pd.DataFrame:
        weights = lasso(np.sum(parts["products"].to_numpy(), axis=0).reshape(size, size), alpha)
        return pd.DataFrame({"feature": list(features), "weight": weights})

    weights = (rows.mapInPandas(added, "draw int, products array<double>").repartition(draws, "draw")
               .groupBy("draw").applyInPandas(fitted, "feature string, weight double"))
    found = weights.groupBy("feature").agg(F.count_if(F.col("weight") != 0).cast("int").alias("selected"), F.avg("weight").alias("mean_coefficient"))
    ranked = F.row_number().over(Window.orderBy(F.desc("selected"), F.desc(F.abs("mean_coefficient")), "feature"))
    return found.select("feature", "selected", (F.col("selected") / draws).alias("share"), "mean_coefficient", ranked.alias("rank"))
