"""Combine participants compared with each other: comparable prospects and neighbour imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.columns import height_to_inches, nan_to_null, normalize_name
from draftwise.functions.positions import position_group
from draftwise.operators.components import connected_components
from draftwise.operators.features import apply_standardizer
from draftwise.operators.neighbors import approx_knn, exact_knn, median_of_neighbors
from draftwise.plans.combines import distinct_entries
from draftwise.sources import tables
from draftwise.sources.tables import MEASUREMENTS

FILLED_BY_NEIGHBORS = ["forty", "vertical", "broad", "bench", "threecone", "shuttle"]


def standardized_measurements(combines: DataFrame) -> DataFrame:
    """Eligible participants (known group, all seven measurements) with each measurement z-scored over them."""
    entries = distinct_entries(combines).select(
        "entry_id", position_group("pos").alias("position_group"), *[nan_to_null(m).alias(m) for m in MEASUREMENTS])
    eligible = entries.na.drop(subset=["position_group", *MEASUREMENTS])
    params = eligible.agg(*[F.avg(m).alias(f"{m}_mean") for m in MEASUREMENTS],
                          *[F.stddev_samp(m).alias(f"{m}_sd") for m in MEASUREMENTS]).first()
    return apply_standardizer(eligible, params, MEASUREMENTS)


def similar_prospect_comps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each eligible participant, the k most similar others of the same position group."""
    z = standardized_measurements(tables.combines(spark, data_dir))
    comps = exact_knn(z, "entry_id", "position_group", MEASUREMENTS, k)
    return comps.select("entry_id", "rank", "neighbor_id", "distance")


def sized_entries(combines: DataFrame) -> DataFrame:
    """One row per entry with group, height in inches, weight and the measurements (NaN as null)."""
    return distinct_entries(combines).select(
        "entry_id", position_group("pos").alias("position_group"),
        height_to_inches("height").cast("double").alias("height_in"),
        *[nan_to_null(m).alias(m) for m in MEASUREMENTS])


def _fill_from(entries: DataFrame, neighbors: DataFrame) -> DataFrame:
    medians = median_of_neighbors(neighbors, entries, "entry_id", FILLED_BY_NEIGHBORS, min_present=3)
    medians = medians.select("entry_id", *[F.col(c).alias(f"_m_{c}") for c in FILLED_BY_NEIGHBORS])
    joined = entries.join(medians, on="entry_id", how="left")
    return joined.select("entry_id", *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in FILLED_BY_NEIGHBORS])


def knn_combine_imputation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fill missing measurements with the median of the k nearest participants by height and weight."""
    entries = sized_entries(tables.combines(spark, data_dir))
    located = entries.na.drop(subset=["position_group", "height_in", "weight"])
    neighbors = exact_knn(located, "entry_id", "position_group", ["height_in", "weight"], k)
    return _fill_from(entries, neighbors)


def knn_combine_imputation_approx(spark: SparkSession, data_dir: str, k: int = 5, bucket_length: float = 20.0) -> DataFrame:
    """As ``knn_combine_imputation`` but with neighbours from hash buckets, for inputs too large for exact search.

    Every participant gets as many neighbours as in the exact job, though not always the nearest ones.
    ``bucket_length`` is in inches and pounds; denser data allows shorter buckets.
    """
    entries = sized_entries(tables.combines(spark, data_dir))
    located = entries.na.drop(subset=["position_group", "height_in", "weight"])
    neighbors = approx_knn(located, "entry_id", "position_group", ["height_in", "weight"], k, bucket_length=bucket_length)
    return _fill_from(entries, neighbors)


def identity_clusters(combines: DataFrame) -> DataFrame:
    """Combine entries describing one person: linked by equal url, or equal normalised name and year."""
    entries = distinct_entries(combines)
    name = normalize_name("player", collapse_spaces=True)
    name_year = F.when(name.isNotNull() & F.col("year").isNotNull(),
                       F.concat_ws("|", name, F.col("year").cast("string")))
    components = connected_components(entries, "entry_id", [F.col("url"), name_year])
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, on="component").select(
        "entry_id", F.col("component").alias("cluster_id"), "size")


def prospect_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group combine rows that describe one person, through shared urls or names and years, transitively."""
    return identity_clusters(tables.combines(spark, data_dir))
