"""Stable shards by jump consistent hashing, and gapless row numbers within each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.session import checkpoint_root
from draftwise.sources.tables import table_path


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of each key; with one more shard, a key stays or moves to the new one.

    Lamping and Veach's jump hash: from shard b the key jumps ahead to
    floor((b + 1) / r), r drawn from the key and b, and stays on the last shard
    below ``shards``. Draws come from XXH64. Null keys are one key.
    """
    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["ahead"]), 33) + 1
        return F.when(state["ahead"] >= shards, state).otherwise(F.struct(
            state["ahead"].alias("shard"), F.floor((state["ahead"] + 1) * float(1 << 31) / draw).cast("long").alias("ahead")))

    def jumps(state: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), state, jump)

    # About ln(shards) jumps are usual; only the rare key that needs more runs the second, complete round.
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("ahead"))
    usual = jumps(start, min(shards, 3 * shards.bit_length()))
    return F.when(usual["ahead"] >= shards, usual["shard"]).otherwise(jumps(usual, shards)["shard"]).cast("int")


def number_within(rows: DataFrame, group: str, number: str) -> DataFrame:
    """``rows`` with ``number``: 0, 1, 2 ... within each value of ``group``, in no stated order.

    No task sees a whole group: the rows are checkpointed, each part is
    numbered on its own, and starts where the parts before it end. So one
    group, null included, or one repeated row may hold any share of the table.
    """
    checkpoint_root(rows.sparkSession)
    parts = rows.checkpoint().select(F.struct("*").alias("row"), F.struct(group).alias("group"),
                                     F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("group", "part").agg(F.count("*").alias("n"))
              .select("group", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    own = F.row_number().over(Window.partitionBy("group", "part").orderBy("at"))
    return (parts.withColumn("own", own).join(starts, ["group", "part"])
            .select("row.*", (F.col("start") + F.col("own") - 1).alias(number)))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, its place there, and its shard if there were one more.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; a null text has no bytes and checksum 0.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    placed = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return (number_within(placed, "shard", "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"))
