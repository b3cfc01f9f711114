"""Mixing the documents of many sources to target weights, dealt to shards that all have the same mix.

1. Each source gets a target number of words by weight, at most ``most`` times
   what it has. It is taken whole as often as the target allows, and in part
   for the rest.
2. A source's documents are hashed into blocks. A splitting tree halves the
   block quotas of all sources again and again until each shard has its own:
   every halving draws without replacement, so a half's counts by source
   follow the multivariate hypergeometric distribution and add up exactly.
3. Shards draw their quotas as disjoint ranges of each source's permuted
   blocks, and shuffle their documents by themselves.

Only totals by source and block are planned; documents then look up their
block. Everything random is a hash of ids and ``seed``, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.session import checkpoint_root
from draftwise.sources.tables import table_path


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``: how many words to take from each source.

    Sources in the order of their names, null last, have the ``weights`` in
    turn. All words are shared by weight; a target stops at ``most`` times its
    source's size, and what is left is shared again by weight. With sources
    ordered by the share at which they stop, the share of the others is the
    largest of (words left / weight left) over that order.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.select("source", "source_size", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(turn - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum(F.col("source_size") * most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) - stopped
    share = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("share", share).withColumn("share", F.max("share").over(Window.partitionBy()))
            .select("source", "source_size", F.least(F.col("source_size") * float(most), F.col("share") * F.col("weight")).alias("target")))


def split_quotas(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """``draws`` (one row per source and block to take) with ``shard``: the leaf of the splitting tree each row falls to."""
    node = draws.withColumns({"low": F.lit(0), "high": F.lit(shards)})
    for level in range((shards - 1).bit_length()):
        own = Window.partitionBy("low", "high")
        place = F.row_number().over(own.orderBy(F.xxhash64(F.lit(seed + level), "group", "draw"), "group", "draw"))
        half = F.expr("low + (high - low) div 2").cast("int")
        left = place * (F.col("high") - F.col("low")) <= F.count("*").over(own) * (half - F.col("low"))
        node = (node.withColumns({"half": half, "left": left})
                .withColumns({"high": F.when(F.col("left"), F.col("half")).otherwise(F.col("high")),
                              "low": F.when(F.col("left"), F.col("low")).otherwise(F.col("half"))}).drop("half", "left"))
        # A single shard is a leaf: its half is empty, so all rows stay on the right, which is the shard itself.
    return node.withColumnRenamed("low", "shard").drop("high")


def _partial_round(units: DataFrame, sums: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, which documents the last, partial round takes: ``end_block``, ``cut`` and ``drop``.

    It takes blocks in order, the ``end_block`` up to the spot ``cut`` where
    the words reach ``rest``, and leaves out the one document (``drop``) whose
    size is nearest to what that is too much.
    """
    before = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).join(targets, "group")
            .where("before < rest and before + words >= rest").select("group", "block", "before", "rest"))
    over = F.col("before") + F.sum("words").over(Window.partitionBy("group").orderBy("spot")) - F.col("rest")
    cuts = (units.join(ends, ["group", "block"]).withColumn("over", over).where("over >= 0")
            .groupBy("group").agg(F.min(F.struct("spot", "over", "block")).alias("end"))
            .select("group", F.col("end.block").alias("end_block"), F.col("end.spot").alias("cut"), F.col("end.over").alias("over")))
    # Joined by block as well, so the documents of one large source are spread.
    inside = (units.join(sums.select("group", "block").join(cuts, "group"), ["group", "block"])
              .where("block < end_block or block = end_block and spot <= cut")
              .groupBy("group").agg(F.min(F.struct(F.abs(F.col("words") - F.col("over")).alias("off"), "spot")).alias("best")))
    return (cuts.join(inside, "group")
            .select("group", "end_block", "cut", F.when(F.col("best.off") < F.col("over"), F.col("best.spot")).alias("drop")))


def _deal_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """``group, block, shards``: for every time a block is taken (``times``), the shard that gets it."""
    draws = blocks.select("group", "block", F.explode(F.sequence(F.lit(1), "times")).alias("time"))
    permuted = Window.partitionBy("group").orderBy(F.xxhash64(F.lit(seed), "block", "time"), "block", "time")
    draws = draws.withColumn("draw", F.row_number().over(permuted))
    quotas = split_quotas(draws.select("group", "draw"), shards, seed)
    ranges = quotas.select("group", "shard", F.row_number().over(Window.partitionBy("group").orderBy("shard", "draw")).alias("draw"))
    return (draws.join(ranges, ["group", "draw"]).groupBy("group", "block")
            .agg(F.array_sort(F.collect_list(F.struct("time", "shard")))["shard"].alias("shards")))


def mix_plan(docs: DataFrame, size: str, source: str = "source", key: str = "doc_id", weights: tuple[float, ...] = (5, 2, 1),
             most: int = 3, shards: int = 32, blocks: int = 256, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``mix_shards``: the shards that take the document, once per entry.

    ``size`` names a column with each document's number of words. No document
    is taken more than ``most`` times; some are not taken at all and have an
    empty array. Documents of one source with the same ``key`` are taken
    together. Null is a source like others. Other columns are kept, whatever
    their names; the three new ones replace columns of the same name.
    """
    checkpoint_root(docs.sparkSession)
    # A struct with a null source equals another one, so joins need no care for null.
    spot = F.xxhash64(F.lit(seed), F.col(key))
    placed = docs.select(F.struct(*(c for c in docs.columns if c not in ("source_size", "target", "mix_shards"))).alias("row"),
                         F.struct(F.col(source).alias("source")).alias("group"), spot.alias("spot"),
                         F.pmod(spot, F.lit(blocks)).cast("int").alias("block"), F.col(size).alias("words"))
    units = placed.groupBy("group", "block", "spot").agg(F.sum("words").alias("words")).checkpoint()
    sums = units.groupBy("group", "block").agg(F.sum("words").alias("words")).checkpoint()
    targets = (source_targets(sums.groupBy("group.source").agg(F.sum("words").alias("source_size")), weights, most)
               .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
               .select(F.struct("source").alias("group"), "source_size", "target", "whole",
                       (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))).checkpoint()
    ends = _partial_round(units, sums, targets)
    plan = (sums.select("group", "block").join(targets.drop("rest"), "group").join(ends, "group", "left")
            .withColumn("times", F.col("whole") + F.coalesce((F.col("block") <= F.col("end_block")).cast("int"), F.lit(0)))).checkpoint()
    plan = plan.join(_deal_blocks(plan.where("times > 0"), shards, seed), ["group", "block"], "left").drop("times")
    again = F.expr("(block < end_block or block = end_block and spot <= cut) and not (spot <=> drop)")
    times = F.col("whole") + F.coalesce(again.cast("int"), F.lit(0))
    return (placed.drop("words").join(plan, ["group", "block"])
            .select("row.*", "source_size", "target",
                    F.when(times > 0, F.slice("shards", F.lit(1), times)).otherwise(F.array().cast("array<int>")).alias("mix_shards")))


def mix(docs: DataFrame, size: str, key: str = "doc_id", seed: int = 17, **options) -> DataFrame:
    """The mix itself: ``docs`` repeated or left out as planned, with ``shard``, in random order within each shard.

    Takes the options of ``mix_plan``. A shard's random order is cut into 64
    runs that are written side by side, so a shard may be larger than a task.
    """
    planned = mix_plan(docs, size, key=key, seed=seed, **options)
    own = F.struct(*(c for c in planned.columns if c not in ("source_size", "target", "shard", "mix_shards")))
    taken = planned.select(own.alias("row"), F.col(key).alias("key"), F.posexplode("mix_shards").alias("time", "shard"))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "time"), 1)
    return (taken.withColumn("order", order).repartition("shard", F.shiftright("order", 57))
            .sortWithinPartitions("shard", "order").select("row.*", "shard"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its words, its source's words and target, and the words that the mix takes from it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mix_plan(sized, "size")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken")))
