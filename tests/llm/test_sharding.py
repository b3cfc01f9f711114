"""Jump hashing moves keys only to a new shard; row numbers have no gaps."""

from pyspark.sql import functions as F

from draftwise.llm.sharding import jump_shard, number_within


def test_a_new_shard_takes_its_share_and_nothing_else_moves(spark):
    keys = spark.range(20_000).select("id", *(jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 8, 200)))
    rows = keys.toPandas()
    assert (rows.s1 == 0).all() and rows.s200.between(0, 199).all() and rows.s200.nunique() == 200
    moved = rows[rows.s7 != rows.s8]
    assert (moved.s8 == 7).all() and 0.11 < len(moved) / len(rows) < 0.14
    assert rows.s8.value_counts().between(2_250, 2_750).all()


def test_keys_of_any_type_and_null(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string").select(jump_shard(F.col("k"), 9).alias("s")).collect()
    assert rows[0] == rows[1] and rows[2] == rows[3]


def test_numbers_are_gapless_even_for_repeated_rows_and_odd_columns(spark):
    rows = spark.createDataFrame([(i % 3 if i % 2 else None, "same", 1, 2, 3) for i in range(1000)],
                                 "g long, row string, part int, own int, start int").repartition(7)
    found = number_within(rows, "g", "n").toPandas()
    assert list(found.columns) == [*rows.columns, "n"] and len(found) == 1000
    for _, group in found.groupby("g", dropna=False):
        assert sorted(group.n) == list(range(len(group)))
    assert number_within(rows.limit(0), "g", "n").count() == 0
