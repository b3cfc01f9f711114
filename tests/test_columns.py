"""Column functions and small operators on rows built here, odd ones included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from draftwise.functions.columns import age_band, height_to_inches, nan_to_null, normalize_name, prospect_key
from draftwise.functions.positions import class_rank, corrected_position, position_group, roster_position_group
from draftwise.operators.features import quartile_tiers, rare_category_labels
from draftwise.operators.reshape import first_row_by, pivot_to_map, sum_columns


def test_height_to_inches(spark):
    df = spark.createDataFrame([("6-2",), ("5-0",), ("10-11",), ("0-8",), ("2",), (None,), ("6-2-1",), ("x-y",),
                                ("",), (" 6-1 ",), ("6'2\"",)], "height string")
    got = [r[0] for r in df.select(height_to_inches("height")).collect()]
    assert got == [74, 60, 131, 8, None, None, None, None, None, 73, None]


def test_age_band(spark):
    ages = [0.0, 23.0, 22.2521, 45.0, 21.0, 0.23, 24.0, 22.0, None, math.nan]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["under_22yo", "22-23yo", "22-23yo", "over_23yo", "under_22yo", "under_22yo", "over_23yo",
                   "22-23yo", "22-23yo", "22-23yo"]


def test_prospect_key_and_names(spark):
    df = spark.createDataFrame([("u/1", "A B", 2010), (None, "A B", 2010), (None, None, 2010)],
                               "url string, player string, year int")
    assert [r[0] for r in df.select(prospect_key()).collect()] == ["u/1", "A B-2010", None]
    names = spark.createDataFrame([("  J.R. Smith ",), ("A.  B",)], "n string")
    assert [r[0] for r in names.select(normalize_name("n")).collect()] == ["jr smith", "a  b"]
    assert [r[0] for r in names.select(normalize_name("n", collapse_spaces=True)).collect()] == ["jr smith", "a b"]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.0,), (math.nan,), (None,)], "v double")
    assert [r[0] for r in df.select(nan_to_null("v")).collect()] == [1.0, None, None]


def test_position_lookups(spark):
    df = spark.createDataFrame([("T",), ("ATH",), ("XX",), (None,), ("NT",), ("K",)], "p string")
    rows = df.select(position_group("p"), roster_position_group("p"), corrected_position("p")).collect()
    assert [tuple(r) for r in rows] == [("OL", None, "OT"), (None, "OTH", "ATH"), (None, None, "XX"),
                                        (None, None, None), ("DL", "DL", "DT"), ("ST", "ST", "ST")]


def test_class_rank(spark):
    df = spark.createDataFrame([("FR",), ("SR",), ("-",), (None,), ("sr",)], "c string")
    assert [r[0] for r in df.select(class_rank("c")).collect()] == [1, 4, 0, 0, 0]


def test_first_row_by_keeps_most_senior(spark):
    # One player's roster seasons: (JR, 2010), (SR, 2011), (SR, 2012), (null, 2013) keep (SR, 2012).
    df = spark.createDataFrame([(1, "JR", 2010), (1, "SR", 2011), (1, "SR", 2012), (1, None, 2013)],
                               "player_code long, class string, year int")
    kept = first_row_by(df.withColumn("r", class_rank("class")), ["player_code"], ["r", "year"],
                        ["class", "year"], largest=True)
    assert [tuple(r) for r in kept.collect()] == [(1, "SR", 2012)]


def test_pivot_to_map_cleans_before_max(spark):
    df = spark.createDataFrame([("k", "a.b", 1.0), ("k", "a_b", 3.0), ("k", "c", None)],
                               "url string, stat string, value double")
    out = pivot_to_map(df, "url", F.replace(F.col("stat"), F.lit("."), F.lit("_")), "value").collect()
    assert out[0]["stats"] == {"a_b": 3.0}


def test_sum_columns_all_null_gives_zero(spark):
    df = spark.createDataFrame([(1, 2005, 3), (1, 2006, None), (1, 2007, 4), (2, 2005, None)],
                               "p long, year int, x int")
    rows = {r["p"]: r["x"] for r in sum_columns(df, ["p"], ["x"]).collect()}
    assert rows == {1: 7, 2: 0}


def test_quartile_tiers(spark):
    for values, tiers in [([1, 2, 3, 4, 5], [4, 4, 3, 2, 1]), ([0, 0, 0, 0, 9], [4, 4, 4, 4, 1])]:
        df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "c string, n long")
        got = [r["tier"] for r in quartile_tiers(df, "n").orderBy("c").collect()]
        assert got == tiers


def test_rare_category_labels(spark):
    rows = [("a", 40), ("b", 15)] + [(c, 5) for c in "cdefg"]
    df = spark.createDataFrame(rows, "college string, n long")
    out = rare_category_labels(df, "college", "n", "label").groupBy("label").agg(F.sum("n").alias("n"))
    assert {r["label"]: r["n"] for r in out.collect()} == {"a": 40, "Mid-sized School": 15, "Small School": 25}
    equal = spark.createDataFrame([("a", 3), ("b", 3)], "college string, n long")
    assert {r["label"] for r in rare_category_labels(equal, "college", "n", "label").collect()} == {"Small School"}


def test_outer_white_space_of_any_kind_is_ignored(spark):
    row = spark.createDataFrame([("\t6-2 \n", "\tAl B.\r\n")], "h string, n string").select(
        height_to_inches("h").alias("h"), normalize_name("n").alias("n")).first()
    assert (row.h, row.n) == (74, "al b")
