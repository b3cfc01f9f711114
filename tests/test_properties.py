"""Properties of whole jobs: imputation keeps observed values, linkage keeps every entry once."""

from __future__ import annotations

import math
from fractions import Fraction

from table_checks import spark_rows
from pyspark.sql import functions as F

from draftwise.functions.columns import nan_to_null
from draftwise.plans import combines, game_lines, similarity
from draftwise.sources import tables
from draftwise.sources.tables import MEASUREMENTS


def test_group_imputation_keeps_observed_values(spark, odd):
    raw = tables.combines(spark, odd).select("entry_id", *[nan_to_null(m).alias(m) for m in MEASUREMENTS])
    filled = combines.combine_group_imputation(spark, odd)
    assert filled.count() == raw.count()
    for m in MEASUREMENTS:
        observed = raw.where(F.col(m).isNotNull()).groupBy("entry_id").agg(F.sort_array(F.collect_list(m)).alias("v"))
        kept = (filled.join(raw.where(F.col(m).isNotNull()).select("entry_id").distinct(), "entry_id")
                .groupBy("entry_id").agg(F.sort_array(F.collect_list(m)).alias("v")))
        assert spark_rows(observed) == spark_rows(kept)


def test_neighbour_imputation_keeps_observed_values(spark, odd):
    raw = similarity.sized_entries(tables.combines(spark, odd))
    filled = similarity.knn_combine_imputation(spark, odd)
    joined = raw.alias("r").join(filled.alias("f"), "entry_id")
    for m in similarity.FILLED_BY_NEIGHBORS:
        assert joined.where(F.col(f"r.{m}").isNotNull() & (F.col(f"r.{m}") != F.col(f"f.{m}"))).count() == 0
    assert filled.count() == raw.count()


def test_validation_splits_every_line_into_clean_or_quarantine(spark, odd, tmp_path):
    root = str(tmp_path / "checks")
    lines = tables.game_stats(spark, odd)
    game_lines.check_game_lines(spark, lines, root)
    clean = game_lines.read_clean_lines(spark, root)
    quarantined = game_lines.read_quarantined_lines(spark, root)
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    both = clean.unionByName(quarantined.drop("reasons"))
    assert spark_rows(both) == spark_rows(lines.select(*tables.GAME_LINE_COLUMNS))


def _expected_quotas(sizes: dict[int, int], fraction: Fraction) -> dict[int, int]:
    total = math.ceil(sum(sizes.values()) * fraction)
    base = {c: math.floor(n * fraction) for c, n in sizes.items()}
    order = sorted(sizes, key=lambda c: (-(sizes[c] * fraction - base[c]), c))
    for c in order[: total - sum(base.values())]:
        base[c] += 1
    return base
