"""Table-level profiles of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators.reshape import union_all_by_name
from draftwise.sources import tables

INTEGER_TYPES = {"int", "bigint", "smallint", "tinyint"}


def shape_of(name: str, df: DataFrame) -> DataFrame:
    """One row: the table's row count (a distributed count) and its column counts by type."""
    kinds = [t for _, t in df.dtypes]
    return df.agg(
        F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
        F.lit(len(kinds)).alias("columns"),
        F.lit(sum(k in INTEGER_TYPES for k in kinds)).alias("integer_columns"),
        F.lit(sum(k == "double" for k in kinds)).alias("double_columns"),
        F.lit(sum(k == "string" for k in kinds)).alias("string_columns"),
        F.lit(sum(k.startswith("timestamp") for k in kinds)).alias("timestamp_columns"))


def table_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column count per type of each source table."""
    return union_all_by_name([shape_of(name, tables.read_table(spark, data_dir, name)) for name in tables.TABLES])


def _table_shape_sql() -> str:
    names = ", ".join(f"'{t}'" for t in tables.TABLES)
    counts = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in tables.TABLES)
    return f"""
WITH c AS (SELECT table_name, count(*)::INTEGER AS columns,
                  (count(*) FILTER (WHERE data_type IN ('INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT')))::INTEGER
                      AS integer_columns,
                  (count(*) FILTER (WHERE data_type = 'DOUBLE'))::INTEGER AS double_columns,
                  (count(*) FILTER (WHERE data_type = 'VARCHAR'))::INTEGER AS string_columns,
                  (count(*) FILTER (WHERE data_type LIKE 'TIMESTAMP%'))::INTEGER AS timestamp_columns
           FROM information_schema.columns WHERE table_name IN ({names}) GROUP BY table_name),
r AS ({counts})
SELECT c.table_name AS "table", r.rows, columns, integer_columns, double_columns, string_columns, timestamp_columns
FROM c JOIN r ON r.table_name = c.table_name
"""


TABLE_SHAPE_PROFILE_SQL = _table_shape_sql()
