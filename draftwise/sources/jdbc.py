"""Relational database tables through Spark's JDBC source and sink.

Reads are split into parallel range scans on a numeric column, so a large
table is not pulled through one connection; filters and column selections on
the returned DataFrame are pushed into the database query. Writes either
replace the table or refuse to touch an existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10000) -> DataFrame:
    """A whole database table; with ``partition_column`` and bounds, read as ``num_partitions`` range scans.

    When the bounds are not given they are looked up with one ``min``/``max``
    query on the database.
    """
    options = dict(properties or {})
    options.update({"url": url, "dbtable": table, "fetchsize": str(fetch_size)})
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (spark.read.format("jdbc").options(**{**options, "dbtable": (
                f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds")})
                .load().first())
            lower_bound, upper_bound = bounds[0], bounds[1]
        options.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                        "upperBound": str(upper_bound), "numPartitions": str(num_partitions or 8)})
    return spark.read.format("jdbc").options(**options).load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                replace: bool = True, batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Write ``df`` to a database table: replace it (``replace``) or fail if it already exists.

    ``num_partitions`` caps the number of concurrent connections.
    """
    options = dict(properties or {})
    options.update({"url": url, "dbtable": table, "batchsize": str(batch_size)})
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    mode = "overwrite" if replace else "errorifexists"
    df.write.format("jdbc").options(**options).mode(mode).save()
