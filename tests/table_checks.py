"""Compares the rows of a DataFrame with those of SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math

import duckdb

from draftwise.sources.tables import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized_rows(tuple(r) for r in df.collect())


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = con.sql(f"SELECT {cols} FROM rel").fetchall()
    return normalized_rows(rows)


def assert_matches_sql(df, data_dir: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(data_dir, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, the SQL gives {len(want)}"
    assert got == want
