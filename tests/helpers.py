"""Comparison helpers for the tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal


def normalise(value):
    if isinstance(value, Decimal):
        return ("decimal", value.normalize())
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(source_dir: str, sql: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    for table in ("invoice_lines", "customer_scores", "landing_csv"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())
