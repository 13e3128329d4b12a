"""Helpers comparing Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

RAW_TABLES = ("census_grid", "death_records", "health_facilities", "cause_categories")


def normalize(value):
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = [tuple(normalize(v) for v in row) for row in result.fetchall()]
    con.close()
    return columns, rows


def assert_same_rows(df, sql: str, data_dir: str):
    """The Spark DataFrame and the SQL agree on column names and on rows as a multiset."""
    columns, expected = duckdb_rows(sql, data_dir)
    assert df.columns == columns
    actual = spark_rows(df)
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    assert not missing and not extra, (
        f"{len(actual)} rows against {len(expected)}; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
