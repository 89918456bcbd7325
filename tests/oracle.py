"""Helpers that run a DuckDB statement and compare its rows with a DataFrame."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

from ledgerline.sources.extracts import DELIVERIES, TABLES


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in (*TABLES, DELIVERIES):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "__int__") and type(value).__name__ in ("Decimal",):
        return int(value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, source_dir: str, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows."""
    got = normalise(spark_rows(df))
    want = normalise(duckdb_rows(source_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
