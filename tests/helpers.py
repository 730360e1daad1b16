"""Comparing Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["delay_records", "station_codes", "incident_reasons", "storm_windows", "call_counts", "call_counts_legacy"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4) + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = rows_of(actual), rows_of(expected)
    if a == e:
        return
    sa, se = set(a), set(e)
    only_a = [r for r in a if r not in se][:5]
    only_e = [r for r in e if r not in sa][:5]
    raise AssertionError(
        f"{context}: {len(a)} rows vs {len(e)} expected\n  only in Spark: {only_a}\n  only in SQL: {only_e}"
    )
