"""Comparing a Spark result with DuckDB running a reference SQL over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb

from starforge.sources.tables import SCHEMAS, table_path


def duck(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(values, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in values), key=repr)


def assert_same(df, sql: str, root: str, digits: int = 6) -> None:
    """Same columns, same multiset of rows (floats compared to ``digits`` places)."""
    got = rows_of(df.collect(), digits)
    ref = duck(root).sql(sql)
    want = rows_of(ref.fetchall(), digits)
    assert list(df.columns) == list(ref.columns)
    if got != want:
        only_spark = [r for r in got if r not in want][:3]
        only_duck = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark only {only_spark}; duckdb only {only_duck}")
