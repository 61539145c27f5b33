"""Compare a Spark result with reference SQL run by DuckDB over the same landing tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LANDING_TABLES = ["stg_store", "stg_product", "stg_customer", "stg_sales", "review_feed"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))


def assert_matches(df, folder: str, sql: str, ordered: bool = False):
    got = rows_of(df)
    want = sql_rows(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        assert got == want
    else:
        missing = sorted(set(map(repr, want)) - set(map(repr, got)))[:5]
        extra = sorted(set(map(repr, got)) - set(map(repr, want)))[:5]
        assert same_multiset(got, want), {"missing": missing, "extra": extra}
