"""Comparison helpers for tests: Spark results against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["raw_orders", "raw_order_items", "order_outcomes", "wh_dim_time", "wh_dim_region",
          "wh_fact_sales_monthly", "wh_fact_top_products_monthly"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _value(v):
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    return (type(v).__name__, v)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


def ordered(rows) -> list[tuple]:
    return [tuple(_value(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered_cmp: bool = False):
    a = ordered(actual) if ordered_cmp else normalize(actual)
    b = ordered(expected) if ordered_cmp else normalize(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only actual: {sorted(sa - sb, key=repr)[:5]}; "
            f"only expected: {sorted(sb - sa, key=repr)[:5]}")
