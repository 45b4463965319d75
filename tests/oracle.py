"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "categories",
    "products",
    "customers",
    "members",
    "preferences",
    "shop_orders",
    "order_items",
    "signup_requests",
    "identity_checks",
    "preference_requests",
    "order_requests",
    "cart_events",
    "order_status_changes",
    "stock_movements",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, con, sql: str, float_tol: float = 1e-6) -> None:
    cols, expected = rows_of_duckdb(con, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (
        cols,
        spark_df.columns,
    )
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        for gv, ev in zip(g, e):
            if isinstance(gv, float) and isinstance(ev, float):
                assert math.isclose(gv, ev, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert gv == ev, (g, e)
