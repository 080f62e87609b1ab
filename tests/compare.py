"""Comparing a Spark result with the DuckDB reference SQL of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "unified_restaurant_map",
    "dim_product",
    "users",
    "daily_metrics",
    "daily_metrics_changes",
    "upsell_metrics",
    "daily_payment_metrics",
    "product_mix_daily",
    "sales_by_hour",
    "daily_metrics_by_session",
    "dim_pos_session",
    "report_requests",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_df, sql: str, root: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal).

    Columns are matched by name; rows are compared as sorted multisets.
    """
    cols, rows = duckdb_rows(sql, root)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    if len(left) != len(right):
        problems.append(f"row count differs: spark={len(left)} sql={len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark={a}\n   sql={b}")
            if len(problems) >= limit:
                break
    return problems
