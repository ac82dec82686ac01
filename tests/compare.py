"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["orgs", "org_prefs", "listings", "seller_orders", "order_lines", "tax_lines",
          "state_transitions", "fulfillment_items", "shipment_groups", "invoices",
          "invoice_lines", "order_commissions", "org_units", "fulfillment_lines", "logistics_catalogue", "mappings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, int):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in data])


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql, spark_df.columns)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"spark {len(a)} rows, duckdb {len(b)} rows\n spark only: {only_a}\n duckdb only: {only_b}")
