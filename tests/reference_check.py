"""Compare a job's rows with the rows its reference SQL returns in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["user_behavior", "ad_click_log", "login_log", "order_log", "receipt_log", "marketing_log",
          "sensor_lines", "sensor_messages", "word_lines", "control_switch"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(norm(x) for x in r) for r in df.collect()]


def compare(df, sql: str, root: str) -> str | None:
    """None when equal as multisets (with equal column names), else a report."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, root)
    drows = [tuple(norm(x) for x in r) for r in drows]
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return (f"{len(srows)} vs {len(drows)} rows; only in job: {only_s}; only in SQL: {only_d}")
