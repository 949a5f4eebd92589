"""Comparison of Spark results with DuckDB results, row for row."""

from __future__ import annotations

import datetime as dt
import inspect
import math
from collections import Counter

import duckdb

TABLES = ["web_hits", "app_hits", "partner_hits", "bot_registry", "ua_rules", "ua_list"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k.lower(), norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False), places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, places: int = 6):
    return [tuple(norm(x, places) for x in r) for r in df.collect()]


def duck_rows(rows, places: int = 6):
    return [tuple(norm(x, places) for x in r) for r in rows]


def diff(a, b, limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


#: The report date of the table snapshots.
AS_OF = dt.date(2026, 12, 16)


def run_query(query, spark, folder):
    """``query`` over ``folder``, dated ``AS_OF`` if it is a report over a lookback."""
    dated = {"as_of": AS_OF} if "as_of" in inspect.signature(query).parameters else {}
    return query(spark, folder, **dated)
