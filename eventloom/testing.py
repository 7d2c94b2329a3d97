"""Helpers to compare a job's result with the SQL statement of that result, run by DuckDB.

Used by the test suite: the stored tables are registered in DuckDB as views
under their own names, the SQL runs there, and both results are compared as
multisets of rows, with a tolerance for doubles and instants compared in UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = ("can_feed", "iis_feed", "sms_feed", "feed_json", "speed_steps", "task_log")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, base_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when the job and the SQL give the same multiset of rows (columns by position)."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(base_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return False, f"columns differ: {scols} vs {dcols}"
    a, b = normalize(srows, digits), normalize(drows, digits)
    if a == b:
        return True, f"{len(srows)} rows match"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, f"{len(srows)} vs {len(drows)} rows; only in job: {only_s}; only in SQL: {only_d}"
