"""Compare a Spark result with the same result stated in SQL and run by DuckDB.

Rows are compared as multisets of plain Python values (null and NaN kept apart),
with floating-point values rounded to 6 decimals.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("reviews", "item_meta", "review_feed", "requests", "item_vectors", "user_vectors", "stop_words",
          "serving_versions", "serving_ids")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, bool):
        return ("5", int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("1", "nan")
        return ("2", round(f, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("4", v.isoformat())
    if isinstance(v, dt.date):
        return ("4", v.isoformat())
    if isinstance(v, dict):
        return ("7", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("7", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("3", tuple(_norm(x) for x in v))
    return ("6", str(v))


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    """Spark and DuckDB give the same columns and the same multiset of rows."""
    names, want_rows = duckdb_rows(sql, data_dir)
    got_rows = spark_df.collect()
    columns = spark_df.columns
    assert names == columns, f"columns differ: duckdb {names} vs spark {columns}"
    got = sorted(tuple(_norm(x) for x in r) for r in got_rows)
    want = sorted(tuple(_norm(x) for x in r) for r in want_rows)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
