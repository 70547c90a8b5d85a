"""Shared test helpers: comparing Spark results with DuckDB and building small tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

STORED = ["departments", "jobs", "hired_employees", "batch_requests", "load_requests",
          "landing_files", "landing_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORED:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, repr(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
