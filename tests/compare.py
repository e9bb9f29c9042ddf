"""Row-set comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "extract_listings", "extract_attributes", "stored_pages", "email_captures", "geocode_replies",
    "shard_log", "geo_nodes", "search_communes", "category_dictionary",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark_df, con, sql: str):
    """Returns (missing_in_spark, extra_in_spark) as Counters."""
    cols = spark_df.columns
    expected = rows_of(con.execute(f"SELECT {', '.join(_quote(c) for c in cols)} FROM ({sql})").fetchall())
    got = rows_of(tuple(r) for r in spark_df.select(*cols).collect())
    return expected - got, got - expected


def _quote(c: str) -> str:
    return '"' + c.replace('"', '""') + '"'
