"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["route_seed", "quote_responses", "quote_fact", "subscribed_users", "alert_rules", "fetch_attempts", "movies", "ratings",
          "documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return (n_spark, n_duck, only_in_spark, only_in_duck) with a few examples of each."""
    left = rows_of(spark_df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    right = rows_of(cur.fetchall())
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in names]:
        raise AssertionError(f"columns differ: {spark_df.columns} vs {names}")
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return sum(left.values()), sum(right.values()), only_l, only_r
