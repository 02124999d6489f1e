"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skyfare.operators import ratings, responses
from skyfare.plans import fares
from skyfare.streaming import ratings as stream_ratings

LOADED_AT = dt.datetime(2026, 12, 1)


def slices(df, n=3):
    micros = F.unix_micros(F.col("landed_at"))
    edges = df.agg(F.percentile_approx(micros, [i / n for i in range(1, n)], 10000)).first()[0]
    bounds = [None] + list(edges) + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        out.append(df.filter(cond))
    return out


def relanded(spark, folder):
    """The landed rows plus a later landing that turns one ok answer into a fetch error."""
    landed = fares.landed(spark, folder)
    ok = responses.classify_responses(responses.current_responses(landed)).filter("status = 'ok'").limit(1)
    again = ok.select(*responses.REQUEST_KEY, "url", F.lit(None).cast("string").alias("body"),
                      F.lit("timeout").alias("error"), (F.col("landed_at") + F.expr("INTERVAL 30 DAYS")).alias("landed_at"))
    return landed.unionByName(again)


def test_streamed_rating_counts_equal_batch(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{folder}/ratings.parquet")
    movies = spark.read.parquet(f"{folder}/movies.parquet")
    source, target, cp = (os.path.join(tmp_dir, p) for p in ("src", "out", "cp"))
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.write.mode("append").parquet(source)
        stream_ratings.run_rating_counts(spark, source, movies, target, cp)
    got = {r["title"]: (r["qty_ratings"], r["avg_rating"]) for r in spark.read.parquet(target).collect()}
    expect = {r["title"]: (r["qty_ratings"], r["avg_rating"])
              for r in ratings.rating_stats(ratings.type_ratings(raw), movies).collect()}
    assert got.keys() == expect.keys()
    for k, (q, a) in expect.items():
        assert got[k][0] == q and (a is None and got[k][1] is None or abs(got[k][1] - a) < 1e-9)
