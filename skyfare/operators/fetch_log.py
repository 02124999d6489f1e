"""The log of calls to the fare service: what was known at each call, overlaps and outages.

The log may be shipped twice, so rows that are equal in every column are one call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.keys import REQUEST_KEY
from skyfare.operators.timelines import running

CALL = REQUEST_KEY + ["attempt", "started_at", "latency_ms", "error"]


def fares_known(attempts: DataFrame, classified: DataFrame) -> DataFrame:
    """Every call with the fare of its route that had landed last when it began.

    ``classified`` holds all usable answers, replaced ones included. Calls and fares are merged
    into one time line per route, along which the last fare is carried forward; of fares that
    landed together the lowest counts. A route without a fare so far gives nulls.
    """
    route = ["home_airport", "destination_airport"]
    fare = F.struct(F.col("landed_at").alias("since"), (-F.col("offer.price")).alias("cheapness"))
    fares = classified.filter(F.col("status") == "ok").select(*route, F.col("landed_at").alias("at"), fare.alias("known"))
    calls = attempts.select(*CALL).distinct().select("*", F.col("started_at").alias("at"), F.lit(True).alias("is_call"))
    merged = running(calls.unionByName(fares, allowMissingColumns=True), route, "at", {"known": F.max})
    return merged.filter("is_call").select(*CALL, F.col("known.since").alias("known_since"),
                                           (-F.col("known.cheapness")).cast("decimal(12,2)").alias("known_price"))


def overlapping_calls(attempts: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Every call with the number of other calls that were in flight at some moment of it.

    A call overlaps all that began before its end, but for those that had ended before its
    start. Both are running counts along one time line of starts and ends, so the work doesn't
    grow with the number of overlaps. Calls without a latency end as they begin.
    """
    calls = attempts.select(*CALL).distinct()
    latency = F.greatest(F.coalesce("latency_ms", F.lit(0)), F.lit(0)).cast("long")
    end = F.timestamp_micros(F.unix_micros("started_at") + latency * 1000)
    starts = calls.select("*", F.col("started_at").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("over"))
    ends = calls.select("*", end.alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("over"))
    line = starts.unionByName(ends).withColumn("is_end", F.col("over") == 1)
    line = running(line, [], "at", {"begun": F.sum, "over": F.sum}, before=("over",), span_seconds=span_seconds)
    counts = line.select(*CALL, F.when(F.col("is_end"), F.col("begun")).otherwise(-F.coalesce("over", F.lit(0))).alias("n"))
    return counts.groupBy(*CALL).agg((F.sum("n") - 1).alias("n_overlapping"))


def outages(attempts: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Runs of failed calls per home airport, each at most ``gap_seconds`` after the one before.

    Answered calls don't end an outage; those that began within it are counted.
    """
    home = ["home_airport"]
    calls = attempts.select(*CALL).distinct().select(
        *CALL, F.when(F.col("error").isNotNull(), F.col("started_at")).alias("failed"), F.col("error").isNull().cast("long").alias("answered"))
    # The failure before each call, and the answers before it and up to it.
    seen = running(calls.withColumn("answered_before", F.col("answered")), home, "started_at",
                   {"failed": F.max, "answered_before": F.sum, "answered": F.sum}, before=("failed", "answered_before"))
    seen = seen.filter(F.col("error").isNotNull())
    waited = F.unix_micros("started_at") - F.unix_micros("failed")
    opened = F.when(F.col("failed").isNull() | (waited > gap_seconds * 1_000_000), F.col("started_at"))
    placed = running(seen.withColumn("outage_start", opened), home, "started_at", {"outage_start": F.max})
    request = F.struct("pull_date", "destination_airport", "week")
    per_request = placed.groupBy("home_airport", "outage_start", request.alias("request")).agg(
        F.count("*").alias("n"), F.max("started_at").alias("last"), F.min(F.coalesce("answered_before", F.lit(0))).alias("before"), F.max("answered").alias("upto"))
    return per_request.groupBy("home_airport", "outage_start").agg(
        F.max("last").alias("outage_end"), F.sum("n").alias("n_failed"), F.count("*").alias("n_requests"),
        (F.max("upto") - F.min("before")).alias("n_answered"))
