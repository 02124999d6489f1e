"""Collection health: statuses, fetch errors, repeats and late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.dates import utc_date_of_timestamp
from skyfare.functions.keys import REQUEST_KEY


def status_daily(classified: DataFrame) -> DataFrame:
    """Current answers per pull day, home and status."""
    return (classified.groupBy("pull_date", "home_airport", "status")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def api_error_items(classified: DataFrame) -> DataFrame:
    """Which request parameters and codes the fare service rejects.

    Each message entry and each text of its error list is one item; an item
    repeated inside one answer counts that answer once.
    """
    items = F.flatten(F.transform(
        F.col("api_message"),
        lambda m: F.transform(F.coalesce(m["errors"], F.array().cast("array<string>")),
                              lambda e: F.struct(m["param"].alias("param"), e.alias("error_text")))))
    per_row = (classified.filter(F.col("status") == "api_error")
               .select("destination_airport", F.explode(F.array_distinct(items)).alias("_item")))
    return (per_row.groupBy(F.col("_item.param").alias("param"),
                            F.col("_item.error_text").alias("error_text"), "destination_airport")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def fetch_retries(attempts: DataFrame) -> DataFrame:
    """Per pull day: requests, calls, retried and unanswered requests, and latencies.

    Log rows that were shipped twice count once. The latencies are the smallest ones that at
    least half and 95 % of the day's calls don't exceed; they come from counts per latency,
    so no task sorts a day's calls.
    """
    calls = attempts.distinct()
    requests = calls.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("error").isNull()).alias("answers"))
    days = requests.groupBy("pull_date").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("n").alias("n_calls"),
        F.count_if(F.col("n") >= 2).alias("n_retried"), F.count_if(F.col("answers") == 0).alias("n_unanswered"))

    day = Window.partitionBy("pull_date")
    counted = calls.where("latency_ms IS NOT NULL").groupBy("pull_date", "latency_ms").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.select("pull_date", "latency_ms", F.sum("n").over(day.orderBy("latency_ms")).alias("up_to"), F.sum("n").over(day).alias("all"))
    latencies = counted.groupBy(F.col("pull_date").alias("day")).agg(*(
        F.min(F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col("latency_ms"))).alias(f"p{percent}_latency_ms") for percent in (50, 95)))
    return days.join(latencies, F.col("pull_date").eqNullSafe(F.col("day")), "left").drop("day")


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Request keys that landed more than once and how many distinct bodies they got.

    Bodies are compared through their SHA-256 digests, so the distinct count
    shuffles 64-character digests instead of whole documents; a null body
    counts as one value of its own.
    """
    digest = F.sha2(F.col("body"), 256)
    agg = landed.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(digest).alias("_n_bodies"),
        F.max(F.col("body").isNull().cast("int")).alias("_has_null"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return (agg.filter(F.col("n_rows") >= 2)
            .select(*REQUEST_KEY, "n_rows", (F.col("_n_bodies") + F.col("_has_null")).alias("n_distinct_bodies"),
                    "first_landed", "last_landed"))


def late_landings(landed: DataFrame) -> DataFrame:
    """Per pull day: rows, rows landed on a later UTC day, and the largest delay in days."""
    delay = F.datediff(utc_date_of_timestamp(F.col("landed_at")), F.col("pull_date"))
    return landed.groupBy("pull_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > 0).alias("n_late"),
        F.max(F.when(delay > 0, delay).otherwise(0)).cast("int").alias("max_days_late"),
    )
