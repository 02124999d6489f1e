"""Live collection health: landed answers per landing hour and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import sinks
from skyfare.operators import responses
from skyfare.streaming.landing import landing_stream


def hourly_status_counts(stream: DataFrame) -> DataFrame:
    """Running count per UTC landing hour and status; no row is dropped for lateness.

    The state holds one counter per hour and status, so it stays small even
    without a watermark.
    """
    classified = responses.classify_responses(stream)
    return (classified.groupBy(F.window("landed_at", "1 hour").alias("w"), "status")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "status", "n_rows"))


def run_hourly_status(spark: SparkSession, landing_root: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Update the hourly status table from newly landed answers, then stop.

    Counts live in the checkpoint's state store; each batch rewrites the small
    result table whole, so a replayed batch never double counts.
    """
    counts = hourly_status_counts(landing_stream(spark, landing_root, max_files_per_trigger))
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _id: sinks.replace_table(df, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
