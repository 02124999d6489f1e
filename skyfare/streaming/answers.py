"""Passing each landed answer on once, with answers that landed too late kept apart.

Copies of a row have the same landing time. So the state only holds a digest of each row until
the stream is ``delay`` past that time, however long it runs. Answers are expected in the order
they landed, within ``delay``; one that comes even later can't be told from a copy, and the run
fails instead of dropping it in silence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.functions.dates import utc_date_of_timestamp
from skyfare.operators.responses import LANDING_COLUMNS
from skyfare.streaming.landing import LANDING_SCHEMA, landing_stream


def landed_late(max_days: int) -> Column:
    """Whether an answer landed more than ``max_days`` days (UTC) after its pull date."""
    return F.datediff(utc_date_of_timestamp(F.col("landed_at")), F.col("pull_date")) > max_days


def row_digest() -> Column:
    """A digest of all landing columns; null differs from empty text."""
    return F.sha2(F.to_json(F.struct(*LANDING_COLUMNS)), 256)


def once_each(stream: DataFrame, delay: str) -> DataFrame:
    """``stream`` without copies of rows that have passed already."""
    marked = stream.withColumn("digest", row_digest()).withWatermark("landed_at", delay)
    return marked.dropDuplicates(["landed_at", "digest"]).drop("digest")


def _drain(stream: DataFrame, target: str, checkpoint: str) -> None:
    query = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    dropped = sum(operator.numRowsDroppedByWatermark for progress in query.recentProgress for operator in progress.stateOperators)
    if dropped:
        raise ValueError(f"{dropped} answers came too far out of order; raise the delay and start from a new checkpoint")


def run_dedupe(spark: SparkSession, landing_root: str, target: str, checkpoint: str, max_days: int = 7, delay: str = "7 days",
               max_files_per_trigger: int | None = None) -> None:
    """Drain newly landed answers into ``<target>/on_time``, each once, and ``<target>/late``, as often as they landed."""
    landed = landing_stream(spark, landing_root, max_files_per_trigger).select(*LANDING_COLUMNS)
    _drain(once_each(landed.filter(~landed_late(max_days)), delay), f"{target}/on_time", f"{checkpoint}/on_time")
    _drain(landed.filter(landed_late(max_days)), f"{target}/late", f"{checkpoint}/late")


def read_deduped(spark: SparkSession, target: str) -> DataFrame:
    """Both tables of :func:`run_dedupe` as one, told apart by ``late``."""
    tables = [spark.read.schema(LANDING_SCHEMA).parquet(f"{target}/{name}").select(*LANDING_COLUMNS, F.lit(name == "late").alias("late"))
              for name in ("on_time", "late")]
    return tables[0].unionByName(tables[1])
