"""Per-title rating counts and means over a rating export arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import sinks
from skyfare.operators.ratings import type_ratings

RAW_RATINGS_SCHEMA = "userId string, movieId string, rating string, timestamp string"


def run_rating_counts(spark: SparkSession, source: str, movies: DataFrame, target: str,
                      checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    """Fold newly arrived rating files into per-title counts, then stop.

    Running sums and counts live in the checkpoint's state store; each batch
    rewrites the per-title table whole from that state.
    """
    reader = spark.readStream.schema(RAW_RATINGS_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed = type_ratings(reader.load(source))
    joined = typed.join(movies.select("movieId", "title"), "movieId")
    agg = joined.groupBy("title").agg(F.count("timestamp").alias("qty_ratings"),
                                      F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    out = agg.select("title", "qty_ratings",
                     F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_rating"))

    def on_batch(df: DataFrame, _id: int) -> None:
        sinks.replace_table(df, target)

    query = (out.writeStream.outputMode("complete").foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
