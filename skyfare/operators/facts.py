"""The fare fact table: legacy rows, freshly loaded rows and their union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.operators.responses import FACT_COLUMNS

LEGACY_COLUMNS = ["quote_id", "origin_airport_cd", "destination_airport_cd", "date_departure_key",
                  "date_return_key", "quote_price", "direct_flight", "quote_datetime",
                  "date_of_api_pull_key", "deep_link"]


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy facts in the loaded-fact shape.

    The serial id becomes its decimal text; the arrival key, the requested
    codes and the week were never recorded and stay null.
    """
    return legacy.select(
        F.col("quote_id").cast("string").alias("quote_id"),
        "origin_airport_cd", "destination_airport_cd", "date_departure_key", "date_return_key",
        F.lit(None).cast("int").alias("date_arrival_key"),
        "quote_price", "direct_flight",
        F.col("quote_datetime").cast("timestamp_ntz").alias("quote_datetime"),
        "date_of_api_pull_key", "deep_link",
        F.lit(None).cast("string").alias("requested_origin"),
        F.lit(None).cast("string").alias("requested_destination"),
        F.lit(None).cast("int").alias("week"),
    )


def fare_history(legacy: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every legacy fact plus every loaded fact, in the loaded-fact shape."""
    return conform_legacy(legacy).unionByName(loaded.select(*FACT_COLUMNS))


def dedupe_legacy_facts(legacy: DataFrame) -> DataFrame:
    """Drop rerun copies: rows equal in all but ``quote_id`` and ``quote_datetime``.

    Each group keeps its first load (earliest load time, then lowest id);
    grouping treats nulls as equal. One aggregation with a partial stage, so a
    heavily copied fare collapses before the shuffle.
    """
    same = [c for c in LEGACY_COLUMNS if c not in ("quote_id", "quote_datetime")]
    first = F.min(F.struct("quote_datetime", "quote_id")).alias("_first")
    return (legacy.groupBy(*same).agg(first)
            .select(F.col("_first.quote_id").alias("quote_id"), "origin_airport_cd",
                    "destination_airport_cd", "date_departure_key", "date_return_key",
                    "quote_price", "direct_flight", F.col("_first.quote_datetime").alias("quote_datetime"),
                    "date_of_api_pull_key", "deep_link"))
