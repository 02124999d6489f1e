"""What late and repeated answers have changed since a day was first loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.dates import utc_date_of_timestamp
from skyfare.functions.keys import REQUEST_KEY
from skyfare.operators import responses

LOAD_KEY = ["date_of_api_pull_key", "requested_origin", "requested_destination", "week"]
UNCOMPARED = {*LOAD_KEY, "quote_id", "quote_datetime"}


def load_changes(landed: DataFrame, loaded_at) -> DataFrame:
    """Facts that a full reload adds, removes or changes against a load at the end of each pull day (UTC).

    Both loads' current answers are chosen in one aggregation. Where they are the same row
    nothing can differ, so only the few requests that landed again or late are parsed.
    """
    row = F.struct("landed_at", "body", "url", "error")
    in_time = utc_date_of_timestamp(F.col("landed_at")) <= F.col("pull_date")
    both = landed.groupBy(*REQUEST_KEY).agg(F.max(F.when(in_time, row)).alias("old"), F.max(row).alias("new"))
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("answer")) for side in ("old", "new")))
    answers = both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*REQUEST_KEY, F.inline(sides)).filter("answer IS NOT NULL")
    classified = responses.classify_responses(answers.select(*REQUEST_KEY, "answer.*", "side"))
    facts = responses.fact_expressions(loaded_at)
    values = F.struct(*(facts[name].alias(name) for name in responses.FACT_COLUMNS if name not in UNCOMPARED))
    loads = classified.filter(F.col("status") == "ok").select(*(facts[name].alias(name) for name in LOAD_KEY), "side", values.alias("fact"))
    pairs = loads.groupBy(*LOAD_KEY).agg(*(F.first(F.when(F.col("side") == side, F.col("fact")), ignorenulls=True).alias(side) for side in ("old", "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *LOAD_KEY, change.alias("change"), F.col("old.quote_price").alias("old_price"), F.col("new.quote_price").alias("new_price"),
        F.col("old.deep_link").alias("old_link"), F.col("new.deep_link").alias("new_link"))
