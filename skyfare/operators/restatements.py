"""Deals as each daily run could score them, set against what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.dates import as_date, utc_date_of_timestamp
from skyfare.functions.keys import REQUEST_KEY
from skyfare.functions.money import deal_value, rounded_mean
from skyfare.operators.deals import PULL, ROUTE
from skyfare.operators.responses import classify_responses, fact_expressions

VALUES = {"price": "quote_price", "average": "average_price", "value": "deal_value"}
FACT = [*ROUTE, PULL, "quote_price", "quote_id"]


def fact_versions(landed: DataFrame, legacy: DataFrame, loaded_at) -> DataFrame:
    """Every fare fact with the run days that could see it: from ``seen`` up to before ``gone``.

    A run sees what was stored before its day began (UTC) and was pulled before it. A later
    answer to the same request replaces the earlier one, also where it holds no fare; facts
    that nothing has replaced have a null ``gone``.
    """
    stored = utc_date_of_timestamp(F.col("landed_at")).alias("stored")
    answer = F.max(F.struct("landed_at", "body", "url", "error")).alias("answer")
    daily = landed.where("landed_at IS NOT NULL").groupBy(*REQUEST_KEY, stored).agg(answer)
    replaced = F.lead("stored").over(Window.partitionBy(*REQUEST_KEY).orderBy("stored"))
    facts = fact_expressions(loaded_at)
    classified = classify_responses(daily.select(*REQUEST_KEY, "answer.*", "stored", replaced.alias("replaced"))).where("status = 'ok'")
    loaded = classified.select(*(facts[name].alias(name) for name in FACT), "stored", "replaced")
    earlier = legacy.select(*ROUTE, PULL, "quote_price", F.col("quote_id").cast("string").alias("quote_id"),
                            F.col("quote_datetime").cast("timestamp_ntz").cast("date").alias("stored"), F.lit(None).cast("date").alias("replaced"))
    seen = F.date_add(F.greatest("stored", PULL), 1)
    versions = loaded.unionByName(earlier).where("stored IS NOT NULL").select(*FACT, seen.alias("seen"), F.date_add("replaced", 1).alias("gone"))
    return versions.where("gone IS NULL OR seen < gone")


def deals_as_seen(versions: DataFrame, first_day, last_day) -> DataFrame:
    """Per run day and route, the fare, mean and score that the run could work out from :func:`fact_versions`.

    Facts shrink to one row per route, pull day and span of visibility. Means come from
    running totals of what appears and goes. A span can only hold the scored fare until a later
    pull's lasting fare is seen, so it is spread over no more days than that.
    """
    first, last = as_date(first_day), as_date(last_day)
    spans = versions.groupBy(*ROUTE, PULL, "seen", "gone").agg(
        F.sum("quote_price").alias("total"), F.count("quote_price").alias("n"), F.min(F.struct("quote_price", "quote_id")).alias("best"))

    events = F.array(F.struct(F.greatest("seen", first).alias("day"), F.col("total").alias("total"), F.col("n").alias("n")),
                     F.struct(F.greatest("gone", first).alias("day"), (-F.col("total")).alias("total"), (-F.col("n")).alias("n")))
    events = F.when(F.col("gone").isNull(), F.slice(events, 1, 1)).otherwise(events)
    changes = spans.select(*ROUTE, F.inline(events)).where(F.col("day") <= last).groupBy(*ROUTE, "day").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    by_day = Window.partitionBy(*ROUTE).orderBy("day")
    totals = changes.select(*ROUTE, "day", F.sum("total").over(by_day).alias("total"), F.sum("n").over(by_day).alias("n"),
                            F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until")).where("n > 0")
    totals = totals.select(*ROUTE, F.explode(F.sequence("day", "until")).alias("deal_date"), "total", "n", F.lit(None).alias("latest"))

    later_pulls = Window.partitionBy(*ROUTE).orderBy(-F.unix_date(PULL)).rangeBetween(Window.unboundedPreceding, -1)
    outdone = F.min(F.when(F.col("gone").isNull(), F.col("seen"))).over(later_pulls)
    latest = F.struct((-F.unix_date(PULL)).alias("age"), F.col("best.quote_price").alias("price"), F.col("best.quote_id").alias("quote_id"))
    shown = spans.select(*ROUTE, F.greatest("seen", first).alias("day"), latest.alias("latest"),
                         F.least(F.date_sub("gone", 1), F.date_sub(outdone, 1), last).alias("until")).where("day <= until")
    shown = shown.select(*ROUTE, F.explode(F.sequence("day", "until")).alias("deal_date"), F.lit(None).alias("total"), F.lit(None).alias("n"), "latest")

    scored = totals.unionByName(shown).groupBy("deal_date", *ROUTE).agg(F.max("total").alias("total"), F.max("n").alias("n"), F.min("latest").alias("latest"))
    average = rounded_mean(F.col("total"), F.col("n"))
    price = F.col("latest.price")
    return scored.select("deal_date", *ROUTE, price.alias("quote_price"), average.alias("average_price"), deal_value(average, price).alias("deal_value"))


def restated(then: DataFrame, now: DataFrame) -> DataFrame:
    """Deals whose values differ between ``then`` and ``now``, or that only one of them has."""
    key = ["deal_date", *ROUTE]
    values = F.struct(*VALUES.values())
    sides = [deals.select(*key, F.lit(side).alias("side"), values.alias("deal")) for side, deals in (("then", then), ("now", now))]
    both = sides[0].unionByName(sides[1]).groupBy(*key).agg(
        *(F.max(F.when(F.col("side") == side, F.col("deal"))).alias(side) for side in ("then", "now")))
    return both.where("NOT (then <=> now)").select(
        *key, *(F.col(f"{side}.{column}").alias(f"{side}_{name}") for side in ("then", "now") for name, column in VALUES.items()))
