"""Alerts for subscribers who set their own threshold, weekly newsletters, and how well past deals held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.dates import as_date, weekend_friday
from skyfare.functions.money import deal_value
from skyfare.operators.deals import PULL, ROUTE, history_from_partials

ALERT_COLUMNS = ["subscriber_id", "email", "deal_date", *ROUTE, "quote_price", "average_price", "deal_value", "deep_link"]


def deal_alerts(scored: DataFrame, rules: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every deal that passes a subscriber's own threshold, from any airport they watch.

    Watched are the home airport and the rule's ``origins``, compared exactly; null codes
    match nothing. A null score or threshold raises no alert, a null ``max_price`` is no
    limit. Rules without a subscriber are ignored. Watch lists are unfolded before the
    join, so a busy airport is an ordinary equi-join key that adaptive execution can split.
    Repeated rules are merged before it too: a deal of ``scored``, which has one row per
    route, then meets each watcher once, and the alerts, which are many more than the
    rules, need no sorting out.
    """
    watching = rules.join(subscribers.select("subscriber_id", "email", "home_airport_id"), "subscriber_id")
    codes = F.array_distinct(F.concat(F.coalesce("origins", F.array().cast("array<string>")), F.array("home_airport_id")))
    watched = watching.select("subscriber_id", "email", F.struct("min_deal_value", "max_price").alias("limit"), F.explode(codes).alias("origin_airport_cd"))
    watchers = watched.groupBy("subscriber_id", "email", "origin_airport_cd").agg(F.collect_set("limit").alias("limits"))

    def passed(limit: Column) -> Column:
        return (F.col("deal_value") >= limit["min_deal_value"]) & (limit["max_price"].isNull() | (F.col("quote_price") <= limit["max_price"]))

    return (watchers.join(scored, "origin_airport_cd").where(F.exists("limits", passed))
            .withColumnRenamed("scored_link", "deep_link").select(*ALERT_COLUMNS))


def backtest(partials: DataFrame, first_day, last_day, days: int = 28) -> DataFrame:
    """Per deal score: how often the route got cheaper within ``days`` of the deal.

    ``partials`` holds one row per route and pull day. Deals and pull days of a route are
    laid on one line, and a window looks ahead from each deal, so deals are never joined
    with the fares that followed them; a route has at most two rows a day.
    """
    deals = history_from_partials(partials, first_day, last_day).select(
        *ROUTE, F.col("deal_date").alias("day"), F.lit(True).alias("is_deal"), "deal_value", "quote_price")
    fares = partials.where(F.col(PULL) >= as_date(first_day)).select(
        *ROUTE, F.col(PULL).alias("day"), F.lit(False).alias("is_deal"), "_sum", "_n", "min_price")
    ahead = Window.partitionBy(*ROUTE).orderBy(F.unix_date("day")).rangeBetween(0, days - 1)
    followed = deals.unionByName(fares, allowMissingColumns=True).select(
        "is_deal", "deal_value", F.col("quote_price").cast("double").alias("price"),
        F.max(~F.col("is_deal")).over(ahead).alias("followed"),
        (F.min("min_price").over(ahead) < F.col("quote_price")).alias("beaten"),
        (F.sum("_sum").over(ahead).cast("double") / F.sum("_n").over(ahead)).alias("later_price")).where("is_deal")
    return followed.groupBy("deal_value").agg(
        F.count(F.lit(1)).alias("n_deals"), F.count_if("followed").alias("n_followed"), F.count_if("beaten").alias("n_beaten"),
        F.avg(F.when(F.col("followed"), F.col("price"))).alias("avg_deal_price"), F.avg("later_price").alias("avg_later_price"))


def weekend_offers(facts: DataFrame, scored: DataFrame, as_of, days: int = 7, k: int = 3) -> DataFrame:
    """Per requested home and coming weekend, the ``k`` fares furthest below their route's usual price.

    Only fares pulled in the ``days`` before ``as_of`` count, for weekends after it; a trip's
    fare is the one pulled last. ``scored`` holds the routes' mean prices on that day.
    """
    day = as_date(as_of)
    trip = ["requested_origin", "requested_destination", "friday"]
    recent = facts.where((F.col(PULL) >= F.date_sub(day, days)) & (F.col(PULL) < day)).withColumn("friday", weekend_friday(F.col(PULL), F.col("week")))
    latest = recent.where(F.col("friday") > day).groupBy(*trip).agg(F.max(F.struct(PULL, *ROUTE, "quote_price", "deep_link")).alias("offer"))
    usual = scored.select(*ROUTE, F.col("average_price").alias("usual_price"))
    priced = latest.select(*trip, "offer.*").join(usual, ROUTE).withColumn("saving", deal_value(F.col("usual_price"), F.col("quote_price")))
    best = Window.partitionBy("requested_origin", "friday").orderBy(F.col("saving").desc_nulls_last(), "requested_destination")
    return priced.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "requested_origin", "friday", "rank", "requested_destination", *ROUTE, "quote_price", "usual_price", "saving", "deep_link")


def newsletters(offers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One document per subscriber whose home has :func:`weekend_offers`, with the offers in order.

    A home has few offers, so they are gathered once per home, not per subscriber.
    """
    columns = [c for c in offers.columns if c != "requested_origin"]
    by_home = offers.groupBy(F.col("requested_origin").alias("home_airport_id")).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("offers"))
    return subscribers.join(by_home, "home_airport_id").select("subscriber_id", "email", "offers")
