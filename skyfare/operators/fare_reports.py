"""Reports over loaded fare facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.dates import weekend_friday
from skyfare.functions.money import as_price, rounded_mean
from skyfare.operators.deals import PULL, ROUTE


def route_daily_summary(facts: DataFrame) -> DataFrame:
    """Per route and pull day: fare count, cheapest, rounded mean and dearest."""
    agg = facts.groupBy(*ROUTE, PULL).agg(
        F.count("quote_price").alias("n_quotes"),
        F.min("quote_price").alias("min_price"),
        F.sum("quote_price").alias("_sum"),
        F.max("quote_price").alias("max_price"),
    )
    return agg.select(*ROUTE, PULL, "n_quotes", as_price(F.col("min_price")).alias("min_price"),
                      rounded_mean(F.col("_sum"), F.col("n_quotes")).alias("avg_price"),
                      as_price(F.col("max_price")).alias("max_price"))


def cheapest_weekend(facts: DataFrame) -> DataFrame:
    """Per requested route and pull day, the weekend with the cheapest fare (ties: lowest week)."""
    best = F.min(F.struct(F.col("quote_price").alias("price"), F.col("week").alias("week"),
                          F.col("date_departure_key").alias("dep"), F.col("deep_link").alias("link")))
    agg = (facts.groupBy("requested_origin", "requested_destination", PULL)
           .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_weeks")))
    return agg.select("requested_origin", "requested_destination", PULL,
                      F.col("_b.week").alias("week"), F.col("_b.price").alias("quote_price"),
                      F.col("_b.dep").alias("date_departure_key"), F.col("_b.link").alias("deep_link"),
                      "n_weeks")


def metro_origin_breakdown(facts: DataFrame) -> DataFrame:
    """How requested home codes map to the airports answers depart from.

    The share uses a window over the already aggregated pairs, which hold one
    row per departure airport of a home code.
    """
    pairs = facts.groupBy("requested_origin", "origin_airport_cd").agg(F.count(F.lit(1)).alias("n_facts"))
    total = F.sum("n_facts").over(Window.partitionBy("requested_origin"))
    return pairs.select("requested_origin", "origin_airport_cd", "n_facts",
                        (F.col("n_facts") / total).alias("share"),
                        (~F.col("requested_origin").eqNullSafe(F.col("origin_airport_cd"))).alias("differs"))


def direct_flight_share(facts: DataFrame) -> DataFrame:
    """Per route: fares, direct fares, their share and the cheapest of each kind."""
    direct = F.col("direct_flight")
    agg = facts.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count_if(direct).alias("n_direct"),
        F.min(F.when(direct, F.col("quote_price"))).alias("min_direct_price"),
        F.min(F.when(~direct, F.col("quote_price"))).alias("min_other_price"),
    )
    return agg.select(*ROUTE, "n_quotes", "n_direct", (F.col("n_direct") / F.col("n_quotes")).alias("direct_share"),
                      as_price(F.col("min_direct_price")).alias("min_direct_price"),
                      as_price(F.col("min_other_price")).alias("min_other_price"))


def arrival_day_shift(facts: DataFrame) -> DataFrame:
    """Per origin: fares whose UTC arrival day differs from the stored return key."""
    shifted = ~F.col("date_arrival_key").eqNullSafe(F.col("date_return_key"))
    return facts.groupBy("origin_airport_cd").agg(F.count(F.lit(1)).alias("n_facts"),
                                                  F.count_if(shifted).alias("n_shifted"))


def approx_destinations(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per requested home: estimated distinct destinations (HyperLogLog++) and exact fact count."""
    return facts.groupBy("requested_origin").agg(
        F.approx_count_distinct("destination_airport_cd", rsd).alias("n_destinations"),
        F.count(F.lit(1)).alias("n_facts"))


def route_price_trend(facts: DataFrame, as_of, window_days: int = 28) -> DataFrame:
    """Per route: least-squares slope of the daily cheapest fare over the last ``window_days``.

    Days are pull days strictly before ``as_of``; the slope is in euros per
    day to six places (negative means falling fares) and is null with fewer
    than two days.
    Facts shrink to one row per route and day before the per-route fit, so a
    hot route is combined map-side.
    """
    from skyfare.functions.dates import as_date
    end = as_date(as_of)
    recent = facts.filter((F.col(PULL) < end) & (F.col(PULL) >= F.date_sub(end, window_days)))
    daily = recent.groupBy(*ROUTE, PULL).agg(F.min("quote_price").alias("day_min"))
    x = F.unix_date(F.col(PULL)).cast("double")
    y = F.col("day_min").cast("double")
    agg = daily.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.round(F.regr_slope(y, x), 6).alias("slope_per_day"),
        F.max_by("day_min", PULL).alias("last_min_price"),
        F.max(PULL).alias("last_pull"),
    )
    return agg.select(*ROUTE, "n_days", "slope_per_day", as_price(F.col("last_min_price")).alias("last_min_price"),
                      "last_pull")


def price_drops(facts: DataFrame) -> DataFrame:
    """Trips (route and weekend) priced lower than at the last pull that had a fare for them.

    A weekend is asked for during the few weeks before it, so a trip has few rows.
    """
    trip = ["requested_origin", "requested_destination", "friday"]
    before = Window.partitionBy(*trip).orderBy(PULL)
    priced = facts.withColumn("friday", weekend_friday(F.col(PULL), F.col("week"))).select(
        *trip, PULL, "quote_price", F.lag(PULL).over(before).alias("previous_pull"),
        F.lag("quote_price").over(before).alias("previous_price"), "deep_link")
    return priced.where("quote_price < previous_price").select(
        *trip, PULL, "quote_price", "previous_pull", "previous_price",
        as_price(F.col("previous_price") - F.col("quote_price")).alias("price_drop"), "deep_link")


def stale_routes(deals: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Deals whose scored fare was pulled more than ``max_age_days`` before the run date.

    Old routes never leave the history, so their deals keep showing prices
    nobody has confirmed recently; this lists them with the age in days.
    """
    age = F.datediff(F.col("deal_date"), F.col("scored_pull"))
    return (deals.filter(age > max_age_days)
            .select(*ROUTE, "deal_date", F.col("scored_pull").alias("scored_pull_date"),
                    age.alias("age_days"), "quote_price", "deal_value"))
