"""Fares summed up over routes and months, by lead time, and as daily sketches of routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.money import PRICE, as_price, rounded_mean
from skyfare.operators.deals import PULL, ROUTE

#: Base-2 logarithm of a sketch's registers; the error of an estimate is about 0.8 %.
SKETCH_SIZE = 14


def fare_cube(facts: DataFrame) -> DataFrame:
    """Fares by origin, destination and month of travel, with every subtotal and the grand total.

    Fares are added up at the finest level first, so only those sums are copied for the eight
    levels. ``level`` tells a total from a group whose own key is null.
    """
    keys = {"origin": "origin_airport_cd", "destination": "destination_airport_cd", "month": "month"}
    month = F.floor(F.col("date_departure_key") / 100).cast("int")
    finest = facts.withColumn("month", month).groupBy(*keys.values()).agg(
        F.count("*").alias("n_quotes"), F.count("quote_price").alias("priced"), F.sum("quote_price").alias("total"),
        F.min("quote_price").alias("min_price"), F.max("quote_price").alias("max_price"))
    level = F.concat_ws("+", *(F.when(F.grouping(column) == 0, name) for name, column in keys.items()))
    cube = finest.cube(*keys.values()).agg(
        level.alias("level"), F.sum("n_quotes").alias("n_quotes"), F.min("min_price").alias("min_price"),
        rounded_mean(F.sum("total"), F.sum("priced")).alias("average_price"), F.max("max_price").alias("max_price"))
    return cube.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *keys.values(),
                       "n_quotes", as_price(F.col("min_price")).alias("min_price"), "average_price", as_price(F.col("max_price")).alias("max_price"))


def median_by_lead_time(facts: DataFrame, weeks: int = 4) -> DataFrame:
    """Per route, the median fare by whole weeks left before departure; the last column takes all longer times.

    Fares are counted per price first, so no task sorts a route's fares. Fares that depart before
    their pull or on no calendar day count in ``n_quotes`` only.
    """
    departure = F.try_to_date(F.col("date_departure_key").cast("string"), "yyyyMMdd")
    days = F.datediff(departure, F.col(PULL))
    lead = F.when(days >= 0, F.least(F.floor(days / 7), F.lit(weeks))).cast("int")
    counted = facts.withColumn("lead", lead).groupBy(*ROUTE, "lead", "quote_price").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*ROUTE, "lead")
    priced = F.when(F.col("quote_price").isNotNull(), F.col("n"))
    placed = counted.select(*ROUTE, "lead", "quote_price", "n", F.sum(priced).over(group).alias("all"),
                            F.sum(priced).over(group.orderBy(F.col("quote_price").asc_nulls_last())).alias("upto"))
    # The prices at both middle places; they are one for an odd number of fares.
    middles = [F.min(F.when(F.col("upto") >= place, F.col("quote_price"))) for place in (F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1)]
    medians = placed.groupBy(*ROUTE, "lead").agg(F.sum("n").alias("n"), F.round((middles[0] + middles[1]) / 2, 2).cast(PRICE).alias("median"))
    return medians.groupBy(*ROUTE).agg(F.sum("n").alias("n_quotes"), *(
        F.max(F.when(F.col("lead") == week, F.col("median"))).alias(f"median_w{week}") for week in range(weeks + 1)))


def route_sketches(facts: DataFrame) -> DataFrame:
    """Per pull day, its number of fares and a sketch of its routes that can be merged with others."""
    route = F.xxhash64(ROUTE[0], F.lit(0), ROUTE[1])
    return facts.groupBy(PULL).agg(F.count("*").alias("n_quotes"), F.hll_sketch_agg(route, SKETCH_SIZE).alias("routes"))


def distinct_routes(sketches: DataFrame, spans=(7, 28)) -> DataFrame:
    """Estimated distinct routes over the ``spans`` days up to each pull day, and from the first day on.

    There is one small row per day, so one task can hold them all.
    """
    by_day = Window.orderBy(F.unix_date(F.col(PULL)))

    def routes(first) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg("routes").over(by_day.rangeBetween(first, Window.currentRow)))

    return sketches.select(PULL, "n_quotes", *(routes(1 - days).alias(f"n_routes_{days}d") for days in spans),
                           routes(Window.unboundedPreceding).alias("n_routes_all"))
