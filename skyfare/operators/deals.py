"""Deal scoring: each route's latest fare against the route's own history.

The history is every fact pulled strictly before the run date. A route's mean
is rounded to cents first and the score is taken from that rounded mean. The
scored fare is the route's row with the latest pull date, ties by lowest price
then lowest quote id.

Scoring is written as one ``groupBy`` per route instead of four window
functions and a ``row_number`` filter: the partial aggregate reduces a hot
route to one row per map task before the only shuffle, and no task ever holds
a whole route's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.dates import as_date
from skyfare.functions.money import as_price, deal_value, rounded_mean
from skyfare.session import materialize

ROUTE = ["origin_airport_cd", "destination_airport_cd"]
PULL = "date_of_api_pull_key"

DEAL_COLUMNS = ["origin_airport_cd", "destination_airport_cd", "quote_price", "average_price",
                "deal_date", "deal_value", "min_price", "max_price", "quote_id"]


def history_before(facts: DataFrame, as_of) -> DataFrame:
    """Facts pulled strictly before ``as_of``; prunes pull-date partitions."""
    return facts.filter(F.col(PULL) < as_date(as_of))


def _latest_key():
    """Sort key whose minimum is the latest pull, then lowest price, then lowest id."""
    return F.struct((-F.unix_date(F.col(PULL))).alias("age"), F.col("quote_price").alias("price"),
                    F.col("quote_id").alias("quote_id"), F.col("deep_link").alias("deep_link"),
                    F.col(PULL).alias("pull"))


def score_routes(facts: DataFrame, as_of, route=ROUTE) -> DataFrame:
    """Score every route of the history before ``as_of``.

    Returns the deal columns plus ``scored_link`` (the scored fare's own link)
    and ``scored_pull`` (its pull date). ``route`` names the grouping columns;
    the first is reported as ``origin_airport_cd`` and the second as
    ``destination_airport_cd``.
    """
    route = list(route)
    agg = (history_before(facts, as_of).groupBy(*route).agg(
        F.sum("quote_price").alias("_sum"),
        F.count("quote_price").alias("_n"),
        F.min("quote_price").alias("min_price"),
        F.max("quote_price").alias("max_price"),
        F.min(_latest_key()).alias("_latest"),
    ))
    return _finish(agg, route, F.col("_latest"), as_date(as_of))


def _finish(agg: DataFrame, route, latest, deal_date) -> DataFrame:
    average = rounded_mean(F.col("_sum"), F.col("_n"))
    price = latest["price"]
    return agg.select(
        F.col(route[0]).alias("origin_airport_cd"),
        F.col(route[1]).alias("destination_airport_cd"),
        price.alias("quote_price"),
        average.alias("average_price"),
        deal_date.alias("deal_date"),
        deal_value(average, price).alias("deal_value"),
        as_price(F.col("min_price")).alias("min_price"),
        as_price(F.col("max_price")).alias("max_price"),
        latest["quote_id"].alias("quote_id"),
        latest["deep_link"].alias("scored_link"),
        latest["pull"].alias("scored_pull"),
    )


def generate_deals(facts: DataFrame, as_of) -> DataFrame:
    """The deals table for a run date: one row per route of the history."""
    return score_routes(facts, as_of).select(*DEAL_COLUMNS)


def with_route_stats(facts: DataFrame) -> DataFrame:
    """Add the route's rounded mean, min and max to every fact row (window form).

    The frame is the whole route. This keeps every row, so a route's history
    sits in one task; :func:`score_routes` computes the same values with a
    partial aggregate and should be preferred when one row per route is
    wanted.
    """
    w = Window.partitionBy(*ROUTE)
    return facts.select(
        "*",
        rounded_mean(F.sum("quote_price").over(w), F.count("quote_price").over(w)).alias("average_price"),
        as_price(F.min("quote_price").over(w)).alias("min_price"),
        as_price(F.max("quote_price").over(w)).alias("max_price"),
    )


def latest_per_route(facts: DataFrame) -> DataFrame:
    """The route's latest row (latest pull, then lowest price, then lowest id), window form."""
    w = Window.partitionBy(*ROUTE).orderBy(F.col(PULL).desc(), F.col("quote_price").asc(), F.col("quote_id").asc())
    return facts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def route_day_partials(facts: DataFrame, route=ROUTE) -> DataFrame:
    """Per route and pull day: sum, count, min, max and the day's best fare.

    This is the compact state that repeated scoring works from: a route holds
    one row per pull day however many fares it has.
    """
    route = list(route)
    best = F.struct(F.col("quote_price").alias("price"), F.col("quote_id").alias("quote_id"),
                    F.col("deep_link").alias("deep_link"))
    return facts.groupBy(*route, PULL).agg(
        F.sum("quote_price").alias("_sum"),
        F.count("quote_price").alias("_n"),
        F.min("quote_price").alias("min_price"),
        F.max("quote_price").alias("max_price"),
        F.min(best).alias("_best"),
    )


def deals_from_partials(partials: DataFrame, as_of, route=ROUTE) -> DataFrame:
    """Score routes from day partials; equals :func:`score_routes` on the facts.

    Partials may hold several rows for one route and day (for example one
    from legacy facts and one from loaded facts); sums, counts, extremes and
    the latest-day best fare all combine correctly in one aggregation.
    """
    route = list(route)
    hist = partials.filter(F.col(PULL) < as_date(as_of))
    latest = F.min(F.struct((-F.unix_date(F.col(PULL))).alias("age"),
                            F.col("_best.price").alias("price"),
                            F.col("_best.quote_id").alias("quote_id"),
                            F.col("_best.deep_link").alias("deep_link"),
                            F.col(PULL).alias("pull")))
    agg = hist.groupBy(*route).agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        latest.alias("_latest"),
    )
    return _finish(agg, route, F.col("_latest"), as_date(as_of))


def deal_history(facts: DataFrame, first_day, last_day, route=ROUTE) -> DataFrame:
    """The deals table of every run date from ``first_day`` to ``last_day``.

    Each day's rows use only pulls strictly before it. Facts shrink to one row
    per route and pull day; a running window over those rows gives the history
    up to each pull day, and that state answers every run date up to the
    route's next pull day. The window only ever holds one row per pull day of a
    route, never the route's fares.
    """
    return history_from_partials(route_day_partials(facts, route), first_day, last_day, route)


def history_from_partials(parts: DataFrame, first_day, last_day, route=ROUTE) -> DataFrame:
    """:func:`deal_history` from rows that :func:`route_day_partials` has made."""
    route = list(route)
    first, last = as_date(first_day), as_date(last_day)
    by_day = Window.partitionBy(*route).orderBy(PULL)
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = parts.select(
        *route, PULL,
        F.sum("_sum").over(upto).alias("_sum"),
        F.sum("_n").over(upto).alias("_n"),
        F.min("min_price").over(upto).alias("min_price"),
        F.max("max_price").over(upto).alias("max_price"),
        F.struct(F.col("_best.price").alias("price"), F.col("_best.quote_id").alias("quote_id"),
                 F.col("_best.deep_link").alias("deep_link"),
                 F.col(PULL).alias("pull")).alias("_latest"),
        F.lead(PULL).over(by_day).alias("_next"),
    )
    # This state serves run dates d with pull < d <= next pull, inside the span.
    start = F.greatest(F.date_add(F.col(PULL), 1), first)
    stop = F.least(F.coalesce(F.col("_next"), last), last)
    spans = running.filter(start <= stop).withColumn(
        "_deal_date", F.explode(F.sequence(start, stop)))
    scored = _finish(spans, route, F.col("_latest"), F.col("_deal_date"))
    return scored.select("deal_date", *[c for c in DEAL_COLUMNS if c != "deal_date"])


def top_deals(deals: DataFrame, k: int = 3, origin: str = "origin_airport_cd") -> DataFrame:
    """Each origin's ``k`` best deals: highest score first (null last), ties by destination.

    The rank filter sits directly on the window, so Spark plans a per-task
    group limit before the shuffle and a hot origin sends only ``k`` rows per
    task across the network.
    """
    w = Window.partitionBy(origin).orderBy(F.col("deal_value").desc_nulls_last(),
                                           F.col("destination_airport_cd").asc())
    return deals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def attach_links(top: DataFrame, facts: DataFrame, deal_date) -> DataFrame:
    """Add ``deep_link`` from every fact of the route pulled on the deal date.

    A deal with k such facts gives k rows; a deal with none keeps one row with
    a null link. The shown price stays the scored one. Facts are cut to the
    deal date before the join, which prunes the fact table to one partition.

    Deals with a match come from an inner join, in which adaptive execution can
    split a route that holds a large share of the day; those without one are
    added by an anti join on the few matched keys.
    """
    keys = [*ROUTE, "deal_date"]
    links = (facts.filter(F.col(PULL) == as_date(deal_date))
             .select(*ROUTE, F.col(PULL).alias("deal_date"), "deep_link"))
    top = materialize(top)
    matched = links.join(top, keys, "inner").select(*top.columns, "deep_link")
    matched_keys = matched.select(*keys).distinct()
    unmatched = (top.join(matched_keys, keys, "left_anti")
                 .select(*top.columns, F.lit(None).cast("string").alias("deep_link")))
    return matched.unionByName(unmatched)


def latest_quotes(facts: DataFrame, as_of) -> DataFrame:
    """The latest quote of every route before ``as_of`` (same choice as scoring)."""
    agg = history_before(facts, as_of).groupBy(*ROUTE).agg(F.min(_latest_key()).alias("_l"))
    return agg.select(*ROUTE, F.col("_l.quote_id").alias("quote_id"),
                      F.col("_l.price").alias("quote_price"),
                      F.col("_l.pull").alias(PULL), F.col("_l.deep_link").alias("deep_link"))


def route_price_stats(facts: DataFrame) -> DataFrame:
    """Per route over all pulls: quote count, rounded mean, min, max, first and last pull."""
    agg = facts.groupBy(*ROUTE).agg(
        F.count("quote_price").alias("n_quotes"),
        F.sum("quote_price").alias("_sum"),
        F.min("quote_price").alias("min_price"),
        F.max("quote_price").alias("max_price"),
        F.min(PULL).alias("first_pull"),
        F.max(PULL).alias("last_pull"),
    )
    return agg.select(*ROUTE, "n_quotes", rounded_mean(F.col("_sum"), F.col("n_quotes")).alias("average_price"),
                      as_price(F.col("min_price")).alias("min_price"),
                      as_price(F.col("max_price")).alias("max_price"), "first_pull", "last_pull")


def route_price_quantiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of each route's fares.

    ``percentile_approx`` keeps a bounded sketch per route, so a hot route
    never has to be sorted in one task; ``accuracy`` bounds the rank error to
    ``1/accuracy`` of the route's count.
    """
    q = F.percentile_approx("quote_price", [0.5, 0.9], accuracy)
    agg = facts.groupBy(*ROUTE).agg(F.count("quote_price").alias("n_quotes"), q.alias("_q"))
    return agg.select(*ROUTE, "n_quotes", as_price(F.col("_q")[0]).alias("p50"),
                      as_price(F.col("_q")[1]).alias("p90"))
