"""Fare jobs over a data folder: loading, scoring, serving and reports.

Run dates default to the ones a daily run inside the landed span would use;
every date is an argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators import (deals, facts, fare_reports, monitoring,
                               planning, responses, serving)
from skyfare.session import materialize
from skyfare.tables import read_table

LOADED_AT = dt.datetime(2026, 12, 1, 0, 0, 0)
LEGACY_AS_OF = dt.date(2026, 6, 1)
RUN_DATE = dt.date(2026, 10, 1)
SPAN_START = dt.date(2026, 6, 1)
SPAN_END = dt.date(2026, 10, 28)


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed answers of a table folder, in landing-table column order."""
    return read_table(spark, folder, "quote_responses").select(*responses.LANDING_COLUMNS)


def current_classified(spark: SparkSession, folder: str) -> DataFrame:
    """Current landed row per request key, with status and chosen offer."""
    return responses.classify_responses(responses.current_responses(landed(spark, folder)))


def loaded_facts(spark: SparkSession, folder: str, loaded_at=LOADED_AT) -> DataFrame:
    """Facts from the current landed answers (one per ``ok`` request key)."""
    return responses.extract_quotes(current_classified(spark, folder), loaded_at)


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy facts plus loaded facts, quote ids as text."""
    return facts.fare_history(read_table(spark, folder, "quote_fact"), loaded_facts(spark, folder))


# -- landing -----------------------------------------------------------------

def classify_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with its status and offer count."""
    c = responses.classify_responses(landed(spark, folder))
    return c.select(*responses.REQUEST_KEY, "landed_at", "status", "n_offers")


def dedupe_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The current landed row of each request key."""
    return responses.current_responses(landed(spark, folder))


def load_quote_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fare facts from current answers."""
    return loaded_facts(spark, folder)


def quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Current answers that give no fact, with the reason."""
    return responses.reject_rows(current_classified(spark, folder))


def response_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Current answers per pull day, home and status."""
    return monitoring.status_daily(current_classified(spark, folder))


def api_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected parameters and texts of the fare service, per destination."""
    return monitoring.api_error_items(current_classified(spark, folder))


def duplicate_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Request keys landed more than once, with distinct bodies and landing span."""
    return monitoring.duplicate_landings(landed(spark, folder))


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull day: rows, rows landed on a later UTC day, largest delay."""
    return monitoring.late_landings(landed(spark, folder))


# -- planning ----------------------------------------------------------------

def expand_route_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct routes of the seed with how often each is listed."""
    return planning.expand_routes(read_table(spark, folder, "route_seed"))


def plan_quote_requests(spark: SparkSession, folder: str, as_of=dt.date(2026, 6, 1)) -> DataFrame:
    """One request per route and weekend for the pull date ``as_of``."""
    return planning.plan_requests(read_table(spark, folder, "route_seed"), as_of)


def pending_quote_requests(spark: SparkSession, folder: str, as_of=dt.date(2026, 6, 15)) -> DataFrame:
    """Planned requests of ``as_of`` still without a landed body."""
    plan = planning.plan_requests(read_table(spark, folder, "route_seed"), as_of)
    return planning.pending_requests(plan, landed(spark, folder), as_of)


def fetch_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull day: planned, landed with a body, coverage and unplanned keys."""
    return planning.fetch_coverage(read_table(spark, folder, "route_seed"), landed(spark, folder))


# -- scoring -----------------------------------------------------------------

def generate_deals(spark: SparkSession, folder: str, as_of=LEGACY_AS_OF) -> DataFrame:
    """Deals over the legacy fact table alone (bigint quote ids)."""
    return deals.generate_deals(read_table(spark, folder, "quote_fact"), as_of)


def generate_deals_after_load(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """Deals over legacy plus loaded facts."""
    return deals.generate_deals(history(spark, folder), as_of)


def deal_history_backfill(spark: SparkSession, folder: str, first_day=SPAN_START,
                          last_day=SPAN_END) -> DataFrame:
    """The deals table of every day of the landed span."""
    return deals.deal_history(history(spark, folder), first_day, last_day)


def route_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per route over all pulls: count, rounded mean, min, max, first and last pull."""
    return deals.route_price_stats(history(spark, folder))


def latest_quote_per_route(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """The latest quote of every route before ``as_of``."""
    return deals.latest_quotes(history(spark, folder), as_of)


def approx_route_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per route."""
    return deals.route_price_quantiles(history(spark, folder))


def dedupe_quote_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy fact table without rerun copies."""
    return facts.dedupe_legacy_facts(read_table(spark, folder, "quote_fact"))


# -- serving -----------------------------------------------------------------

TOP_COLUMNS = ["origin_airport_cd", "destination_airport_cd", "quote_price", "average_price",
               "deal_date", "deal_value", "min_price", "max_price", "rank"]


def _scored(spark, folder, as_of):
    h = history(spark, folder)
    return h, deals.score_routes(h, as_of)


def top_deals_per_origin(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """Each origin's three best deals of the run date, with their rank."""
    _, scored = _scored(spark, folder, as_of)
    return deals.top_deals(scored).select(*TOP_COLUMNS)


def _linked(spark, folder, as_of):
    h, scored = _scored(spark, folder, as_of)
    top = deals.top_deals(scored).select(*TOP_COLUMNS)
    return deals.attach_links(top, h, as_of)


def attach_deal_links(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """Top deals with every same-day link of their route."""
    return _linked(spark, folder, as_of)


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """The subscriber table of a folder."""
    return read_table(spark, folder, "subscribed_users")


def serve_deals(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """One row per payload entry; same-day links as the legacy serving query."""
    entries = serving.number_entries(materialize(_linked(spark, folder, as_of)))
    return serving.serve(subscribers(spark, folder), entries, as_of)


def serve_deals_scored_link(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """Payloads whose link is the scored fare's own link, one entry per deal."""
    _, scored = _scored(spark, folder, as_of)
    top = deals.top_deals(scored).withColumnRenamed("scored_link", "deep_link")
    entries = top.withColumn("entry", F.col("rank"))
    return serving.serve(subscribers(spark, folder), entries, as_of)


def serve_deals_requested_home(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """Payloads matched by requested home code, so metro codes get their airports' deals."""
    loaded = loaded_facts(spark, folder)
    scored = deals.score_routes(loaded, as_of, route=["requested_origin", "destination_airport_cd"])
    top = deals.top_deals(scored).withColumnRenamed("scored_link", "deep_link")
    entries = top.withColumn("entry", F.col("rank"))
    return serving.serve(subscribers(spark, folder), entries, as_of)


def build_deal_outbox(spark: SparkSession, folder: str, as_of=RUN_DATE,
                      subject: str = "Weekend deals") -> DataFrame:
    """One notification row per subscriber with an e-mail."""
    entries = serving.number_entries(materialize(_linked(spark, folder, as_of)))
    return serving.build_outbox(subscribers(spark, folder), entries, subject)


def subscribers_without_deals(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    """Subscribers who would get an empty payload on the run date, with the likely reason."""
    return serving.subscribers_without_origin(subscribers(spark, folder),
                                              deals.score_routes(history(spark, folder), as_of))


def dedupe_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """One subscriber per normalised e-mail address."""
    return serving.dedupe_subscribers(subscribers(spark, folder))


def deals_from_origin(spark: SparkSession, folder: str, airport: str | None = None,
                      as_of=RUN_DATE) -> DataFrame:
    """Deals of one origin; by default the origin with most deals (ties: lowest code)."""
    scored = deals.generate_deals(history(spark, folder), as_of)
    if airport is None:
        busiest = (scored.groupBy("origin_airport_cd").count()
                   .orderBy(F.col("count").desc(), F.col("origin_airport_cd").asc()).limit(1))
        return (scored.join(busiest.select("origin_airport_cd"), "origin_airport_cd", "left_semi")
                .select(*deals.DEAL_COLUMNS))
    return serving.deals_from(scored, airport)


# -- fact reports --------------------------------------------------------------

def route_daily_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and pull day: count, cheapest, rounded mean and dearest loaded fare."""
    return fare_reports.route_daily_summary(loaded_facts(spark, folder))


def cheapest_weekend_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested route and pull day, the weekend with the cheapest fare."""
    return fare_reports.cheapest_weekend(loaded_facts(spark, folder))


def metro_origin_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """How requested home codes map to the airports answers depart from."""
    return fare_reports.metro_origin_breakdown(loaded_facts(spark, folder))


def direct_flight_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: direct fares, their share and cheapest direct and other fares."""
    return fare_reports.direct_flight_share(loaded_facts(spark, folder))


def arrival_day_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin: fares whose UTC arrival day differs from the return key."""
    return fare_reports.arrival_day_shift(loaded_facts(spark, folder))


def approx_distinct_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested home: estimated distinct destinations and exact fact count."""
    return fare_reports.approx_destinations(loaded_facts(spark, folder))


# -- price model ---------------------------------------------------------------

def predict_quote_price(spark: SparkSession, folder: str, cutoff=RUN_DATE) -> DataFrame:
    """Train on facts pulled before ``cutoff`` and predict the price of every later fact."""
    from skyfare.functions.dates import as_date
    from skyfare.operators import prediction
    from skyfare.session import materialize

    # The model reads the history several times (medians, lead factors, rows to
    # predict); a compact checkpoint of the six columns it uses replaces as
    # many passes over the raw answers with one.
    h = materialize(history(spark, folder).select(
        "quote_id", *deals.ROUTE, "quote_price", deals.PULL, "date_departure_key"))
    model = prediction.fit_price_model(h.filter(F.col(deals.PULL) < as_date(cutoff)))
    recent = h.filter(F.col(deals.PULL) >= as_date(cutoff))
    return prediction.predict_prices(model, recent).select("quote_id", "quote_price", "predicted_price")


def route_price_trend(spark: SparkSession, folder: str, as_of=RUN_DATE, window_days: int = 28) -> DataFrame:
    """Slope of each route's daily cheapest fare over the weeks before the run date."""
    return fare_reports.route_price_trend(history(spark, folder), as_of, window_days)


def stale_routes_report(spark: SparkSession, folder: str, as_of=RUN_DATE, max_age_days: int = 30) -> DataFrame:
    """Deals of the run date whose scored fare is older than ``max_age_days``."""
    return fare_reports.stale_routes(deals.score_routes(history(spark, folder), as_of), max_age_days)
