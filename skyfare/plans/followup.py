"""Jobs that follow up on loaded fares and scored deals: alerts, legs, documents, price watch.

Jobs with a ``target`` write their table there (by default in a fresh folder under the shared
scratch folder) and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import sinks
from skyfare.functions.dates import DATE_STYLES
from skyfare.operators import alerts, deals, fare_reports, monitoring, planning, responses, serving
from skyfare.plans import fares
from skyfare.session import materialize, scratch_path
from skyfare.tables import read_table


def fetch_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull day: requests that needed retries or got no answer, and how long calls took."""
    return monitoring.fetch_retries(read_table(spark, folder, "fetch_attempts"))


def weekend_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that cost less than at the pull before."""
    return fare_reports.price_drops(fares.loaded_facts(spark, folder))


def backtest_deals(spark: SparkSession, folder: str, first_day=fares.SPAN_START, last_day=fares.RUN_DATE, days: int = 28) -> DataFrame:
    """Per deal score: how many past deals were beaten by a later fare within ``days``."""
    return alerts.backtest(materialize(deals.route_day_partials(fares.history(spark, folder))), first_day, last_day, days)


def deal_alerts_by_threshold(spark: SparkSession, folder: str, as_of=fares.RUN_DATE, target: str | None = None) -> DataFrame:
    """Write an alert for every deal that passes a subscriber's own threshold."""
    target = target or scratch_path(spark, "alerts")
    scored = deals.score_routes(fares.history(spark, folder), as_of)
    sinks.replace_table(alerts.deal_alerts(scored, read_table(spark, folder, "alert_rules"), fares.subscribers(spark, folder)), target)
    return spark.read.parquet(target)


def load_flight_legs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the flights behind each accepted fare."""
    target = target or scratch_path(spark, "flight-legs")
    sinks.replace_table(responses.flight_legs(responses.current_responses(fares.landed(spark, folder))), target)
    return spark.read.parquet(target)


def clean_route_seed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a route seed without rejected destinations; returns it with counts per home."""
    cleaned = materialize(planning.without_rejected(read_table(spark, folder, "route_seed"), fares.api_error_messages(spark, folder)))
    sinks.write_route_seed(cleaned, target or scratch_path(spark, "route-seed"))
    return cleaned


def export_deal_documents(spark: SparkSession, folder: str, as_of: dt.date = fares.RUN_DATE, target: str | None = None) -> DataFrame:
    """Write each subscriber's column-oriented document under ``deals/<dd-MM-yyyy>``, one a line."""
    day = as_of.strftime("%d-%m-%Y")
    path = f"{target or scratch_path(spark, 'documents')}/deals/{day}"
    entries = materialize(serving.number_entries(materialize(fares.attach_deal_links(spark, folder, as_of))))
    documents = serving.deal_documents(fares.subscribers(spark, folder), entries, as_of)
    documents.write.mode("overwrite").json(path)
    return spark.read.schema(documents.schema).json(path)


def weekend_newsletter(spark: SparkSession, folder: str, as_of: dt.date = fares.RUN_DATE, target: str | None = None) -> DataFrame:
    """Write each subscriber's newsletter, one JSON document a line; returns the offers in them."""
    target = f"{target or scratch_path(spark, 'newsletters')}/{as_of:%Y-%m-%d}"
    offers = alerts.weekend_offers(fares.loaded_facts(spark, folder), deals.score_routes(fares.history(spark, folder), as_of), as_of)
    documents = alerts.newsletters(offers, fares.dedupe_subscribers(spark, folder))
    documents.write.mode("overwrite").json(target)
    return spark.read.schema(documents.schema).json(target).select("subscriber_id", "email", F.inline("offers"))
