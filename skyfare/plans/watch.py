"""Jobs that watch over fetching and loading, and sum up fares for those who plan trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare import sinks
from skyfare.operators import fare_summaries, fetch_log, reloads, responses, restatements
from skyfare.operators.deals import PULL
from skyfare.plans import fares
from skyfare.session import scratch_path
from skyfare.tables import read_table


def cheapest_fare_with_bag(spark: SparkSession, folder: str, bags: int = 1) -> DataFrame:
    """Per request, the offer that is cheapest once ``bags`` checked bags are paid for."""
    return responses.fares_with_bags(responses.current_responses(fares.landed(spark, folder)), bags)


def fare_known_at_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every call to the fare service with the route's last fare known when it began, to fall back on."""
    return fetch_log.fares_known(read_table(spark, folder, "fetch_attempts"), responses.classify_responses(fares.landed(spark, folder)))


def concurrent_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """How many other calls were in flight during each call to the fare service."""
    return fetch_log.overlapping_calls(read_table(spark, folder, "fetch_attempts"))


def fetch_outages(spark: SparkSession, folder: str, gap_seconds: int = 600) -> DataFrame:
    """Outages of the fare service: runs of failed calls per home airport."""
    return fetch_log.outages(read_table(spark, folder, "fetch_attempts"), gap_seconds)


def fact_load_changes(spark: SparkSession, folder: str, loaded_at=fares.LOADED_AT) -> DataFrame:
    """Facts that a full reload adds, removes or changes against each pull day's first load."""
    return reloads.load_changes(fares.landed(spark, folder), loaded_at)


def deal_restatements(spark: SparkSession, folder: str, first_day=fares.SPAN_START, last_day=fares.SPAN_END) -> DataFrame:
    """Deals that daily runs scored otherwise than late and repeated answers have shown since."""
    versions = restatements.fact_versions(fares.landed(spark, folder), read_table(spark, folder, "quote_fact"), fares.LOADED_AT)
    then = restatements.deals_as_seen(versions, first_day, last_day)
    return restatements.restated(then, fares.deal_history_backfill(spark, folder, first_day, last_day))


def fare_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Fares by origin, destination and month of travel, with all subtotals."""
    return fare_summaries.fare_cube(fares.history(spark, folder))


def median_fare_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's median fare by weeks left before departure."""
    return fare_summaries.median_by_lead_time(fares.history(spark, folder))


def store_route_sketches(facts: DataFrame, target: str) -> None:
    """Write one summary per pull day of ``facts``; days that aren't among them keep theirs."""
    sinks.replace_partitions(fare_summaries.route_sketches(facts), target, PULL)


def distinct_routes_by_span(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store daily summaries of the fare history, then answer every span of days from them alone."""
    target = target or scratch_path(spark, "route-sketches")
    store_route_sketches(fares.history(spark, folder), target)
    return fare_summaries.distinct_routes(spark.read.parquet(target))
