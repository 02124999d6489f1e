"""Plan shapes that matter at scale: pruning, group limits, one shuffle, no Python."""

import datetime as dt
import os

from skyfare import sinks
from skyfare.operators import deals, facts
from skyfare.plans import fares


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_shuffle_and_prunes_columns(spark, data_root):
    p = plan(fares.generate_deals(spark, f"{data_root}/sf0.01"))
    assert p.count("Exchange") == 1
    assert "quote_price" in p and "direct_flight" not in p


def test_top_deals_limit_runs_before_the_shuffle(spark, data_root):
    p = plan(fares.top_deals_per_origin(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in p


def test_fare_loading_stays_in_the_jvm(spark, data_root):
    p = plan(fares.load_quote_facts(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "JsonToStructs" in p or "from_json" in p


def test_history_filter_prunes_pull_date_partitions(spark, data_root, tmp_dir):
    target = os.path.join(tmp_dir, "facts")
    legacy = facts.conform_legacy(spark.read.parquet(f"{data_root}/sf0.001/quote_fact.parquet"))
    sinks.replace_table(legacy, target, "date_of_api_pull_key")
    hist = deals.history_before(spark.read.parquet(target), dt.date(2026, 3, 1))
    p = plan(hist)
    assert "PartitionFilters: [isnotnull(date_of_api_pull_key" in p and "2026-03-01" in p
