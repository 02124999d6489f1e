"""Running totals over cut time lines, daily route sketches and fares with bags, beyond what the SQL statements cover."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from skyfare.operators import fetch_log, responses
from skyfare.operators.timelines import running
from skyfare.plans import fares, watch

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_running_totals_equal_looking_at_all_earlier_rows(spark):
    random.seed(4)
    rows = [(random.choice(["a", "b", None]), START + dt.timedelta(seconds=random.randrange(0, 400)), random.choice([None, 1, 5]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, at timestamp, total long, id long").withColumn("top", F.col("total"))
    found = running(df, ["k"], "at", {"total": F.sum, "top": F.max}, before=("top",), span_seconds=30)
    assert found.columns == df.columns and found.count() == len(rows)
    for r in found.collect():
        key, at = rows[r.id][:2]
        upto = [v for k, t, v, _ in rows if k == key and t <= at and v is not None]
        earlier = [v for k, t, v, _ in rows if k == key and t < at and v is not None]
        assert (r.total, r.top) == (sum(upto) if upto else None, max(earlier, default=None))


def calls(spark, spans):
    """Invented calls of one request: (start in seconds, milliseconds taken, error)."""
    rows = [(dt.date(2026, 6, 1), "AAA", "BBB", 1, i, START + dt.timedelta(seconds=s), ms, error) for i, (s, ms, error) in enumerate(spans)]
    return spark.createDataFrame(rows * 2, "pull_date date, home_airport string, destination_airport string, week int, attempt int, "
                                           "started_at timestamp, latency_ms int, error string")


def test_long_and_touching_calls_overlap(spark):
    log = calls(spark, [(0, 9_000_000, None), (3600, 1000, None), (3601, None, "x"), (3602, -5, "x"), (9000, 0, None), (9001, 1, None)])
    found = {r.attempt: r.n_overlapping for r in fetch_log.overlapping_calls(log).collect()}
    assert found == {0: 4, 1: 2, 2: 2, 3: 1, 4: 1, 5: 0}


def test_outages_run_past_midnight_and_end_after_the_gap(spark):
    day = 86400
    log = calls(spark, [(day - 500, 1, "x"), (day - 400, 1, None), (day + 100, 1, "x"), (day + 701, 1, "x"), (day + 701, 1, None), (day + 800, 1, None)])
    found = sorted(fetch_log.outages(log).select("n_failed", "n_requests", "n_answered").collect(), reverse=True)
    assert found == [(2, 1, 1), (1, 1, 1)]


def test_routes_of_any_span_come_from_the_stored_days(spark, data_root, tmp_dir):
    folder, target = f"{data_root}/sf0.01", f"{tmp_dir}/sketches"
    found = watch.distinct_routes_by_span(spark, folder, target).collect()
    history = fares.history(spark, folder)
    days = {}
    for r in history.select("date_of_api_pull_key", "origin_airport_cd", "destination_airport_cd").collect():
        days.setdefault(r[0], []).append(tuple(r)[1:])
    assert len(found) == len(days)
    for r in found:
        day = r.date_of_api_pull_key
        assert r.n_quotes == len(days[day])
        for span, estimate in ((7, r.n_routes_7d), (28, r.n_routes_28d), (10_000, r.n_routes_all)):
            exact = len({route for d, routes in days.items() if dt.timedelta(0) <= day - d < dt.timedelta(span) for route in routes})
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
    one_day = history.where("date_of_api_pull_key = '2026-07-01'").limit(1)
    watch.store_route_sketches(one_day, target)
    stored = {r[0]: r[1] for r in spark.read.parquet(target).select("date_of_api_pull_key", "n_quotes").collect()}
    assert stored == {day: len(routes) for day, routes in days.items()} | {dt.date(2026, 7, 1): 1}


def test_bags_are_paid_for_in_the_number_asked_for(spark):
    """Invented offers with odd bag prices."""
    def offer(price, bags):
        return {"flyFrom": "AAA", "flyTo": "BBB", "price": price, "deep_link": f"link-{price}", "bags_price": bags}

    offers = [offer(10, {"1": 50, "2": 60.5}), offer(40, {"1": 10}), offer(5, {}), offer(None, {"1": 1}), offer(6, None), offer(7, "free"), offer(30, {"1": 20, "2": None}), offer(8, {"1": "x"})]
    row = (dt.date(2026, 6, 1), "AAA", "BBB", 1, "url", json.dumps({"data": offers}), None, START)
    landed = spark.createDataFrame([row], "pull_date date, home_airport string, destination_airport string, week int, url string, body string, error string, landed_at timestamp")
    assert [(r.total_price, r.deep_link) for r in responses.fares_with_bags(landed).collect()] == [(50, "link-30")]
    assert [r.total_price for r in responses.fares_with_bags(landed, 2).collect()] == [offers[0]["price"] + 60.5]
    assert responses.fares_with_bags(landed, 3).isEmpty()
