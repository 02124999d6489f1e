"""Follow-up jobs against brute force: past deals and the fares after them, documents, the cleaned seed."""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from skyfare.operators import alerts
from skyfare.plans import fares, followup


def test_backtest_equals_looking_at_every_later_fare(spark, data_root):
    folder = f"{data_root}/sf0.001"
    later = defaultdict(list)
    for r in fares.history(spark, folder).select("origin_airport_cd", "destination_airport_cd", "date_of_api_pull_key", "quote_price").collect():
        later[r[0], r[1]].append((r[2], float(r[3])))
    expect = defaultdict(lambda: [0, 0, 0, [], []])
    for d in fares.deal_history_backfill(spark, folder, fares.SPAN_START, fares.RUN_DATE).collect():
        last = d["deal_date"] + dt.timedelta(27)
        prices = [p for day, p in later[d["origin_airport_cd"], d["destination_airport_cd"]] if d["deal_date"] <= day <= last]
        group, price = expect[d["deal_value"]], float(d["quote_price"])
        group[0] += 1
        if prices:
            group[1] += 1
            group[2] += min(prices) < price
            group[3].append(price)
            group[4].append(sum(prices) / len(prices))
    found = followup.backtest_deals(spark, folder).collect()
    assert len(found) == len(expect) > 1
    for r in found:
        n, followed, beaten, own, after = expect[r["deal_value"]]
        assert (r["n_deals"], r["n_followed"], r["n_beaten"]) == (n, followed, beaten)
        for column, values in (("avg_deal_price", own), ("avg_later_price", after)):
            assert r[column] == (pytest.approx(sum(values) / len(values)) if values else None)


def test_documents_hold_the_served_entries_by_column(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.001"
    served = defaultdict(list)
    for r in sorted(fares.serve_deals(spark, folder).collect(), key=lambda r: r["entry"]):
        served[r["subscriber_id"]] += [r] if r["entry"] else []
    found = followup.export_deal_documents(spark, folder, target=tmp_dir).collect()
    assert os.path.isdir(f"{tmp_dir}/deals/01-10-2026")
    assert len(found) == len(served) and any(r["n_deals"] for r in found) and not all(r["n_deals"] for r in found)
    midnight = int(dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    for r in found:
        rows, document = served[r["subscriber_id"]], json.loads(r["document"])
        assert r["n_deals"] == len(rows) and len(document) == 9
        for column, values in document.items():
            expect = [midnight if column == "deal_date" else row[column] for row in rows]
            expect = [v if v is None or isinstance(v, (str, int)) else float(v) for v in expect]
            assert values == {str(i): v for i, v in enumerate(expect)}


def test_direct_fares_have_at_most_one_leg(spark, data_root):
    folder = f"{data_root}/sf0.001"
    key = ["date_of_api_pull_key", "requested_origin", "requested_destination", "week"]
    legs = followup.load_flight_legs(spark, folder).groupBy(*key).count()
    joined = fares.loaded_facts(spark, folder).join(legs, key, "left").fillna(0, ["count"])
    assert joined.where("direct_flight <> (count <= 1)").isEmpty()


def test_repeated_rules_are_merged_before_deals_are_joined(spark):
    """Subscribers, rules and deals are made up for the test."""
    subscribers = spark.createDataFrame([(1, "a@example.test", "AAA"), (2, None, "BBB")], "subscriber_id long, email string, home_airport_id string")
    rules = spark.createDataFrame(
        [(1, ["BBB", None, "BBB"], Decimal(5), None)] * 2 + [(1, ["BBB"], Decimal(1), Decimal(9)), (2, None, None, None), (3, ["AAA"], Decimal(0), None)],
        "subscriber_id long, origins array<string>, min_deal_value decimal(12,2), max_price decimal(12,2)")
    deals = [("AAA", "X", 8, 2), ("AAA", "Y", 10, 2), ("BBB", "X", 10, 7), ("BBB", "Y", 8, None), (None, "X", 1, 9)]
    scored = spark.createDataFrame(deals, "origin_airport_cd string, destination_airport_cd string, quote_price int, deal_value int").selectExpr(
        "*", "current_date() AS deal_date", "quote_price AS average_price", "'link' AS scored_link")
    found = alerts.deal_alerts(scored, rules, subscribers)
    assert sorted((r.subscriber_id, r.origin_airport_cd, r.destination_airport_cd) for r in found.collect()) == [(1, "AAA", "X"), (1, "BBB", "X")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
