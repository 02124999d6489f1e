"""Approximate reports within their error bounds; outbox and price model on real tables."""

import json
import math

from pyspark.sql import functions as F

from skyfare.plans import fares


def test_distinct_destination_estimates(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = fares.approx_distinct_destinations(spark, folder)
    exact = (fares.loaded_facts(spark, folder).groupBy("requested_origin")
             .agg(F.count_distinct("destination_airport_cd").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in est.join(exact, "requested_origin").collect():
        assert r["n_facts"] == r["n"]
        tol = 1 if r["exact"] < 20 else 0.05 * r["exact"]
        assert abs(r["n_destinations"] - r["exact"]) <= tol


def test_quantiles_are_route_values_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    q = {(r[0], r[1]): r for r in fares.approx_route_price_quantiles(spark, folder).collect()}
    prices = {}
    for r in fares.history(spark, folder).select("origin_airport_cd", "destination_airport_cd", "quote_price").collect():
        prices.setdefault((r[0], r[1]), []).append(r[2])
    assert q.keys() == prices.keys()
    for key, values in prices.items():
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q[key][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol
        assert q[key]["n_quotes"] == n


def test_outbox_payloads_match_served_entries(spark, data_root):
    folder = f"{data_root}/sf0.01"
    served = {}
    for r in fares.serve_deals(spark, folder).collect():
        if r["entry"] > 0:
            served.setdefault(r["subscriber_id"], []).append((r["entry"], r["destination_airport_cd"], r["deep_link"]))
    outbox = fares.build_deal_outbox(spark, folder).collect()
    subs = fares.subscribers(spark, folder).filter(F.col("email").isNotNull()).count()
    assert len(outbox) == subs
    for r in outbox:
        payload = json.loads(r["payload"])
        want = [(d, link) for _, d, link in sorted(served.get(r["subscriber_id"], []))]
        assert [(p["destination_airport_cd"], p["deep_link"]) for p in payload] == want
        assert r["n_deals"] == len(want)


def test_price_model_beats_route_means(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pred = fares.predict_quote_price(spark, folder)
    h = fares.history(spark, folder)
    train = h.filter(F.col("date_of_api_pull_key") < "2026-10-01")
    means = train.groupBy("origin_airport_cd", "destination_airport_cd").agg(F.avg("quote_price").alias("m"))
    overall = train.agg(F.avg("quote_price")).first()[0]
    test = h.filter(F.col("date_of_api_pull_key") >= "2026-10-01").join(
        means, ["origin_airport_cd", "destination_airport_cd"], "left")
    baseline = test.agg(F.avg(F.abs(F.col("quote_price") - F.coalesce("m", F.lit(overall))))).first()[0]
    r = pred.agg(F.count(F.lit(1)), F.avg(F.abs(F.col("quote_price") - F.col("predicted_price"))),
                 F.min("predicted_price"), F.count_if(F.col("predicted_price").isNull())).first()
    assert r[0] == test.count() and r[1] <= float(baseline) and r[2] >= 0 and r[3] == 0
