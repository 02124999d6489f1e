"""Deal scoring rules: rounding, ties, zero means, top-k and the day-by-day history."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from skyfare.operators import deals

FACTS = ("quote_id string, origin_airport_cd string, destination_airport_cd string, "
         "quote_price decimal(12,2), date_of_api_pull_key date, deep_link string")

d = dt.date


def facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def by_route(df):
    return {(r["origin_airport_cd"], r["destination_airport_cd"]): r for r in df.collect()}


def test_rounded_mean_then_score_half_away_from_zero(spark):
    rows = [("1", "A", "B", D("1.00"), d(2026, 1, 1), "l1"), ("2", "A", "B", D("2.01"), d(2026, 1, 2), "l2"),
            # mean 1.505 -> 1.51; score (1.51 - 2.01) / 1.51 = -0.331 -> -0.33
            ("3", "A", "C", D("10.00"), d(2026, 1, 1), None), ("4", "A", "C", D("9.00"), d(2026, 1, 2), None),
            # mean 9.50; score (9.50 - 9.00) / 9.50 = 0.0526 -> 0.05
            ("5", "A", "Z", D("0.00"), d(2026, 1, 1), None)]
    out = by_route(deals.generate_deals(facts(spark, rows), d(2026, 2, 1)))
    ab = out[("A", "B")]
    assert (ab["average_price"], ab["quote_price"], ab["deal_value"]) == (D("1.51"), D("2.01"), D("-0.33"))
    assert (ab["min_price"], ab["max_price"], ab["deal_date"]) == (D("1.00"), D("2.01"), d(2026, 2, 1))
    assert out[("A", "C")]["deal_value"] == D("0.05")
    assert out[("A", "Z")]["deal_value"] is None


def test_latest_pull_then_lowest_price_then_lowest_id(spark):
    rows = [("9", "A", "B", D("5.00"), d(2026, 1, 3), "x"), ("7", "A", "B", D("5.00"), d(2026, 1, 3), "y"),
            ("1", "A", "B", D("6.00"), d(2026, 1, 3), "z"), ("0", "A", "B", D("1.00"), d(2026, 1, 2), "w")]
    r = by_route(deals.score_routes(facts(spark, rows), d(2026, 2, 1)))[("A", "B")]
    assert (r["quote_id"], r["quote_price"], r["scored_link"]) == ("7", D("5.00"), "y")


def test_history_is_strictly_before_run_date(spark):
    rows = [("1", "A", "B", D("5.00"), d(2026, 1, 3), None), ("2", "A", "B", D("50.00"), d(2026, 1, 4), None)]
    r = by_route(deals.generate_deals(facts(spark, rows), d(2026, 1, 4)))[("A", "B")]
    assert r["quote_price"] == D("5.00") and r["max_price"] == D("5.00")
    assert deals.generate_deals(facts(spark, rows), d(2026, 1, 3)).count() == 0


def test_top_three_nulls_last_ties_by_destination(spark):
    rows = [("A", "D1", None), ("A", "D2", D("0.10")), ("A", "D3", D("0.10")), ("A", "D0", D("0.10")),
            ("A", "D4", D("0.50")), ("B", "D9", None)]
    df = spark.createDataFrame(rows, "origin_airport_cd string, destination_airport_cd string, deal_value decimal(12,2)")
    top = {(r["origin_airport_cd"], r["rank"]): r["destination_airport_cd"] for r in deals.top_deals(df).collect()}
    assert top == {("A", 1): "D4", ("A", 2): "D0", ("A", 3): "D2", ("B", 1): "D9"}


def test_links_fan_out_or_stay_null(spark):
    top = spark.createDataFrame([("A", "B", d(2026, 2, 1), 1), ("A", "C", d(2026, 2, 1), 2)],
                                "origin_airport_cd string, destination_airport_cd string, deal_date date, rank int")
    f = facts(spark, [("1", "A", "B", D("1.00"), d(2026, 2, 1), "l1"), ("2", "A", "B", D("2.00"), d(2026, 2, 1), None),
                      ("3", "A", "C", D("2.00"), d(2026, 1, 1), "old")])
    got = sorted((r["destination_airport_cd"], r["deep_link"] or "") for r in deals.attach_links(top, f, d(2026, 2, 1)).collect())
    assert got == [("B", ""), ("B", "l1"), ("C", "")]


def test_history_of_every_day_equals_daily_scoring(spark, data_root):
    from skyfare.plans import fares
    h = fares.history(spark, f"{data_root}/sf0.001")
    first, last = d(2026, 6, 1), d(2026, 6, 20)
    stacked = deals.deal_history(h, first, last)
    for day in (first, d(2026, 6, 7), last):
        expect = sorted(deals.generate_deals(h, day).collect())
        got = sorted(stacked.filter(F.col("deal_date") == day).select(*deals.DEAL_COLUMNS).collect())
        assert got == expect


def test_partials_give_the_same_deals(spark, data_root):
    from skyfare.plans import fares
    h = fares.history(spark, f"{data_root}/sf0.01")
    direct = sorted(deals.score_routes(h, d(2026, 9, 1)).collect())
    via = sorted(deals.deals_from_partials(deals.route_day_partials(h), d(2026, 9, 1)).collect())
    assert direct == via


def test_scored_price_within_route_range(spark, data_root):
    from skyfare.plans import fares
    out = fares.generate_deals_after_load(spark, f"{data_root}/sf0.01")
    bad = out.filter((F.col("quote_price") < F.col("min_price")) | (F.col("quote_price") > F.col("max_price")))
    assert bad.count() == 0
    assert out.count() == out.select("origin_airport_cd", "destination_airport_cd").distinct().count()


def test_window_forms_compose_to_the_aggregate_scoring(spark, data_root):
    from skyfare.plans import fares
    as_of = d(2026, 6, 1)
    legacy = spark.read.parquet(f"{data_root}/sf0.01/quote_fact.parquet")
    hist = deals.history_before(legacy, as_of)
    composed = deals.latest_per_route(deals.with_route_stats(hist)).select(
        "origin_airport_cd", "destination_airport_cd", "quote_price", "average_price",
        F.lit(as_of).alias("deal_date"),
        (F.when(F.col("average_price") != 0, F.round((F.col("average_price") - F.col("quote_price")) / F.col("average_price"), 2))
         .cast("decimal(12,2)")).alias("deal_value"),
        "min_price", "max_price", "quote_id")
    assert sorted(composed.collect()) == sorted(fares.generate_deals(spark, f"{data_root}/sf0.01").collect())


def test_weekend_calendar(spark):
    from skyfare.functions.dates import weekend_calendar
    cal = weekend_calendar(spark.createDataFrame([(d(2021, 3, 3),)], "as_of date")).collect()
    assert [(r["week"], r["friday"], r["sunday"]) for r in cal] == [
        (1, d(2021, 3, 5), d(2021, 3, 7)), (2, d(2021, 3, 12), d(2021, 3, 14)),
        (3, d(2021, 3, 19), d(2021, 3, 21)), (4, d(2021, 3, 26), d(2021, 3, 28))]


def test_partials_from_two_sources_combine(spark):
    legacy = facts(spark, [("9", "A", "B", D("5.00"), d(2026, 1, 3), "old"), ("8", "A", "B", D("7.00"), d(2026, 1, 2), None)])
    loaded = facts(spark, [("1", "A", "B", D("4.00"), d(2026, 1, 3), "new"), ("2", "A", "B", D("9.00"), d(2026, 1, 1), None)])
    parts = deals.route_day_partials(legacy).unionByName(deals.route_day_partials(loaded))
    via = by_route(deals.deals_from_partials(parts, d(2026, 2, 1)))[("A", "B")]
    direct = by_route(deals.score_routes(legacy.unionByName(loaded), d(2026, 2, 1)))[("A", "B")]
    assert via == direct and via["quote_id"] == "1" and via["scored_link"] == "new"


def test_links_equal_a_plain_left_join_with_a_hot_route(spark):
    top = facts(spark, [("1", "A", "B", D("5.00"), d(2026, 1, 3), None), ("2", "A", "C", D("6.00"), d(2026, 1, 3), None)])
    top = top.selectExpr("origin_airport_cd", "destination_airport_cd", "quote_price", "DATE'2026-01-03' AS deal_date")
    day = facts(spark, [(str(i), "A", "B", D("5.00"), d(2026, 1, 3), f"link{i}") for i in range(500)])
    got = sorted((r["destination_airport_cd"], r["deep_link"] or "") for r in deals.attach_links(top, day, d(2026, 1, 3)).collect())
    assert got == sorted([("B", f"link{i}") for i in range(500)] + [("C", "")])
