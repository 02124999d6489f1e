"""Landed answers: current row, status rules, offer choice and fact extraction."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyfare.operators import responses

LANDING = ("pull_date date, home_airport string, destination_airport string, week int, url string, "
           "body string, error string, landed_at timestamp")

T0 = dt.datetime(2026, 6, 1, 8, 0, 0)


def offer(price=100.0, legs=1, **over):
    o = {"flyFrom": "AAA", "flyTo": "BBB", "dTimeUTC": 1782021032, "aTimeUTC": 1782037352,
         "price": price, "deep_link": "https://www.fares.example.test/b?t=1",
         "route": [{"flyFrom": "AAA", "flyTo": "BBB"}] * legs}
    o.update(over)
    return {k: v for k, v in o.items() if v != "<missing>"}


def doc(offers):
    return json.dumps({"search_id": "s1", "currency": "EUR", "data": offers, "_results": 99})


def row(body, dest="BBB", week=1, landed=T0, error=None):
    return (dt.date(2026, 6, 1), "AAA", dest, week, "u", body, error, landed)


def classify(spark, rows):
    df = spark.createDataFrame(rows, LANDING)
    return {r["destination_airport"]: r for r in responses.classify_responses(df).collect()}


def test_status_rules_in_order(spark):
    rows = [
        row(None, "N01", error="timeout"),
        row("", "N02"),
        row(doc([offer()])[:-5], "N03"),
        row(doc([offer()]) + doc([offer()]), "N04"),
        row("[1, 2]", "N05"),
        row(json.dumps({"message": [{"param": "to", "errors": ["Unknown location"]}]}), "E01"),
        row(json.dumps({"message": None, "data": [offer()]}), "E02"),
        row(json.dumps({"search_id": "x"}), "M01"),
        row(json.dumps({"data": None}), "M02"),
        row(doc([]), "M03"),
        row(doc([offer(deep_link="<missing>")]), "I01"),
        row(doc([offer(flyTo=None)]), "I02"),
        row(doc([offer(route=None)]), "I03"),
        row(doc([offer(price=None)]), "I04"),
        row("  \n" + doc([offer()]) + " \t\r\n", "K01"),
        row(doc([offer(legs=0)]), "K02"),
        row(json.dumps({"Message": [], "data": [offer()]}), "K03"),
    ]
    got = {k: r["status"] for k, r in classify(spark, rows).items()}
    expect = {"N01": "malformed", "N02": "malformed", "N03": "malformed", "N04": "malformed",
              "N05": "malformed", "E01": "api_error", "E02": "api_error", "M01": "empty",
              "M02": "empty", "M03": "empty", "I01": "incomplete", "I02": "incomplete",
              "I03": "incomplete", "I04": "incomplete", "K01": "ok", "K02": "ok", "K03": "ok"}
    assert got == expect


def test_offer_counts(spark):
    rows = [row(None, "N01"), row(doc([]), "M03"), row(doc([offer(), offer(price=None)]), "K01"),
            row(json.dumps({"search_id": "x"}), "M01")]
    got = {k: r["n_offers"] for k, r in classify(spark, rows).items()}
    assert got == {"N01": None, "M03": 0, "K01": 2, "M01": None}


def test_cheapest_offer_wins_null_prices_last_first_on_ties(spark):
    rows = [
        row(doc([offer(50.0, deep_link="a"), offer(20.5, deep_link="b"), offer(20.5, deep_link="c")]), "T01"),
        row(doc([offer(None, deep_link="a"), offer(30.0, deep_link="b")]), "T02"),
    ]
    got = classify(spark, rows)
    assert got["T01"]["offer"]["deep_link"] == "b"
    assert str(got["T01"]["offer"]["price"]) == "20.50"
    assert got["T02"]["offer"]["deep_link"] == "b"


def test_all_null_prices_is_incomplete(spark):
    got = classify(spark, [row(doc([offer(None), offer(None)]), "I05")])
    assert got["I05"]["status"] == "incomplete"


def test_current_row_latest_landing_then_greatest_body(spark):
    later = T0 + dt.timedelta(days=2)
    rows = [row(doc([offer(10.0)]), landed=T0), row(None, landed=later, error="boom"),
            row("b-body", landed=later), row("a-body", landed=later), row("a-body", landed=later),
            row("x", dest="CCC"), row("x", dest="CCC")]
    df = spark.createDataFrame(rows, LANDING)
    cur = {r["destination_airport"]: r for r in responses.current_responses(df).collect()}
    assert cur["BBB"]["body"] == "b-body" and cur["BBB"]["landed_at"] == later
    assert len(cur) == 2
    again = responses.current_responses(responses.current_responses(df))
    assert sorted(again.collect()) == sorted(responses.current_responses(df).collect())


def test_fact_columns_use_utc_days_and_legs(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        late_evening = int(dt.datetime(2026, 6, 19, 23, 30, tzinfo=dt.timezone.utc).timestamp())
        rows = [row(doc([offer(dTimeUTC=late_evening, aTimeUTC=late_evening + 7200, legs=2)]), "F01"),
                row(doc([offer(legs=0)]), "F02")]
        facts = {r["requested_destination"]: r for r in
                 responses.load_facts(spark.createDataFrame(rows, LANDING), "2026-12-01 00:00:00").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    f = facts["F01"]
    assert (f["date_departure_key"], f["date_return_key"], f["date_arrival_key"]) == (20260619, 20260619, 20260620)
    assert f["direct_flight"] is False and facts["F02"]["direct_flight"] is True
    assert f["quote_datetime"] == dt.datetime(2026, 12, 1)
    assert f["requested_origin"] == "AAA" and f["week"] == 1


def test_quote_ids_are_stable_and_distinct(spark):
    rows = [row(doc([offer()]), "Q01", week=w) for w in (1, 2, 3)] + [row(doc([offer()]), "Q02")]
    df = spark.createDataFrame(rows, LANDING)
    first = sorted(r["quote_id"] for r in responses.load_facts(df, T0).collect())
    second = sorted(r["quote_id"] for r in responses.load_facts(df, T0).collect())
    assert first == second and len(set(first)) == 4 and all(len(q) == 64 for q in first)


def test_accepted_plus_rejected_cover_every_key(spark):
    rows = [row(None, "N01"), row(doc([]), "M03"), row(doc([offer()]), "K01"), row(doc([offer()]), "K01")]
    df = spark.createDataFrame(rows, LANDING)
    facts = responses.load_facts(df, T0).select(F.col("requested_destination").alias("d"))
    rejects = responses.load_rejects(df).select(F.col("destination_airport").alias("d"))
    keys = [r["d"] for r in facts.unionByName(rejects).collect()]
    assert sorted(keys) == ["K01", "M03", "N01"]


def test_link_with_quote_and_escaped_city_survive(spark):
    # Made-up link containing an apostrophe and an escaped non-ASCII city name.
    body = doc([offer(deep_link="https://www.fares.example.test/b?city=L'Aquila", cityTo="Terraøst")])
    facts = responses.load_facts(spark.createDataFrame([row(body, "Q03")], LANDING), T0).collect()
    assert facts[0]["deep_link"] == "https://www.fares.example.test/b?city=L'Aquila"


def test_loading_shuffles_no_accepted_bodies(spark, tmp_dir):
    # Two answers that landed at one time, of which the greater text counts, and a later one.
    rows = [row(None, "A"), row(json.dumps({"data": []}), "A"), row("x", "B"), row("x", "B"), row(None, "C")]
    landed = spark.createDataFrame(rows, LANDING)
    rejects = responses.reject_rows(responses.current_outcomes(landed, T0))
    assert sorted(map(str, rejects.collect())) == sorted(map(str, responses.load_rejects(landed).collect()))
    assert rejects.count() == 3

    landed.where("destination_airport = 'C'").write.parquet(f"{tmp_dir}/landed")
    stored = spark.read.parquet(f"{tmp_dir}/landed")

    def gathers_bodies(df):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        return any("partial_max" in line and "body, body#" in line for line in plan.splitlines())

    assert gathers_bodies(responses.current_responses(stored)) and not gathers_bodies(responses.load_facts(stored, T0))
