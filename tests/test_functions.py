"""Column expressions: rounding, UTC day keys, labels, keys and URLs."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from skyfare.functions import dates, keys, money, text


def one(spark, expr, schema=None, row=None):
    df = spark.createDataFrame([row or (1,)], schema or "x int")
    return df.select(expr.alias("v")).first()["v"]


def test_deal_value_rounds_half_away_from_zero(spark):
    schema = "a decimal(12,2), p decimal(12,2)"
    cases = [((D("2.00"), D("2.01")), D("-0.01")),   # -0.005
             ((D("2.00"), D("1.99")), D("0.01")),    # 0.005
             ((D("3.00"), D("2.00")), D("0.33")),
             ((D("0.00"), D("1.00")), None)]
    for row, want in cases:
        assert one(spark, money.deal_value(F.col("a"), F.col("p")), schema, row) == want


def test_rounded_mean_uses_exact_decimal_division(spark):
    schema = "s decimal(22,2), n bigint"
    assert one(spark, money.rounded_mean(F.col("s"), F.col("n")), schema, (D("3.03"), 2)) == D("1.52")
    assert one(spark, money.rounded_mean(F.col("s"), F.col("n")), schema, (D("10.00"), 3)) == D("3.33")


def test_utc_keys_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        just_before_midnight = int(dt.datetime(2026, 6, 19, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
        assert one(spark, dates.utc_date_key(F.lit(just_before_midnight))) == 20260619
        assert one(spark, dates.utc_date_key(F.lit(just_before_midnight + 1))) == 20260620
        assert one(spark, dates.utc_date_key(F.lit(None).cast("long"))) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_keys_and_urls(spark):
    day = F.lit(dt.date(2021, 3, 5))
    assert one(spark, dates.date_label(day, "folder")) == "05-03-2021"
    assert one(spark, dates.date_label(day, "api")) == "05/03/2021"
    assert one(spark, dates.next_weekday(day)) == dt.date(2021, 3, 12)
    assert one(spark, keys.document_key(day, F.lit("NYC"), F.lit("MIA"), F.lit(3))) == "05-03-2021/NYC_MIA_3.json"
    url = one(spark, keys.request_url("https://base.example.test/f?", F.lit("NYC"), F.lit("MIA"), day,
                                      F.date_add(day, 2)))
    assert url == ("https://base.example.test/f?flyFrom=NYC&to=MIA&dateFrom=05/03/2021&dateTo=07/03/2021"
                   "&partner=demo&v=3&sort=price&limit=1&asc=1")


def test_plain_decimal_and_epoch_text(spark):
    values = {"3.5": 3.5, " 4.0\t": 4.0, "-1": -1.0, "1e3": None, "3,5": None, "": None, "4.": 4.0, ".": None}
    for raw, want in values.items():
        assert one(spark, text.plain_decimal(F.lit(raw))) == want
    assert one(spark, dates.epoch_text_to_timestamp(F.lit("123\n"))) is None
    assert one(spark, dates.epoch_text_to_timestamp(F.lit("60"))) == dt.datetime(1970, 1, 1, 0, 1)
