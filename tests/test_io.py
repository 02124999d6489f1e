"""Readers and writers round trip exactly; partition replacement is idempotent."""

import datetime as dt
import os

from skyfare import sinks

LANDING = ("pull_date date, home_airport string, destination_airport string, week int, url string, "
           "body string, error string, landed_at timestamp")


def test_replace_partitions_is_idempotent(spark, tmp_dir):
    target = os.path.join(tmp_dir, "facts")
    base = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2))], "v int, p date")
    sinks.replace_table(base, target, "p")
    fresh = spark.createDataFrame([(3, dt.date(2026, 1, 2)), (4, dt.date(2026, 1, 3))], "v int, p date")
    sinks.replace_partitions(fresh, target, "p")
    once = sorted(map(tuple, spark.read.parquet(target).collect()))
    sinks.replace_partitions(fresh, target, "p")
    twice = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert once == twice == [(1, dt.date(2026, 1, 1)), (3, dt.date(2026, 1, 2)), (4, dt.date(2026, 1, 3))]


def test_report_csv_keeps_surrounding_spaces(spark, tmp_dir):
    path = os.path.join(tmp_dir, "report")
    report = spark.createDataFrame([("Same (2000) ", 3, 2.5), (" Lead", 1, None)],
                                   "title string, qty_ratings bigint, avg_rating double")
    sinks.write_report_csv(report, path)
    back = spark.read.schema("title string, qty_ratings bigint, avg_rating double").option("header", True).csv(path)
    assert sorted(map(tuple, back.collect())) == [(" Lead", 1, None), ("Same (2000) ", 3, 2.5)]
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_command_line_deals_and_serve(spark, data_root, tmp_dir):
    from skyfare.__main__ import main
    from skyfare.plans import fares
    folder = f"{data_root}/sf0.001"
    out = os.path.join(tmp_dir, "deals")
    main(["deals", "--tables", folder, "--as-of", "2026-10-01", "--out", out])
    assert sorted(spark.read.parquet(out).collect()) == sorted(fares.generate_deals_after_load(spark, folder).collect())
    root = os.path.join(tmp_dir, "run")
    main(["serve", "--tables", folder, "--as-of", "2026-10-01", "--root", root])
    outbox = spark.read.parquet(os.path.join(root, "outbox"))
    assert sorted(map(tuple, outbox.collect())) == sorted(map(tuple, fares.build_deal_outbox(spark, folder).collect()))


def test_command_line_lines_and_sample(spark, tmp_dir, capsys):
    from skyfare.__main__ import main
    source, out = os.path.join(tmp_dir, "rows.csv"), os.path.join(tmp_dir, "sample")
    with open(source, "w", encoding="utf-8") as fh:
        fh.write("name\n" + "".join(f"row {i}\n" for i in range(50)))
    main(["sample", "--csv", source, "--fraction", "1.0", "--out", out])
    assert sorted(r["name"] for r in spark.read.parquet(out).collect()) == sorted(f"row {i}" for i in range(50))
    capsys.readouterr()
    main(["lines", "--text", source])
    assert "51" in capsys.readouterr().out
