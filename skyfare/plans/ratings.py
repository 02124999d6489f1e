"""Rating jobs: load the export into tables, per-title statistics, the top-ten report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare import sinks
from skyfare.operators import ratings as ops
from skyfare.sources.files import read_csv
from skyfare.tables import read_table

REPORT_SCHEMA = "title string, qty_ratings bigint, avg_rating double"


def load_ratings(spark: SparkSession, ratings_csv: str, movies_csv: str, database: str,
                 location: str, null_value: str | None = None) -> DataFrame:
    """Read both exports as header CSV text, type the ratings, replace both tables.

    Tables are ``<database>.movies`` and ``<database>.ratings`` in the session
    catalog, stored under ``location``. Returns the typed ratings as loaded.
    For an external database use :func:`skyfare.sinks.write_jdbc` with the
    same frames.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    movies = read_csv(spark, movies_csv, null_value=null_value)
    typed = ops.type_ratings(read_csv(spark, ratings_csv, null_value=null_value))
    sinks.save_table(movies, f"{database}.movies", f"{location}/movies")
    sinks.save_table(typed, f"{database}.ratings", f"{location}/ratings")
    return spark.table(f"{database}.ratings")


def most_rated_titles(spark: SparkSession, database: str, report_path: str, k: int = 10) -> DataFrame:
    """Report the ``k`` most-rated titles from the loaded tables as one CSV file.

    Returns the report read back from that file.
    """
    stats = ops.rating_stats(spark.table(f"{database}.ratings"), spark.table(f"{database}.movies"))
    sinks.write_report_csv(ops.top_titles(stats, k), report_path)
    return (spark.read.schema(REPORT_SCHEMA).option("header", True).csv(report_path)
            .orderBy("qty_ratings", "title", ascending=[False, True]))


def rating_stats_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count and mean per title over the whole export."""
    raw = read_table(spark, folder, "ratings")
    return ops.rating_stats(ops.type_ratings(raw), read_table(spark, folder, "movies"))


def invalid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows that fail typing or name no movie, with the reason."""
    return ops.invalid_ratings(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by two or more movies."""
    return ops.title_collisions(read_table(spark, folder, "movies"))
