"""Small table jobs: line counts, literal search, sampling, previews and row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import lines as line_ops
from skyfare.operators import sampling
from skyfare.plans import fares
from skyfare.sources.files import read_csv, read_lines
from skyfare.tables import read_table


def line_profile(spark: SparkSession, path: str) -> DataFrame:
    """Lines, and lines containing ``a`` and ``b``, over every text file under ``path``."""
    return line_ops.line_profile(read_lines(spark, path))


def lines_containing(spark: SparkSession, folder: str, needle: str = "a") -> DataFrame:
    """Lines of the documents table that contain ``needle``, numbered within each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_ops.lines_containing(line_ops.document_lines(docs), needle)


def sample_and_tag(spark: SparkSession, csv_path: str, fraction: float = 0.1, seed: int = 123,
                   show: bool = True, null_value: str | None = None) -> DataFrame:
    """A seeded Bernoulli sample of a header CSV, each kept row given a random id."""
    raw = read_csv(spark, csv_path, null_value=null_value)
    tagged = sampling.with_uuid(sampling.sample_rows(raw, fraction, seed))
    if show:
        sampling.preview(tagged, 10).show(truncate=False)
    return tagged


def keyed_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Reproducible tenth of the ratings chosen by (userId, movieId)."""
    return sampling.keyed_sample(read_table(spark, folder, "ratings"), ["userId", "movieId"], fraction, seed)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` landed answers."""
    return sampling.preview(fares.landed(spark, folder), n)


def with_row_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, each with a random 32-hex-character id."""
    return sampling.with_uuid(read_table(spark, folder, "subscribed_users"))


def read_header_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """A header CSV read back with every column as text."""
    return read_csv(spark, path, null_value=null_value)
