"""Writers: landing store, partition replacement, tables, reports and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _rebalanced(df: DataFrame, partition_by: str) -> DataFrame:
    """Group rows of one output partition into few tasks before a partitioned write.

    The rebalance hint lets adaptive execution merge small partitions and
    split a very large one, so a day gets a few right-sized files instead of
    one file per task, and a hot day is still written by several tasks.
    """
    return df.hint("rebalance", partition_by)


def write_landing(responses: DataFrame, root: str) -> None:
    """Append fetched answers to the landing store, partitioned by pull date.

    Appends never rewrite earlier partitions; failures and repeats are kept.
    """
    _rebalanced(responses, "pull_date").write.mode("append").partitionBy("pull_date").parquet(root)


def replace_partitions(df: DataFrame, target: str, partition_by: str, covered=()) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    A rerun of the same input rewrites the same partitions with the same rows,
    so loading a day twice never doubles it. ``covered`` lists the partition
    values that ``df`` answers for: those without a row in it are replaced by an
    empty partition, so rows that no longer hold don't outlive a reload.
    """
    (_rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(target))
    if not covered:
        return
    held = {row[0] for row in df.select(partition_by).distinct().collect()}
    for value in set(covered) - held:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        df.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{target}/{partition_by}={name}")


def replace_table(df: DataFrame, target: str, partition_by: str | None = None) -> None:
    """Drop and recreate a derived table as a whole."""
    if partition_by:
        df = _rebalanced(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace a catalog table (optionally stored at ``path``)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", **properties) -> None:
    """Write a table over JDBC, replacing it by default."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a small, bounded report as one CSV file with a header.

    Text is written as is: the writer's default trimming of surrounding spaces
    is switched off, since a trailing space makes a different title.
    """
    (report.coalesce(1).write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_route_seed(seed: DataFrame, path: str) -> None:
    """Write homes and their destinations as a seed file that ``read_route_seed`` reads."""
    (seed.select("home_airport", "destination_airport").write.mode("overwrite").option("header", True).option("sep", ";")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json_lines(df: DataFrame, root: str, partition_by: str) -> None:
    """Write records as JSON lines under ``<root>/<partition_by>=<value>/``.

    Only the partitions present are replaced, so a rerun of one day is
    idempotent. Documents land as rows of a few files per day rather than
    a file per document.
    """
    (_rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", False).partitionBy(partition_by).json(root))
