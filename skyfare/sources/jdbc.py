"""JDBC tables, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, **properties) -> DataFrame:
    """Read a database table; with a numeric partition column, in parallel ranges.

    Without bounds the table arrives through a single connection, which only
    suits small dimensions.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
