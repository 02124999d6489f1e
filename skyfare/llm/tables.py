"""Small helpers for steps that read a result several times or filter by a bounded table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.session import scratch_path

BUCKETS = 1 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder, so that lost executors cost no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_in(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key may be among ``members``; a few others pass too.

    Keys are compared by hash bucket. There are at most ``BUCKETS`` of them, 4 MB, however
    many members there are, so they are broadcast and ``df`` isn't shuffled.
    """
    def bucket(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")

    wanted = F.broadcast(members.select(bucket(F.col(key)).alias("wanted_bucket")).distinct())
    return df.join(wanted, bucket(F.col(key)) == F.col("wanted_bucket"), "left_semi")


def join_totals(df: DataFrame, totals: DataFrame, on: list[str], spread: str, copies: int = 32) -> DataFrame:
    """``df`` with the columns of ``totals``, one row per key, null keys matching each other.

    One key may hold a large share of ``df``: its rows are dealt out over ``copies`` copies of
    the key's total by a hash of the ``spread`` column.
    """
    names = {name: f"total_{name}" for name in on}
    copied = totals.withColumnsRenamed(names).withColumn("total_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    same = F.pmod(F.xxhash64(spread), F.lit(copies)).cast("int") == F.col("total_copy")
    for name, other in names.items():
        same &= F.col(name).eqNullSafe(F.col(other))
    return df.join(copied, same, "left").drop("total_copy", *names.values())
