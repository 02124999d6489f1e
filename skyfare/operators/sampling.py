"""Sampling, previews and row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli, no replacement)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample(df: DataFrame, keys, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Keep whole keys chosen by a seeded hash of their values.

    The choice depends only on key values, ``fraction`` and ``seed``, never on
    partitioning, order or run, so any engine computing the same hash can
    reproduce it.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_BUCKETS))
    return df.filter(h < F.lit(int(round(fraction * _BUCKETS))))


def with_uuid(df: DataFrame, name: str = "uuid") -> DataFrame:
    """Add a random 32-hex-character id per row, from the built-in ``uuid()``."""
    return df.withColumn(name, F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller)."""
    return df.limit(n)


def with_udf(df: DataFrame, name: str, fn, return_type, *columns, deterministic: bool = True) -> DataFrame:
    """Apply a user function as a column; prefer a pandas function for batch speed.

    Pass a function decorated with ``pandas_udf`` to run it over Arrow batches;
    a plain function becomes a row-at-a-time UDF.
    """
    from pyspark.sql.functions import udf
    f = fn if hasattr(fn, "evalType") else udf(fn, return_type)
    if not deterministic:
        f = f.asNondeterministic()
    return df.withColumn(name, f(*[F.col(c) for c in columns]))
