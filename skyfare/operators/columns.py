"""Column reshaping and de-duplication helpers used by the loading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def reshape_columns(df: DataFrame, rename: dict | None = None, drop=(), replace: dict | None = None) -> DataFrame:
    """Rename, replace (by expression) and drop columns in one step."""
    if rename:
        df = df.withColumnsRenamed(rename)
    if replace:
        df = df.withColumns(replace)
    if drop:
        df = df.drop(*drop)
    return df


def distinct_rows(df: DataFrame, columns) -> DataFrame:
    """Distinct combinations of ``columns`` (a ``GROUP BY`` without aggregates)."""
    return df.select(*columns).distinct()
