"""Running totals along a time line whose keys may be too long for one task.

A window over a whole key holds all its rows in one task. Here keys are cut into spans of
time. One row per key and span is enough to know what came before a span, and is put in front
of it, so that the window only ever runs within one span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def running(df: DataFrame, keys: list[str], at: str, totals: dict, before=(), span_seconds: int = DAY_SECONDS) -> DataFrame:
    """Replace each column in ``totals`` by its running total up to each row.

    ``totals`` maps columns to ``F.sum`` or ``F.max``, under which null counts as nothing. Rows at
    the same time count together: they are all included, or all left out for columns listed in
    ``before``. ``at`` is a timestamp without nulls.
    """
    width = span_seconds * 1_000_000
    placed = df.select("*", F.unix_micros(F.col(at)).alias("_at"))
    placed = placed.select("*", F.floor(F.col("_at") / width).cast("long").alias("_span"))
    spans = placed.groupBy(*keys, "_span").agg(*(how(name).alias(name) for name, how in totals.items()))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*keys, "_span", (F.col("_span") * width - 1).alias("_at"), F.lit(True).alias("_carried"),
                           *(how(name).over(earlier).alias(name) for name, how in totals.items()))
    in_span = Window.partitionBy(*keys, "_span").orderBy("_at")

    def total(name: str) -> F.Column:
        frame = in_span.rangeBetween(Window.unboundedPreceding, -1 if name in before else Window.currentRow)
        return totals[name](name).over(frame).alias(name)

    rows = placed.unionByName(carried, allowMissingColumns=True)
    summed = rows.select("_carried", *(total(c) if c in totals else F.col(c) for c in df.columns))
    return summed.filter(F.col("_carried").isNull()).drop("_carried")
