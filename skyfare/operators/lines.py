"""Line counts and literal search over text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.text import split_lines


def line_profile(lines: DataFrame, needles=("a", "b"), column: str = "value") -> DataFrame:
    """All lines and, per needle, lines containing it, in one pass (lines, not occurrences)."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    aggs += [F.count_if(F.col(column).contains(n)).alias(f"n_{n}") for n in needles]
    return lines.agg(*aggs)


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of each document, numbered from 1, terminators removed."""
    return docs.select(id_col, F.posexplode(split_lines(F.col(text_col))).alias("_pos", "line")) \
        .select(id_col, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def lines_containing(lines: DataFrame, needle: str, column: str = "line") -> DataFrame:
    """Lines containing ``needle`` literally and case-sensitively."""
    return lines.filter(F.col(column).contains(F.lit(needle)))
