"""Text expressions: line splitting and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def split_lines(text: Column) -> Column:
    """Lines of a text, split at \\n, \\r\\n or \\r.

    One final terminator ends the last line rather than starting an empty one,
    and an empty text has no lines.
    """
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text.isNull() | (F.length(text) == 0), F.array().cast("array<string>")) \
        .otherwise(F.split(body, LINE_BREAK, -1))


def plain_decimal(text: Column) -> Column:
    """A plain decimal number (``3.5``, `` 4.0 ``) as a double; anything else gives null.

    White space around the number is ignored; commas, words, exponents and
    empty text are not numbers here.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+\z", "")
    plain = F.when(trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), trimmed)
    return plain.try_cast("double")


def trimmed(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")
