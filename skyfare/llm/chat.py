"""Training examples from conversations, one for each assistant turn.

A turn is written as ``### role: text</turn>`` and a line end. An example holds one
assistant reply as its target and all turns before it as context; only the reply is to be
trained on, and ``loss_start`` and ``loss_chars`` say where it lies (code points). Turns
after the last reply would be lost, so they come as one more example without a target.
Signs that could form a control string are escaped inside texts and roles, and
``unescaped`` gives them back exactly.

Null texts and roles count as empty. Turns are ordered by number, then role and text;
repeated rows are kept. An example holds its whole context, so the output grows with the
square of a conversation's length; all turns of one conversation meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Escaped first to last, given back last to first.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))
OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"


def escaped(text: Column, signs: int = 3) -> Column:
    for plain, safe in ESCAPES[:signs]:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def assistant_examples(turns: DataFrame, assistant: str = "assistant") -> DataFrame:
    """One row per example: conv_id, example (from 1), formatted, loss_start, loss_chars.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    whole = whole.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), escaped(t.role, 4), F.lit(MIDDLE), escaped(t.text), F.lit(CLOSE))).alias("pieces"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.element_at("turns", i).role == assistant) | (i == last))
    each = whole.select("conv_id", "turns", "pieces", F.posexplode(ends).alias("example", "end"))
    target = F.element_at("turns", F.col("end"))
    trained = target.role == assistant
    formatted = F.array_join(F.slice("pieces", F.lit(1), F.col("end")), "")
    reply = F.length(escaped(target.text))
    return each.select(
        "conv_id", (F.col("example") + 1).alias("example"), formatted.alias("formatted"),
        F.when(trained, F.length(formatted) - len(CLOSE) - reply).alias("loss_start"),
        F.when(trained, reply).otherwise(0).alias("loss_chars"))


def trained_text(formatted: Column, start: Column, chars: Column) -> Column:
    """The text under an example's loss mask, as it was in the conversation."""
    return F.when(start.isNull(), "").otherwise(unescaped(F.substring(formatted, start + 1, chars)))


def read_turns(formatted: Column) -> Column:
    """The turns written in an example: an array of structs of role and text."""
    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(OPEN) + 1), F.length(piece))
        role = F.substring_index(body, MIDDLE, 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(body, F.length(role) + len(MIDDLE) + 1, F.length(body))).alias("text"))

    return F.transform(F.filter(F.split(formatted, CLOSE), lambda p: p != ""), turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, trained text and their digests."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("example", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("text")))), lambda e: e.text)
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("all_turns"), F.array_join(parts, "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = whole.withColumn("all_turns", read_turns(F.col("all_turns")))
    return turns.select(
        "conv_id", F.size("all_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("all_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
