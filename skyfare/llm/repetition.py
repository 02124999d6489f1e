"""Quality rules on repetition within a text, found with a suffix array over its words.

Neighbours in the suffix array with a long common prefix are the occurrences of a repeated
passage. The longest prefix that a suffix shares with either neighbour gives the maximal
repeated passage that starts there; the union of these spans is the repeated part of the
text. A text passes when neither the repeated part nor the longest single repeat is too
large. Null and empty texts have no words and no repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits for a text; repeats of fewer than ``window`` words don't count.

    A passage and its copy cover twice its length, so a limit on the longest repeat only
    matters below half of that on the repeated part.
    """

    window: int = 8
    min_words: int = 20
    max_repeated_percent: int = 30
    max_longest_percent: int = 10


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes``, and the ranks of all 1-, 2-, 4-, ... word prefixes on the way."""
    n = len(codes)
    levels = [np.append(codes, -1)]
    order, step = np.argsort(codes, kind="stable"), 1
    while True:
        ranks = levels[-1]
        keys = (ranks[:n].astype(np.int64) << 32) + ranks[np.minimum(np.arange(n) + step, n)] + 1
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        fresh = np.empty(n + 1, np.int32)
        fresh[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        fresh[n] = -1
        levels.append(fresh)
        step *= 2
        if fresh[order[-1]] == n - 1 or step >= n:
            return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each suffix and the next in ``order``."""
    n = len(order)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = (levels[k][a] == levels[k][b]) & (np.maximum(a, b) + (1 << k) <= n)
        grown = same * (1 << k)
        shared += grown
        a += grown
        b += grown
    return shared


def repeated_part(codes: np.ndarray, window: int) -> tuple[int, int]:
    """Words inside maximal repeats of at least ``window`` words, and the longest repeat."""
    if len(codes) <= window:
        return 0, 0
    # Only words that occur twice can lie in a repeat; without a run of them there is none.
    often = np.bincount(codes)[codes] > 1
    ends = np.cumsum(often)
    if not (ends[window - 1 :] - np.append(0, ends[:-window]) == window).any():
        return 0, 0
    order, levels = suffix_order(codes)
    shared = common_prefixes(order, levels)
    longest = np.zeros(len(codes), np.int64)
    longest[order] = np.maximum(np.append(shared, 0), np.append(0, shared))
    starts = np.flatnonzero(longest >= window)
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return int((np.cumsum(change[:-1]) > 0).sum()), int(longest.max()) if len(starts) else 0


def measure(text: bytes, window: int) -> tuple[int, ...]:
    """The values of ``FIELDS`` for one text in UTF-8."""
    words = text.split()
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    joined = b"".join(words)
    word_chars = len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), *repeated_part(codes, window)


def repetition(text: str | Column, window: int = 8) -> Column:
    """A struct of ``FIELDS`` (all long) for each whole text."""

    @F.arrow_udf(", ".join(f"{f} long" for f in FIELDS))
    def measured(texts: pa.Array) -> pa.Array:
        found = [measure(t.as_buffer().to_pybytes() if t.is_valid else b"", window) for t in texts.cast(pa.large_binary())]
        columns = np.array(found, np.int64).reshape(len(found), len(FIELDS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(FIELDS))

    return measured(text)


def judged(measures: Column, rules: RepetitionRules) -> tuple[Column, Column]:
    """Whether a text fails the plain rules, and whether it passes all."""
    n, repeated, longest = (measures[f] for f in ("n_words", "n_repeat_words", "longest_repeat"))
    failed = (n < rules.min_words) | (100 * repeated > rules.max_repeated_percent * n)
    return failed, ~failed & (100 * longest <= rules.max_longest_percent * n)


def keep_unrepetitive(df: DataFrame, text: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Only the rows whose text passes; all columns stay as they are."""
    return df.where(judged(repetition(F.col(text), rules.window), rules)[1])


def repetition_report(spark: SparkSession, folder: str, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Measures and verdict for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", repetition("text", rules.window).alias("m"))
    failed, kept = judged(F.col("m"), rules)
    return documents.select("doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept"))
