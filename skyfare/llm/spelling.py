"""Spelling variants: words that differ from a much commoner word by one letter.

Two words at one error apart agree in their first or in their last half, so words are
dealt out by halves and compared only with those that share one. The halves are cut for the
shorter of both lengths, so each word goes to the groups of its own length and of the one
below. Within a group, a bit-sliced index holds one bit set per position and letter: bit k is
set when word k has that letter there. Reading a word letter by letter updates the sets of
words that match so far without an error, with one letter replaced, and with one letter
inserted (looked up one position on), each for all words of the group at once.

A group of more than ``CELL_WORDS`` words is cut into squares of that side, every part of it
against every other, so none is held whole by a task.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.tables import written
from skyfare.llm.text import lower_ascii

LETTERS = r"[A-Za-zÀ-ÿ]"
CELL_WORDS = 20_000


def words_with_slips(documents: DataFrame, min_length: int = 7, slip_every: int = 31) -> DataFrame:
    """One row per long word of every text, some with a letter left out to stand for misspellings.

    Words are maximal runs of letters, lower-cased from A to Z. A word loses a letter when
    ``slip_every`` divides the checksum of its document's id and itself. Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    run = documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("run"))
    mark = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run"))
    at = (mark % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(mark % slip_every == 0, shorter).otherwise(F.col("run")).alias("word")
    return run.select(word).where(F.length("word") >= min_length)


def by_halves(words: DataFrame, shortest: int) -> DataFrame:
    """Every word under the halves that it may share: key, rest (the other half, read away from the key) and n.

    The key starts with ``<`` for a first and ``>`` for a last half, and with the lower of the
    two lengths that are compared under it.
    """
    length = F.length("word")
    keyed = []
    for lower in (length, length - 1):
        half = F.floor(lower / 2).cast("int")
        first = F.struct(F.concat(F.lit("<"), lower, F.lit(":"), F.substring("word", F.lit(1), half)).alias("key"),
                         F.substring("word", half + 1, length).alias("rest"), lower.alias("lower"))
        left = length - (lower - half)
        last = F.struct(F.concat(F.lit(">"), lower, F.lit(":"), F.substring("word", left + 1, length)).alias("key"),
                        F.reverse(F.substring("word", F.lit(1), left)).alias("rest"), lower.alias("lower"))
        keyed += [first, last]
    return words.select("n", F.inline(F.array(*keyed))).where(F.col("lower") >= shortest).drop("lower")


def in_cells(keyed: DataFrame, size: int) -> DataFrame:
    """Add the cell of its key in which a word ``asks`` for others or is ``held`` in the index."""
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / size).cast("int").alias("cuts")).where("cuts > 1")
    cut = keyed.join(large, "key", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own = F.pmod(F.xxhash64("rest"), F.col("cuts")).cast("int")

    def cell(row, column, asks, held):
        return F.struct((row * F.col("cuts") + column).alias("cell"), asks.alias("asks"), held.alias("held"))

    parts = F.sequence(F.lit(0), F.col("cuts") - 1)
    asking = F.transform(parts, lambda other: cell(F.col("own"), other, F.lit(True), other == F.col("own")))
    holding = F.transform(F.filter(parts, lambda other: other != F.col("own")), lambda other: cell(other, F.col("own"), F.lit(False), F.lit(True)))
    return cut.withColumn("own", own).select("key", "rest", "n", F.inline(F.concat(asking, holding)))


class PositionIndex:
    """For each position and letter, the set of words that have it there, as the bits of an integer."""

    def __init__(self, words: list[str]):
        self.words = words
        self.at = defaultdict(int)
        self.of_length = defaultdict(int)
        for k, word in enumerate(words):
            bit = 1 << k
            self.of_length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def one_error(self, word: str) -> Iterator[int]:
        """Numbers of the words with exactly one letter of ``word`` replaced or one inserted."""
        at = self.at.get
        exact, replaced, inserted = (1 << len(self.words)) - 1, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            inserted = (inserted | exact) & at((i + 1, letter), 0)
            same = exact & here
            replaced = replaced & here | exact ^ same
            exact = same
        found = replaced & self.of_length.get(len(word), 0) | (inserted | exact) & self.of_length.get(len(word) + 1, 0)
        while found:
            lowest = found & -found
            yield lowest.bit_length() - 1
            found ^= lowest


def near_in_cell(key: str, rows: list[tuple]) -> Iterator[tuple[str, str, int]]:
    """(word, near word, its n) in both directions, for the rows (rest, n, asks, held) of one cell."""
    side, lower, shared = key[0], *key[1:].split(":", 1)
    half = int(lower) // 2
    length = int(lower) - len(shared)
    held = [(rest, n) for rest, n, _, holds in rows if holds]
    index = PositionIndex([rest for rest, _ in held])
    for rest, n, asks, _ in rows:
        if not asks or len(rest) != length:
            continue
        for k in index.one_error(rest):
            other, other_n = held[k]
            pair = [shared + r if side == "<" else r[::-1] + shared for r in (rest, other)]
            if side == ">" and pair[0][:half] == pair[1][:half]:
                continue  # found under the first half
            yield pair[0], pair[1], other_n
            if len(other) > length:
                yield pair[1], pair[0], n


def near_words(words: DataFrame, shortest: int = 1, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, near, near_n) for all words exactly one inserted, deleted or replaced code point apart.

    ``words`` has distinct words of at least ``shortest`` code points and their counts n.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for (key, _), members in itertools.groupby(rows, lambda row: row[:2]):
            members = [row[2:] for row in members]
            if len(members) > 1:
                for pair in near_in_cell(key, members):
                    found.append(pair)
                    if len(found) == 50_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])
                        found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])

    cells = in_cells(by_halves(words, shortest), cell_words).select("key", "cell", "rest", "n", "asks", "held")
    grouped = cells.repartition("key", "cell").sortWithinPartitions("key", "cell")
    return grouped.mapInArrow(compared, "word string, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word reached from ``form`` by following forms.

    Each round doubles the steps taken. A form is many times commoner than its word, so chains are short.
    """
    now = written(forms.withColumn("root", F.col("form")), "forms")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(now.join(further, "root", "left"), "forms")
        if moved.where("next IS NOT NULL").isEmpty():
            return now
        now = moved.select("word", "form", "form_n", F.coalesce("next", "root").alias("root"))


def spelling_groups(words: DataFrame, shortest: int = 1, times: int = 10) -> DataFrame:
    """Each word with its form: the commonest near word, if that is at least ``times`` as common.

    ``words`` has distinct words and their counts n. Also returned are the number of near words,
    the form's count, and the root, the last word when forms are followed (the word itself if it
    has none). Of equally common near words the first in code-point order counts.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
    near = near_words(words, shortest).groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = written(words.join(near, "word", "left"), "near-words")
    common = -F.col("best.rarity")
    forms = known.where(common >= times * F.col("n")).select("word", F.col("best.near").alias("form"), common.alias("form_n"))
    return known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near")).join(with_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, folder: str, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Spelling groups among the long words of all documents."""
    words = words_with_slips(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), min_length)
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    return spelling_groups(written(counted, "vocabulary"), min_length)
