"""Personal data and credentials in texts: strict patterns plus candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers of a strict form are always
reported. Beyond these, generous generators propose every longer run of signs with a digit,
every long number and every value assigned to a telling word; proposals may overlap.
Boosted trees judge each by its format (length, share of digits and capitals, variety of
signs, check sum) and context (a word such as ``password`` before it). What passes the
calibrated threshold and overlaps nothing better is reported as ``secret``; of equally good
ones, the longest.

The trees learn from a bounded sample of texts without hand-made labels: strict matches and
values assigned to a telling word are positive; plain words, versions and other numbers are
negative; long mixtures of letters and digits without such a word are left for the trees to
judge. Format and context should each be enough: so a text also gives one of its words as if
assigned to a telling word, and its assigned mixtures as if they stood alone, both as
positive, unless it is held back. The threshold is the lowest that keeps the wanted
precision on texts held back.

Positions are code points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import boosting
from skyfare.llm.batches import slices

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
RUN = re.compile(r"[A-Za-z0-9_/+.-]{8,}")
NUMBER = re.compile(r"[0-9][0-9 ().-]{7,}[0-9]")
TELLING_WORD = r"(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key|credential)s?[\"']?\s*[=:]\s*[\"']?"
TELLING = re.compile(TELLING_WORD + "$", re.I)
ASSIGNED = re.compile(TELLING_WORD + r"([^\s\"'&]+)", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Judge(NamedTuple):
    trees: list
    threshold: float


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back to the start of the name, so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """Matches of the strict patterns, by kind and start."""
    found = [Span("email", *s) for s in emails(text)]
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    return found + [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def features(text: str, start: int, end: int) -> tuple[float, ...]:
    value = text[start:end]
    digits = [c for c in value if c.isdigit()]
    letters = sum(c.isalpha() for c in value)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return (len(value), len(digits), len(digits) / len(value), letters, sum(c.isupper() for c in value) / len(value), len(set(value)) / len(value),
            changes, len(value) - letters - len(digits), float(luhn("".join(digits))), float(bool(TELLING.search(text, max(0, start - 40), start))),
            float(start > 0 and text[start - 1] in "=\"':+"))


def proposals(text: str, plain_words: bool = False) -> list[tuple[int, int]]:
    """Candidates of every generator; those of different generators may overlap."""
    long = [(m.start(), m.start() + len(m[0].rstrip("./-"))) for pattern in (RUN, NUMBER) for m in pattern.finditer(text)]
    found = {(a, b) for a, b in long if b - a >= 8 and (plain_words or any(c.isdigit() for c in text[a:b]))}
    found |= {(m.start(1), m.start(1) + len(value)) for m in ASSIGNED.finditer(text) if (value := m[1].rstrip(".,;:)]}"))}
    return sorted(found)


def weak_label(text: str, start: int, end: int, strict: list[Span]) -> int | None:
    """1 for personal data, 0 for anything ordinary, None where only the trees can tell."""
    if any(s.start < end and start < s.end for s in strict) or TELLING.search(text, max(0, start - 40), start):
        return 1
    value = text[start:end]
    mixed = sum(c.isdigit() for c in value) >= 1 and sum(c.isalpha() for c in value) >= 4 and len(value) >= 16
    return None if mixed else 0


def learn(documents: DataFrame, most_texts: int = 4_000, precision: float = 0.98) -> Judge:
    """Fit trees and threshold on at most ``most_texts`` texts, taken by a hash of their id; each gives 50 candidates at most.

    Only texts with four digits in a row are taken, since others have few candidates.
    """
    rows = "label int, part int, features array<double>"

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, text in zip(batch.column("part").to_pylist(), batch.column("text").to_pylist()):
                strict = strict_spans(text or "")
                spans = proposals(text or "", plain_words=True)
                spans = sorted(spans, key=lambda s: not any(c.isdigit() for c in text[s[0] : s[1]]))[:50]
                found += [(label, part, features(text, a, b)) for a, b in spans if (label := weak_label(text, a, b, strict)) is not None]
                if part and (words := (text or "").split()):
                    word = words[len(text) % len(words)]
                    found.append((1, part, features(f"password={word}", 9, 9 + len(word))))
                    alone = [text[a:b] for a, b in spans if TELLING.search(text, max(0, a - 40), a)]
                    found += [(1, part, features(value, 0, len(value))) for value in alone if weak_label(value, 0, len(value), []) is None]
            labels, parts, values = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(parts, pa.int32()), pa.array(values, pa.list_(pa.float64()))], ["label", "part", "features"])

    order = F.xxhash64(F.lit("sample"), "doc_id")
    has_digit = F.col("text").rlike("[0-9]{4}")
    chosen = documents.where(has_digit).select("doc_id").orderBy(order, "doc_id").limit(most_texts)
    texts = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select((F.pmod(order, F.lit(4))).cast("int").alias("part"), "text")
    sample = texts.mapInArrow(labelled, rows).toPandas()
    if sample["label"].nunique() < 2:
        return Judge([], 1.1)
    sample = sample.sort_values(["part", "label", "features"], key=lambda c: c.map(str) if c.name == "features" else c)
    x, y, held = np.stack(sample["features"].to_numpy()), sample["label"].to_numpy(float), sample["part"].to_numpy() == 0
    trees = boosting.fit(x[~held], y[~held])
    scores, truth = boosting.probability(trees, x[held]), y[held]
    good = [t for t in np.linspace(0.5, 0.95, 10) if (scores >= t).any() and truth[scores >= t].mean() >= precision]
    return Judge(trees, float(good[0]) if good else 0.95)


def all_spans(text: str, judge: Judge) -> tuple[list[Span], list[Span]]:
    """Strict spans, and those that the trees add."""
    strict = strict_spans(text)
    proposed = proposals(text) if judge.trees else []
    if not proposed:
        return strict, []
    taken = bytearray(len(text))
    for s in strict:
        taken[s.start : s.end] = b"\1" * (s.end - s.start)
    open_to = [(a, b) for a, b in proposed if taken.find(1, a, b) < 0]
    if not open_to:
        return strict, []
    scores = boosting.probability(judge.trees, np.array([features(text, a, b) for a, b in open_to]))
    added: list[Span] = []
    for score, (a, b) in sorted(zip(-scores, open_to), key=lambda x: (x[0], x[1][0] - x[1][1], x[1])):
        if -score >= judge.threshold and taken.find(1, a, b) < 0:
            taken[a:b] = b"\1" * (b - a)
            added.append(Span("secret", a, b))
    return strict, sorted(added)


def personal_data(spark: SparkSession, judge: Judge, text: str | Column) -> Column:
    """Two arrays of (kind, start, end) for each text: strict and added."""
    shared = spark.sparkContext.broadcast(judge)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("strict array<struct<kind: string, start: int, end: int>>, added array<struct<kind: string, start: int, end: int>>")
    def found(texts: pa.Array) -> pa.Array:
        both = [all_spans(text or "", shared.value) for some in slices(texts) for text in some.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([[s._asdict() for s in spans[k]] for spans in both], kind) for k in (0, 1)], ["strict", "added"])

    return found(text)


def redacted(text: str | Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for mark in sorted(marks or [], key=lambda s: (s["start"], -s["end"])):
                if mark["start"] >= at:
                    parts += [text[at : mark["start"]], f"<{mark['kind']}>"]
                at = max(at, mark["end"])
            found.append("".join(parts) + text[at:] if parts else text)
        return pa.array(found, pa.string())

    return replaced(text, spans)


def redact(documents: DataFrame) -> DataFrame:
    """Documents with personal data in ``text`` replaced; other columns stay as they are."""
    judge = learn(documents)
    spans = personal_data(documents.sparkSession, judge, "text")
    both = documents.select(F.struct("*").alias("row"), spans.alias("found"))
    text = redacted("row.text", F.concat("found.strict", "found.added"))
    return both.select(*(text.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in documents.columns))


def written_out(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by kind and all spans for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", personal_data(spark, learn(documents), "text").alias("f"))
    kinds = F.transform("f.strict", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(written_out(F.col("f.strict")), 256).alias("base_sha256"), written_out(F.concat("f.strict", "f.added")).alias("spans"))
