"""Compressing vectors to one byte per part, with codebooks learnt from the vectors.

Components become integers, so results don't depend on the order of any sum. A vector is cut
into equal parts, and each part is coded as the number of the nearest entry in the codebook of
its position. The nearest entry is found by equal-average search: entries are sorted by the sum
of their components, and the search moves outward from the part's own sum. By the
Cauchy-Schwarz inequality the squared distance is at least the squared gap between both sums
divided by the number of components, so a side is done once that exceeds the best distance.

Vectors that are null, hold a null or a non-finite component, or differ in length from the one
with the smallest id are left out. Components too large for errors to fit into a long (beyond
2**19 for vectors of 64) count as the largest that aren't. Codebooks are small whatever the number of vectors: ``entries`` vectors in all.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.tables import join_totals, written

SCALE = 256


def whole_numbers(values: np.ndarray, parts: int, width: int) -> np.ndarray:
    """Scaled components, rounded down, as (vector, part, component)."""
    largest = (1 << 30) // max(width, math.isqrt(parts * width))
    scaled = np.floor(values.astype(np.float64) * SCALE)
    return np.clip(scaled, -largest, largest).astype(np.int64).reshape(-1, parts, width)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each part's nearest entry; the lower index wins ties."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, width = sums[order], entries.shape[1]
    own = parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    index = np.full(len(parts), len(entries))
    start = np.searchsorted(sums, own)
    for step, at in ((-1, start - 1), (1, start)):
        rows = np.arange(len(parts))
        while True:
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            open_ = (own[rows] - sums[at]) ** 2 <= width * best[rows]
            rows, at = rows[open_], at[open_]
            if not len(rows):
                break
            entry = order[at]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | (distance == best[rows]) & (entry < index[rows])
            best[rows[closer]], index[rows[closer]] = distance[closer], entry[closer]
            at = at + step
    return index, best


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The vectors with the smallest ids as (part, entry, component)."""
    first = [row[0] for row in vectors.orderBy("vec_id", "vector").select("vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    return whole_numbers(np.array([v for v in first if len(v) == size]), parts, size // parts).transpose(1, 0, 2)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay.

    Tasks add up their parts on their own, so one row per entry and task is shuffled.
    """
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column(0).flatten().to_numpy(), parts, width)
            for p in range(parts):
                index, _ = nearest(rows[:, p], books[p])
                order = np.argsort(index, kind="stable")
                present, starts = np.unique(index[order], return_index=True)
                totals[p][present] += np.add.reduceat(rows[order, p], starts, axis=0)
                counts[p] += np.bincount(index, minlength=entries)
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]), pa.array(list(totals[counts > 0]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"])

    sums = vectors.select("vector").mapInArrow(summed, "part long, entry long, n long, total array<long>")
    wide = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(width)]
    found = books.copy()
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *wide).collect():
        found[part, entry] = [int(t) // n for t in total]
    return found


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code`` (two hex digits per part) and ``error`` (the squared distances summed) to each vector's row."""
    parts, _, width = books.shape

    @F.arrow_udf("code string, error long")
    def encode(batch: pa.Array) -> pa.Array:
        rows = whole_numbers(batch.flatten().to_numpy(), parts, width)
        codes, errors = np.empty((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
        for p in range(parts):
            codes[:, p], distance = nearest(rows[:, p], books[p])
            errors += distance
        text = codes.tobytes().hex()
        return pa.StructArray.from_arrays([pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()), pa.array(errors)], ["code", "error"])

    kept = [c for c in vectors.columns if c not in ("vector", "coded", "code", "error")]
    return vectors.select(*kept, encode("vector").alias("coded")).select(*kept, "coded.code", "coded.error")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all usable vectors, and the codebooks as (part, entry, component).

    ``vectors`` has vec_id and vector; further columns are kept, but for those named code,
    coded or error. ``entries`` is at most 256.
    """
    vectors = vectors.where(usable(F.col("vector")))
    books = first_codebooks(vectors, parts, entries)
    if books.shape[1]:
        vectors = vectors.where(F.size("vector") == parts * books.shape[2])
        for _ in range(rounds):
            books = refined(vectors, books)
    return coded(vectors, books), books


def compression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", F.col("embedding").alias("vector"))
    codes, books = compress(vectors)
    codes = written(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_totals(codes, totals, ["label"], "vec_id").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
