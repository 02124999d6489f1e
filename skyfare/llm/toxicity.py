"""Toxicity of texts from two class-conditional language models with Kneser-Ney smoothing.

One model is learnt from texts labelled toxic, one from ordinary texts. Both give
probabilities to runs of ``RUN`` bytes within lower-cased text, so inflected and compound
expressions are known by their stems. As in Kneser-Ney smoothing, a fixed discount is taken
from every count (larger for the larger class, so that rarity speaks for neither), and the
rest goes to shared backoff counts: in how many different texts of either class a run
occurs. A text's evidence is the length-normalised sum of its log-likelihood ratios above
``MARGIN``; what lies below is the chance difference of ordinary runs. A logistic curve
turns evidence into a probability; it is fitted on labelled texts that the models haven't seen.

The models are fitted on at most ``most_labelled`` labelled texts, chosen by a hash of their
id, and kept in ``CELLS`` hashed cells, so their size doesn't grow. Null and empty texts
have no evidence and get the curve's lowest score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN, CELL_BITS, MARGIN = 4, 20, 1.0
CELLS = 1 << CELL_BITS
DISCOUNT, BACKOFF = 1.0, 0.1
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """Log-likelihood ratio above the margin for each cell, and the calibration curve."""

    excess: np.ndarray
    slope: float
    middle: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (np.sqrt(evidence) - self.middle), -50, 50)))


def cells(text: bytes) -> np.ndarray:
    """The cell of every run of bytes in a text, with white space made single."""
    spaced = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint64)
    n = len(spaced) - RUN + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    runs = sum(spaced[k : k + n] << np.uint64(8 * k) for k in range(RUN))
    return (runs * MULTIPLIER >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def evidence(text: bytes, excess: np.ndarray) -> float:
    found = cells(text)
    return float(excess[found].mean()) if len(found) else 0.0


def _encoded(texts: pa.Array) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts.cast(pa.large_binary()))


def cell_counts(labelled: DataFrame) -> DataFrame:
    """cell, ordinary, toxic (runs in texts of each class) and texts (different texts with the run)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, CELLS), np.int64)
        for batch in batches:
            for text, toxic in zip(_encoded(batch.column("text")), batch.column("toxic").to_pylist()):
                found, times = np.unique(cells(text), return_counts=True)
                totals[1 if toxic else 0, found] += times
                totals[2, found] += 1
        used = np.flatnonzero(totals[2])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], ["cell", "ordinary", "toxic", "texts"])

    each = labelled.select("text", "toxic").mapInArrow(counted, "cell long, ordinary long, toxic long, texts long")
    return each.groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "texts")))


def fit(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> Model:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``documents``."""
    order = F.xxhash64(F.lit("order"), "doc_id")
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(order, "doc_id").limit(most_labelled)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    to_curve = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)) == 0
    found = cell_counts(texts.where(~to_curve)).toPandas()
    counts = np.zeros((3, CELLS))
    counts[:, found["cell"].to_numpy()] = found[["ordinary", "toxic", "texts"]].to_numpy().T
    totals = np.maximum(counts.sum(axis=1), 1)
    discounts = DISCOUNT * np.maximum(totals[:2] / totals[:2].min(), 1)
    shared = BACKOFF * counts[2] / totals[2] + 1e-12
    ordinary, toxic = (np.maximum(counts[k] - discounts[k], 0) / totals[k] + shared for k in (0, 1))
    excess = np.maximum(np.log(toxic / ordinary) - MARGIN, 0).astype(np.float32)
    curve = texts.where(to_curve).select("toxic", evidence_of("text", excess).alias("evidence")).toPandas()
    return Model(excess, *fit_curve(np.sqrt(curve["evidence"].to_numpy(float)), curve["toxic"].to_numpy(float)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton steps with a weak pull towards no slope."""
    if len(set(y)) < 2:
        return 1.0, 5.0 if not y.any() else -5.0
    scale = max(float(x.std()), 1e-9)
    a, weights = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ weights, -50, 50)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + np.diag([1e-2, 1e-6])
        weights = weights - np.clip(np.linalg.solve(hessian, a.T @ (p - y) + weights * [1e-2, 1e-6]), -2, 2)
    slope = max(weights[0], 1e-6) / scale
    return slope, -weights[1] / slope


def evidence_of(text: str | Column, excess: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([evidence(t, excess) for t in _encoded(texts)], pa.float64())

    return measured(text)


def toxicity(spark: SparkSession, model: Model, text: str | Column) -> Column:
    """The probability, from 0 to 1, that a reader would label each text toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        model = shared.value
        return pa.array(model.score(np.array([evidence(t, model.excess) for t in _encoded(texts)], float)))

    return scored(text)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that nothing is learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_report(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score and verdict for every document, learnt from two thirds of the labelled ones."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(documents, labels.where(~held_out(3, 1)))
    scored = documents.select("doc_id", held_out(3, 1).alias("held_out"), toxicity(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
