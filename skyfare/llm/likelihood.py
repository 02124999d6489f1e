"""Likelihood of documents under a subword lattice model of a whole corpus.

The pieces come from an existing vocabulary. Their scores are fitted to the training
documents by expectation maximisation, and a word's probability is summed over all its
segmentations. Words of the corpus count as pieces of their own in proportion to how often
they occur: P(word) = (count + a * lattice) / (total + a), where ``a`` is chosen so that each
training word is best foretold by the others. A document's probability is that of its
words and one end mark.

Texts are read once and turned into word numbers, with one word list for a block of many texts.
Only the word lists are joined with the corpus counts, by 64-bit hashes, and meet their block's
texts again, so a document's words are never dealt out one by one. Documents and words are rows of
their own and one block is summed up at a time, so memory doesn't grow with the corpus. Nothing
that grows with it reaches the driver; the pieces, whose number is fixed, are broadcast.

Null and empty texts consist of the end mark alone. Texts are lower-cased (A-Z only).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.batches import slices
from skyfare.llm.bpe import Codec
from skyfare.llm.lattice import Lattice
from skyfare.llm.tables import written
from skyfare.llm.tokenising import vocabulary_path
from skyfare.llm.toxicity import held_out

BLOCK_BYTES = 10_000_000
ROUNDS = 3
PRIORS = tuple(10.0**k for k in range(1, 13))
#: Bytes of words scored together; memory grows with them, and many words are scored as fast as few.
SCORED_BYTES = 200_000
BLOCK = "block long, doc_id long, held_out boolean, codes array<int>, code int, word binary, n long"


class Totals(NamedTuple):
    tokens: int
    distinct: int
    ends: int
    prior: float


def _rows(number: int, size: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of one block; columns that aren't given are null."""
    kinds = {"block": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "codes": pa.list_(pa.int32()), "code": pa.int32(), "word": pa.binary(), "n": pa.int64()}
    columns["block"] = pa.array(np.full(size, number), pa.int64())
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(size, kind) for c, kind in kinds.items()], list(kinds))


def blocks(documents: DataFrame) -> DataFrame:
    """A row per document with its words' numbers, and a row per word of a block of documents.

    ``code`` is null for documents; for words it is their number within the block, and ``n`` how
    often documents that aren't held out have them.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text"), BLOCK_BYTES):
                ids, held = (batch.column(c).slice(start, len(texts)) for c in ("doc_id", "held_out"))
                start += len(texts)
                codes: dict[bytes, int] = {}
                sizes, found = [], []
                for text in texts.to_pylist():
                    words = (text or "").encode().lower().split()
                    for word in dict.fromkeys(words):
                        codes.setdefault(word, len(codes))
                    sizes.append(len(words))
                    found.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                every = np.concatenate([np.zeros(0, np.int32), *found])
                learnt = np.repeat(~held.to_numpy(zero_copy_only=False).astype(bool), sizes)
                trained = np.bincount(every[learnt], minlength=len(codes))
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield _rows(number, len(sizes), doc_id=ids.cast(pa.int64()), held_out=held, codes=pa.ListArray.from_arrays(ends, pa.array(every, pa.int32())))
                yield _rows(number, len(codes), code=pa.array(np.arange(len(codes)), pa.int32()), word=pa.array(list(codes), pa.binary()), n=pa.array(trained, pa.int64()))
                number += 1

    return documents.select("doc_id", "held_out", "text").mapInArrow(packed, BLOCK)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[bytes], np.ndarray]]:
    """Batches put together and cut into parts of about ``SCORED_BYTES``; a longer word comes in the last place of its part."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        start = 0
        for some in slices(batch.column("word"), SCORED_BYTES) if batch else [None]:
            if some:
                held.append(batch.slice(start, len(some)))
                start += len(some)
            if held and (some is None or sum(pc.sum(pc.binary_length(part.column("word"))).as_py() for part in held) >= SCORED_BYTES):
                part = pa.Table.from_batches(held).combine_chunks()
                yield part, part.column("word").to_pylist(), part.column("n").to_numpy()
                held = []


def fit_pieces(counts: DataFrame, lattice: Lattice) -> Lattice:
    """Scores of the pieces that make the training words most likely."""
    spark = counts.sparkSession
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(lattice)

        def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.pieces))
            for _, words, times in _in_parts(batches):
                total += shared.value.expected_uses(words, times)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "uses"])

        found = counts.where("n > 0").mapInArrow(used, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        expected = np.zeros(len(lattice.pieces))
        expected[found["piece"].to_numpy(int)] = found["uses"].to_numpy(float)
        lattice.learn(expected)
    return lattice


def spelled(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """Each word with its training count and its lattice probability's logarithm."""
    shared = counts.sparkSession.sparkContext.broadcast(lattice)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, _ in _in_parts(batches):
            yield from part.select(["word", "n"]).append_column("lattice", pa.array(shared.value.log_probability(words))).to_batches()

    return counts.mapInArrow(scored, "word binary, n long, lattice double")


def totals_of(words: DataFrame, ends: int) -> Totals:
    """Sizes of the training part, and the weight of the lattice that foretells it best."""
    weight = {a: F.sum(F.when(F.col("n") > 0, F.col("n") * F.log((F.col("n") - 1 + F.lit(a) * F.exp("lattice")) + F.lit(1e-300)))) for a in PRIORS}
    row = words.agg(F.sum("n").alias("tokens"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct"), *(w.alias(f"prior_{k}") for k, w in enumerate(weight.values()))).first()
    tokens = (row["tokens"] or 0) + ends
    fits = [(row[f"prior_{k}"] or 0.0) - tokens * math.log(tokens + a) for k, a in enumerate(PRIORS)]
    return Totals(tokens, row["distinct"] + (ends > 0), ends, PRIORS[int(np.argmax(fits))])


def document_scores(documents: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Learn from documents (doc_id, text, held_out) that aren't held out; score all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words counted one
    by one with one added) and score, both as sums of log10 probabilities.
    """
    packed = written(blocks(documents), "word-blocks")
    ends = documents.where("NOT held_out").count()
    listed = packed.where("code IS NOT NULL").select("block", "code", "word", "n")
    counts = written(listed.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    words = written(spelled(counts, fit_pieces(counts, Lattice(pieces))), "word-scores")
    totals = totals_of(words, ends)
    by_hash = words.select(F.xxhash64("word").alias("hash"), "n", "lattice")
    returned = listed.select("block", "code", F.xxhash64("word").alias("hash")).join(by_hash, "hash").select(F.col("block").alias("of_block"), "code", "n", "lattice")
    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def summed(texts: pa.Table, known: pa.Table) -> pa.Table:
        n_all, n_distinct, n_end, prior = totals
        end_share = (n_end + 1) / (n_all + 2)
        seen, lattice = np.zeros(len(known)), np.zeros(len(known))
        at = known.column("code").to_numpy()
        seen[at], lattice[at] = known.column("n").to_numpy(), known.column("lattice").to_numpy()
        base = np.log10((seen + 1) / (n_all + n_distinct + 1))
        smooth = np.logaddexp(np.log(np.maximum(seen, 1e-300)), math.log(prior * (1 - end_share)) + lattice)
        score = (smooth - math.log(n_all + prior)) / math.log(10)
        lists = texts.column("codes").combine_chunks()
        sizes, codes = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        document = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(document, x[codes], len(sizes)) for x in (seen > 0, base, score)]
        base_end = math.log10((n_end + 1) / (n_all + n_distinct + 1))
        score_end = math.log10((n_end + prior * end_share) / (n_all + prior))
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": sizes.astype(np.int64) + 1,
            "n_known": sums[0].astype(np.int64) + (n_end > 0), "train_tokens": np.full(len(sizes), n_all, np.int64),
            "base_score": sums[1] + base_end, "score": sums[2] + score_end})

    texts = packed.where("code IS NULL").select("block", "doc_id", "held_out", "codes")
    return texts.groupBy("block").cogroup(returned.groupBy("of_block")).applyInArrow(summed, kinds)


def likelihood_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all documents, learnt from six of seven."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out(7, 2).alias("held_out"))
    with open(vocabulary_path(vocabulary), "rb") as file:
        pieces = Codec(file.read()).pieces
    return document_scores(documents, pieces)
