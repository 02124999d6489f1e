"""Byte-pair encoding and decoding with an existing byte-level vocabulary.

Texts are split into words by the vocabulary's own pattern. Each distinct word is merged
once and then remembered: its parts lie in one contiguous row, beside it the merge ranks
of all neighbours; the lowest rank is merged, one boundary goes, and the two ranks beside
it are looked up again. The rows of many words are worked on together. Long words use a
heap over linked parts instead, since repeated scans cost the square of their length.

A null text encodes to no tokens, as an empty one does; a null list of ids decodes to the
empty text. Other columns of the input are kept; an existing column of the output's name
is replaced.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.batches import slices

#: Letters, contractions, digits or other signs, with one space before; then white space.
WORD_PATTERN = r" ?[{L}]+|'(?:[stmd]|re|ve|ll)| ?[{N}]+| ?[^{W}{L}{N}]+|[{W}]+(?![^{W}])|[{W}]+"


def word_pattern(letters: str, numbers: str, spaces: str) -> str:
    return WORD_PATTERN.replace("{L}", letters).replace("{N}", numbers).replace("{W}", spaces)


ANY_WORD = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: The same for texts of Latin letters only, which the plain engine splits twice as fast.
LATIN_TEXT = re.compile("[\0-\u024f\u2010-\u2027]*")
LATIN_WORD = re.compile(word_pattern("A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"))


def split_words(text: str) -> list[str]:
    return (LATIN_WORD if LATIN_TEXT.fullmatch(text) else ANY_WORD).findall(text)


SCAN_LIMIT = 64
REMEMBERED_WORDS = 600_000
NO_RANK = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, mapped to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec(dict):
    """Encodes and decodes texts; as a dictionary, it maps each remembered word to its ids' bytes."""

    def __init__(self, definition: bytes):
        super().__init__()
        spec = json.loads(definition)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self.pieces[i] = token.encode()
        self.single = [0] * 256
        for letter, b in letters.items():
            self.single[b] = vocab[letter]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        order = np.argsort(keys := np.array(list(self.ranks), np.int64))
        self.pair_keys, self.pair_ranks = keys[order], np.array(list(self.ranks.values()), np.int64)[order]
        self.merged_table, self.single_table = np.array(self.merged, np.int32), np.array(self.single, np.int32)
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.piece_table = pa.array(self.pieces, pa.large_binary())

    def __missing__(self, word: str) -> bytes:
        """Special tokens, and words too long for the rank arrays; they are rare and aren't remembered."""
        if word in self.special:
            return np.int32(self.special[word]).tobytes()
        return np.array(self._heap([self.single[b] for b in word.encode()]), np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Merge and remember the new short words, many at once by length."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words.difference(self):
            if (n := len(raw := word.encode())) <= SCAN_LIMIT:
                by_width.setdefault(1 << (n - 1).bit_length(), []).append((word, raw))
        for width, group in by_width.items():
            parts, counts = self._scan(np.array([raw for _, raw in group], f"S{width}"), np.array([len(raw) for _, raw in group]))
            ids, starts = parts.tobytes(), range(0, parts.nbytes, 4 * width)
            self.update((word, ids[at : at + n]) for (word, _), at, n in zip(group, starts, (4 * counts).tolist()))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def _scan(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row of parts and one of neighbours' ranks per word; each step merges every row's lowest rank."""
        width = words.dtype.itemsize
        parts = self.single_table[words.view(np.uint8).reshape(len(words), width)]
        columns = np.arange(width)
        parts[columns >= counts[:, None]] = -1
        ranks = np.full(parts.shape, NO_RANK)
        ranks[:, :-1] = self._ranks_of(parts[:, :-1], parts[:, 1:])
        done, left, at = parts.copy(), counts.copy(), np.arange(len(words))
        while len(at):
            low = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), low]
            if (over := best == NO_RANK).any():
                done[at[over]] = parts[over]
                go = ~over
                at, parts, ranks, low, best = at[go], parts[go], ranks[go], low[go], best[go]
            rows = np.arange(len(at))
            keep = np.minimum(columns + (columns > low[:, None]), width - 1)
            parts, ranks = np.take_along_axis(parts, keep, 1), np.take_along_axis(ranks, keep, 1)
            parts[:, -1], ranks[:, -1] = -1, NO_RANK
            parts[rows, low] = self.merged_table[best]
            left[at] -= 1
            ranks[rows, low] = self._ranks_of(parts[rows, low], parts[rows, np.minimum(low + 1, width - 1)])
            inner = low > 0
            ranks[rows[inner], low[inner] - 1] = self._ranks_of(parts[rows[inner], low[inner] - 1], parts[rows[inner], low[inner]])
        return done, left

    def _heap(self, parts: list[int]) -> list[int]:
        n, get = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := get(parts[i] << 32 | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := get(parts[a] << 32 | parts[b])) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        words = [self._split(text) for text in texts]
        self.learn(set().union(*words).difference(self.special))
        return [np.frombuffer(b"".join(map(self.__getitem__, found)), np.int32) for found in words]

    def _split(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return split_words(text)
        parts = self.cut.split(text)
        return [w for part in parts for w in ([part] if part in self.special else split_words(part))]

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Texts of whole lists of ids; bytes that are no UTF-8 become replacement characters."""
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        pieces = self.piece_table.take(ids.flatten())
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets[ends].copy()), pieces.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _codec(definition: Broadcast) -> Codec:
    return Codec(definition.value)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer definition file (one vocabulary, a few MB whatever the corpus) to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(df: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of int."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary)
        for texts in batches:
            offsets, values = [0], []
            for some in slices(texts):
                for found in codec.encode_all([text or "" for text in some.to_pylist()]):
                    values.append(found)
                    offsets.append(offsets[-1] + len(found))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))
        codec.clear()  # idle workers keep their memory

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, vocabulary: Broadcast, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each list of token ids stands for."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return _codec(vocabulary).decode_all(lists)

    return df.withColumn(text, decoded(F.col(ids)))
