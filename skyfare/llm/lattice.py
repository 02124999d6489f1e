"""Probability of words over all their segmentations into the pieces of an existing vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
#: Leaves the 20 bits that tell quickly that no piece begins with a hash's letters.
PRESENT_SHIFT = np.uint64(44)
Edges = tuple[int, np.ndarray, np.ndarray]


def _next_hash(before: np.ndarray | int, letters: np.ndarray) -> np.ndarray:
    found = (np.asarray(before, np.uint64) + letters.astype(np.uint64) + np.uint64(1)) * STEP
    return found ^ (found >> np.uint64(32))


class Lattice:
    """Pieces in the vocabulary's own order, each with its log probability.

    At first a piece's score falls with its rank in the vocabulary, as word frequencies do.
    Every single byte is a piece, so each word has a segmentation.
    """

    def __init__(self, pieces: list[bytes]):
        kept = dict.fromkeys(p.lower() for p in pieces if p)
        kept |= dict.fromkeys(bytes([b]) for b in range(256))
        self.pieces = list(kept)
        self.keys, self.numbers = _beginnings(self.pieces)
        self.present = np.zeros(1 << 20, bool)
        self.present[self.keys >> PRESENT_SHIFT] = True
        self.scores = np.log(1 / (np.arange(len(self.pieces)) + 50.0))
        self.scores -= np.logaddexp.reduce(self.scores)

    def learn(self, expected: np.ndarray) -> None:
        """New scores from how often each piece was used; unused ones keep a small share."""
        self.scores = np.log((expected + 0.01) / (expected + 0.01).sum())

    def _pieces_at(self, letters: np.ndarray) -> list[list[Edges]]:
        """[start] -> lengths of pieces found there, each with the words that have one and its number.

        Letters are followed only as long as some piece begins with them, so long pieces cost
        little where there are none.
        """
        length, n = letters.shape
        found: list[list[Edges]] = [[] for _ in range(length)]
        starts, words = np.repeat(np.arange(length), n), np.tile(np.arange(n), length)
        now, size = np.zeros(length * n, np.uint64), 0
        while len(starts):
            now = _next_hash(now, letters[starts + size, words])
            size += 1
            some = np.flatnonzero(self.present[now >> PRESENT_SHIFT])
            at = np.minimum(np.searchsorted(self.keys, now[some]), len(self.keys) - 1)
            same = self.keys[at] == now[some]
            some, numbers = some[same], self.numbers[at[same]]
            starts, words, now = starts[some], words[some], now[some]
            whole = np.flatnonzero(numbers >= 0)
            first, begin = np.unique(starts[whole], return_index=True)
            for start, part in zip(first, np.split(whole, begin[1:])):
                found[start].append((size, words[part], numbers[part]))
            on = starts + size < length
            starts, words, now = starts[on], words[on], now[on]
        return found

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of words of one length, and their letters after a leading space."""
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            yield at, np.frombuffer(b"".join(b" " + words[i] for i in at), np.uint8).reshape(len(at), size + 1).T

    def _forward(self, edges: list[list[Edges]], n: int) -> np.ndarray:
        total = np.full((len(edges) + 1, n), -np.inf)
        total[0] = 0
        for start, by_size in enumerate(edges):
            for size, words, pieces in by_size:
                end = total[start + size]
                end[words] = np.logaddexp(end[words], total[start, words] + self.scores[pieces])
        return total

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability, summed over all its segmentations."""
        found = np.zeros(len(words))
        for at, letters in self._groups(words):
            found[at] = self._forward(self._pieces_at(letters), len(at))[-1]
        return found

    def expected_uses(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``words`` that occur so many times, by the present scores."""
        uses = np.zeros(len(self.pieces))
        for at, letters in self._groups(words):
            edges = self._pieces_at(letters)
            before = self._forward(edges, len(at))
            after = np.full(before.shape, -np.inf)
            after[-1] = 0
            used, shares = [], []
            for start in range(len(edges) - 1, -1, -1):
                for size, some, pieces in edges[start]:
                    rest = self.scores[pieces] + after[start + size, some]
                    after[start, some] = np.logaddexp(after[start, some], rest)
                    used.append(pieces)
                    shares.append(np.exp(before[start, some] + rest - before[-1, some]) * times[at[some]])
            uses += np.bincount(np.concatenate(used), np.concatenate(shares), len(uses))
        return uses


def _beginnings(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all beginnings of pieces, each with the piece's number, or -1 if it is none itself."""
    sizes = np.array([len(p) for p in pieces])
    letters, begin = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
    hashes, numbers = [], []
    at, now = np.arange(len(pieces)), np.zeros(len(pieces), np.uint64)
    for size in range(1, sizes.max() + 1):
        now = _next_hash(now, letters[begin[at] + size - 1])
        hashes.append(now)
        numbers.append(np.where(sizes[at] == size, at, -1))
        longer = sizes[at] > size
        at, now = at[longer], now[longer]
    every, number = np.concatenate(hashes), np.concatenate(numbers)
    order = np.lexsort((-number, every))
    keys, first = np.unique(every[order], return_index=True)
    return keys, number[order][first]
