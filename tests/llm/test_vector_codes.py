"""Vector codes against comparing every part with every entry."""

import math
import random

import numpy as np

from skyfare.llm import vector_codes


def expected(vectors, parts, entries, rounds=2):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()
            if v and all(x is not None and math.isfinite(x) for x in v)}
    size = len(kept[min(kept)])
    kept = {i: [v[p * size // parts : (p + 1) * size // parts] for p in range(parts)] for i, v in kept.items() if len(v) == size}
    books = [[kept[i][p] for i in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for v in kept.values():
                groups[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else entry for g, entry in zip(groups, book)]
    found = {}
    for i, v in kept.items():
        best = [nearest(part, book) for part, book in zip(v, books)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best))
    return found, books


def test_codes_match_comparing_all(spark):
    random.seed(2)
    vectors = {i: [random.choice([-1.0, 0.0, 0.5, random.gauss(0, 1)]) for _ in range(12)] for i in range(-20, 280)}
    vectors |= {i: vectors[i - 300] for i in range(280, 300)}
    vectors |= {300: None, 301: [], 302: [None] * 12, 303: [math.nan] * 12, 304: [math.inf] * 12, 305: [1.0] * 8, 306: [3000.0] * 12}
    rows = [(i, v, "x", 0) for i, v in vectors.items()]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<float>, code string, error int")
    codes, books = vector_codes.compress(frame.repartition(5), 4, 10)
    exact = {i: v and [x if x is None else float(np.float32(x)) for x in v] for i, v in vectors.items()}
    rows, expected_books = expected(exact, 4, 10)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == rows
    assert books.tolist() == expected_books


def test_search_stops_only_when_the_gap_exceeds_the_best_distance():
    rng = np.random.default_rng(1)
    for width in (1, 3):
        parts, entries = rng.integers(-4, 5, (400, width)), rng.integers(-4, 5, (30, width))
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        index, best = vector_codes.nearest(parts, entries)
        assert (index == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_huge_components_and_empty_tables(spark):
    huge = spark.createDataFrame([(1, [3e38] * 4), (2, [-3e38] * 4), (3, [0.0] * 4)], "vec_id long, vector array<float>")
    assert [r.error for r in vector_codes.compress(huge.where("vec_id < 3"), 2, 2)[0].collect()] == [0, 0]
    assert all(r.error >= 0 for r in vector_codes.compress(huge, 2, 1)[0].collect())
    nothing, books = vector_codes.compress(huge.limit(0), 2, 2)
    assert nothing.isEmpty() and books.size == 0


def test_report_adds_errors_of_equal_labels(spark, tmp_dir):
    rows = [(i, [float(i % 7), i / 3], (None, 1, 2)[i % 3]) for i in range(200)]
    spark.createDataFrame([(i, v * 8, label) for i, v, label in rows], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    found = {r.vec_id: r for r in vector_codes.compression_report(spark, tmp_dir).collect()}
    assert len(found) == 200
    for label in range(3):
        same = [found[i] for i in range(200) if i % 3 == label]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}
