"""Encoding, repetition, decontamination, likelihood and near duplicates against brute force on small rows."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyfare.llm import bpe, components, decontamination, likelihood, near_duplicates, repetition
from skyfare.llm.tokenising import vocabulary_path

#: Made-up texts, with odd ones among them.
ODD_TEXTS = [None, "", " \n\t ", "a", "a a a a a", "x" * 3000, "<|endoftext|> it's  1234 ½ é \x85?!\n\n", "你好 \U0001f600 don't"]


def documents(spark, texts):
    """Rows with extra columns whose names clash with those that operators use inside."""
    rows = [(i, t, "n", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, class string, key long")


def random_texts(seed, n=150):
    random.seed(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(random.choices(words, k=random.randrange(1, 90))) for _ in range(n)]
    for _ in range(n):
        copied = random.choice(texts[:n]).split()
        for _ in range(random.randrange(0, 4)):
            copied[random.randrange(len(copied))] = random.choice(words)
        texts.append(" ".join(copied[: random.randrange(max(1, len(copied) - 6), len(copied) + 1)]))
    return texts + ODD_TEXTS


def test_encoding_matches_the_tokenizer_and_decodes_back(spark):
    texts = random_texts(1, 40)
    shared = bpe.share_vocabulary(spark, vocabulary_path())
    rows = bpe.decode(bpe.encode(documents(spark, texts), shared), shared).collect()
    reference = Tokenizer.from_file(vocabulary_path())
    for row in rows:
        expected = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == reference.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_repeated_part_matches_brute_force():
    random.seed(3)
    for _ in range(300):
        words = [random.randrange(random.choice([1, 2, 9])) for _ in range(random.randrange(1, 60))]
        words += words[2 : random.randrange(2, 20)]
        text = " ".join(map(str, words)).encode()
        places = collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        hit = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        longest = max((n for n in range(8, len(words)) if len({tuple(words[i : i + n]) for i in range(len(words) - n + 1)}) <= len(words) - n), default=0)
        assert repetition.measure(text, 8)[4:] == (len(hit), longest)


def test_repetitive_texts_are_dropped(spark):
    texts = [" ".join(f"w{i}" for i in range(50)), "one two three four five six seven eight nine ten " * 5, "short", None]
    kept = repetition.keep_unrepetitive(documents(spark, texts))
    assert [r.doc_id for r in kept.collect()] == [0]
    assert kept.columns == ["doc_id", "text", "word", "class", "key"]


def test_one_long_repeat_is_enough_to_drop_a_text(spark):
    words = [f"w{i}" for i in range(10_000)]
    pasted_twice = words[:8_600] + words[:1_400]
    short_repeats = words[:9_000] + words[:500] + words[2_000:2_500]
    rules = repetition.RepetitionRules()
    measured = documents(spark, [" ".join(pasted_twice), " ".join(short_repeats), " ".join(words)]).select("doc_id", repetition.repetition("text").alias("m"))
    failed, kept = repetition.judged(measured.m, rules)
    assert {r[0]: r[1:] for r in measured.select("doc_id", failed, kept).collect()} == {0: (False, False), 1: (False, True), 2: (False, True)}


def test_contamination_matches_brute_force(spark):
    texts = random_texts(5)
    items = [(1, " ".join((texts[3] + " " + texts[4]).split()[:14])), (2, "w1"), (3, None), (4, "..."), (None, "w2"), (1, "w5 w6"), (5, texts[9].upper())]
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in decontamination.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    windows = collections.defaultdict(set)
    for item, text in items:
        words = (text or "").lower().replace(".", "").split()
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])] |= {str(item)} if item else set()
    for doc_id, text in enumerate(texts[:300]):
        words, hit, ids = text.split(), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= names
        assert found.get(doc_id, (0, [])) == (len(hit), sorted(ids))


@pytest.mark.parametrize("rule", [near_duplicates.Similarity(), near_duplicates.Similarity(4, 85)])
def test_near_duplicate_groups_match_brute_force(spark, rule):
    texts = random_texts(7)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents(spark, texts), rule).collect()}
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + rule.width]) for i in range(max(1, len(words) - rule.width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= rule.percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("rule", [near_duplicates.Similarity(), near_duplicates.Similarity(4, 85)])
def test_similar_sets_share_a_key(rule):
    rng = np.random.default_rng(7)
    similar = 0
    for _ in range(3000):
        a = np.unique(rng.integers(0, 1 << 63, rng.integers(1, rng.choice([12, 60, 600]))).astype(np.uint64))
        dropped, added = rng.integers(0, len(a) // 4 + 1, 2)
        b = np.unique(np.append(rng.permutation(a)[dropped:], rng.integers(0, 1 << 63, added).astype(np.uint64)))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= rule.percent * (len(a) + len(b) - shared):
            similar += 1
            assert len(np.intersect1d(near_duplicates.keys(a, rule), near_duplicates.keys(b, rule)))
    assert similar > 500


def test_shingles_of_long_texts_come_in_parts():
    # Made-up texts: 1.5 MB of words each, then two short ones.
    texts = [" ".join(f"{start + i:06}" for i in range(215_000)) for start in (0, 300_000)] + ["a b c d e f", None]
    parts = list(near_duplicates.sets_in_parts(iter([pa.array(texts), pa.array([], pa.string())]), 5))
    assert [[len(shingles) for shingles in part] for part in parts] == [[214_996], [214_996, 2, 0]]
    assert not near_duplicates.HASHES


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in components.components(edges).collect()} == {0}


def test_likelihood_counts_and_base(spark):
    texts = random_texts(11, 60)
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 = 0 AS held_out")
    rows = likelihood.document_scores(docs, [b" w", b"1", b"2", b"w1"]).collect()
    assert len(rows) == len(texts)
    words = [(t or "").encode().lower().split() for t in texts]
    counts = collections.Counter(w for i, ws in enumerate(words) if i % 5 for w in ws)
    ends = sum(i % 5 > 0 for i in range(len(texts)))
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for row in rows:
        tokens = words[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens) + math.log10((ends + 1) / (total + distinct + 1))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens) + 1, sum(w in counts for w in tokens) + 1, total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_no_row_holds_a_block_of_documents(spark):
    texts = random_texts(12, 40)
    sizes = [len((t or "").encode().split()) for t in texts]
    rows = likelihood.blocks(documents(spark, texts).selectExpr("doc_id", "text", "false AS held_out")).collect()
    assert sorted((r.doc_id, len(r.codes)) for r in rows if r.code is None) == list(enumerate(sizes))
    assert sum(r.n for r in rows if r.code is not None) == sum(sizes)


def test_many_long_words_are_scored_in_parts(spark):
    """Invented words of 500 letters, and one of more bytes than are scored together."""
    random.seed(6)
    texts = [" ".join("".join(random.choices("ab", k=500)) for _ in range(60)) for _ in range(20)] + ["b" * (likelihood.SCORED_BYTES + 9)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id = 0 AS held_out")
    scores = {r.doc_id: r.score for r in likelihood.document_scores(docs, [b" ", b"a", b"b", b"ab"]).collect()}
    assert len(scores) == 21 and all(math.isfinite(s) and s < 0 for s in scores.values())
    words = [w.encode() for t in texts for w in t.split()]
    table = spark.createDataFrame([(w, 1) for w in words], "word binary, n long").toArrow()
    parts = [part for _, part, _ in likelihood._in_parts(iter(table.to_batches()))]
    assert sum(parts, []) == words and max(len(part) for part in parts) < 2000


def test_lattice_sums_over_all_segmentations():
    from skyfare.llm.lattice import Lattice
    lattice = Lattice([b" a", b"b", b"ab", b" ab", b"bb", b" understanding", b"standing"])
    score = dict(zip(lattice.pieces, lattice.scores))

    def summed(rest):
        return 1.0 if not rest else sum(math.exp(score[rest[:k]]) * summed(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in score)

    assert b" understanding" in score
    for word in (b"ab", b"abb", b"", b"abbab", b"understanding", b"understandings", b"understand"):
        assert lattice.log_probability([word])[0] == pytest.approx(math.log(summed(b" " + word)))


def test_empty_tables(spark):
    none = documents(spark, []).selectExpr("*", "key > 0 AS held_out")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repetition.keep_unrepetitive(none).count() == 0
    assert likelihood.document_scores(none, [b"a"]).count() == 0
    assert decontamination.without_contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_expected_uses_spell_every_letter_once():

    from skyfare.llm.lattice import Lattice
    lattice = Lattice([b" a", b"b", b"ab", b" ab", b"bb"])
    words, times = [b"ab", b"abbab", b"", b"c" * 20], np.array([3, 1, 2, 5])
    spelled = sum(n * len(p) for p, n in zip(lattice.pieces, lattice.expected_uses(words, times)))
    assert spelled == pytest.approx(sum((len(w) + 1) * n for w, n in zip(words, times)))
