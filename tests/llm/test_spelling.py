"""Spelling groups against comparing every pair of words."""

import itertools
import random
import re
import zlib

from skyfare.llm import spelling


def one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_groups(counts, times=10):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_error(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = [best if best and counts[best] >= times * n else None, n, len(near)]
    for word, values in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        form = values[0]
        found[word] = (form, root, *values[1:], counts[form] if form else None)
    return found


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_groups_match_every_pair(spark):
    random.seed(5)
    counts = {}
    for letters, length in itertools.product(("ab", "abcé", "xyzü"), range(1, 12)):
        for _ in range(25):
            counts["".join(random.choices(letters, k=length))] = random.choice([1, 2, 30, 30, 700, 9000, 10**12])
    counts |= {"a" * 3000: 50, "a" * 3001: 5, "A": 3, "a:b<": 2, "\U0001f600bcdefg": 4, "bcdefg": 40}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert result(spelling.spelling_groups(words)) == expected_groups(counts)


def test_large_groups_are_cut_into_squares(spark):
    counts = {f"prefix{a}{b}": 1 + ord(a) for a, b in itertools.product("abcdefghij", repeat=2)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = sorted((r.word, r.near, r.near_n) for r in spelling.near_words(words, cell_words=7).collect())
    assert pairs == sorted((a, b, counts[b]) for a in counts for b in counts if one_error(a, b))


def test_words_with_slips(spark):
    """Invented texts; extra columns carry the names used inside."""
    texts = [None, "", "short", "Überraschung ÀÉÎõ×ab Sentence-sentence SENTENCE1sentences", "wonderful " * 80, "x" * 5000]
    texts += [" ".join(f"wording{chr(97 + i % 26)}{chr(97 + i % 7)}" for i in range(j, j + 40)) for j in range(5)]
    rows = [(i, t, "word", 1) for i, t in enumerate(texts)]
    expect = []
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{i}:{run}".encode())
            if mark % 31 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            expect += [run] if len(run) >= 7 else []
    documents = spark.createDataFrame(rows, "doc_id long, text string, run string, n int")
    assert sorted(r.word for r in spelling.words_with_slips(documents).collect()) == sorted(expect)
    assert any(w not in " ".join(t or "" for t in texts).lower() for w in expect)


def test_no_words(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_groups(nothing).isEmpty()
