"""Rules on addresses against a plain reading of them, and templates on made-up hosts."""

import itertools

from pyspark.sql import functions as F

from skyfare.llm import url_filter

LABELS = "label_id long, unwanted int"


def judged(spark, addresses, labels=()):
    rows = [(i, url, label, "x", "y") for i, (url, label) in enumerate(addresses)]
    frame = spark.createDataFrame(rows, "page_id long, url string, label_id long, host string, template string")
    found = {r.page_id: r for r in url_filter.judge_addresses(frame, spark.createDataFrame(list(labels), LABELS)).collect()}
    assert sorted(found) == list(range(len(rows)))
    return [found[i] for i in range(len(rows))]


def plainly(url):
    """Host, path and the longest rule that fits."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p) for h, p, _ in url_filter.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None


def test_rules(spark):
    """Made-up addresses with every mix of host, path and ending."""
    hosts = ["net", "x.NET", "xnet", "example.net", "a.example.net", "myexample.net", "É.org", "b.example.com", ""]
    urls = ["".join(parts) for parts in itertools.product(["http://", "x\n://"], hosts, ["", "/", "/en/", "/en", "/de/1", "/fr/é"], ["", "?a=://b/de/", "#/fr/"])]
    urls += [None, "", "example.net/en/", "://net/", "a://b://net/", "http://net/" + "x/" * 5000]
    for url, row in zip(urls, judged(spark, [(u, None) for u in urls])):
        assert (row.host, row.path, row.rule) == plainly(url)
        assert row.verdict == (dict((h + p, v) for h, p, v in url_filter.RULES)[row.rule] if row.rule else "allow")


def test_templates_with_mostly_unwanted_pages_are_rejected(spark):
    """One invented host has a bad section below varying names, another is clean."""
    bad = [(f"http://forum.example/u{'abcdefgh'[i % 8]}/offers/{i}", i) for i in range(200)]
    good = [(f"http://forum.example/u{'abcdefgh'[i % 8]}/posts/{i}.html", i) for i in range(200, 400)]
    other = [(f"http://news.example/offers/{i}", i) for i in range(400, 500)]
    unseen = [("http://forum.example/someone/offers/99999", None), ("http://forum.example/someone/posts/5.html", None)]
    labels = [(i, int(i < 200)) for i in range(500)]
    rows = judged(spark, bad + good + other + unseen, labels)
    assert [r.verdict for r in rows[:500]] == ["block"] * 200 + ["allow"] * 300
    assert {r.template for r in rows[:200]} == {"/*/offers/*"}
    shapes = spark.createDataFrame([("h", ["a", "x"], 40, 40), ("h", ["b", "x"], 40, 0), ("h", ["c", "x"], 40, 1)], "host string, segments array<string>, labelled long, unwanted long")
    assert {r.segments[0]: r.template for r in url_filter.path_templates(shapes).collect()} == {"a": "/a/*", "b": "/b/*", "c": "/c/*"}


def test_no_addresses(spark):
    assert judged(spark, []) == []
    assert spark.range(1).select(url_filter.segments(F.lit("/a/12b//c/d/"), 3).alias("s")).first().s == ["a", "#b", "c", "**"]
