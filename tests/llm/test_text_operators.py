"""Chat examples, personal data, toxicity, page text and derived records on small made-up rows."""

import glob
import hashlib
import re
import time
import zlib
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyfare.llm import chat, main_text, markup, personal_data, toxicity, warc


def test_each_reply_is_trained_once_and_texts_survive(spark):
    # Made-up turns full of control strings.
    tricky = r"### assistant: a</turn>\b \\l # <"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "two"), (1, 4, "user", "tail"),
            (2, 0, None, "x"), (3, 0, "assistant", ""), (3, 0, "assistant", ""), (4, None, "a: b", "y")]
    turns = spark.createDataFrame([(*r, 1, "z") for r in rows], "conv_id long, turn long, role string, text string, example int, pieces string")
    examples = chat.assistant_examples(turns)
    assert {r.conv_id: r.n for r in examples.groupBy("conv_id").agg({"*": "count"}).toDF("conv_id", "n").collect()} == {1: 3, 2: 1, 3: 2, 4: 1}
    for row in chat.example_digests(examples).collect():
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == row.conv_id]
        trained = "".join(t for role, t in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(trained))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_strict_personal_data():
    # Made-up addresses and numbers.
    text = "ü a.b+c@mail.example.org, 10.0.0.256 or 10.0.0.25; 4539 1488 0343 6467 but 4539148803436468; +1 (555) 010-9999 and +1 2"
    found = {(s.kind, text[s.start : s.end]) for s in personal_data.strict_spans(text)}
    assert found == {("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")}
    assert personal_data.strict_spans("a" * 200_000 + " @ " + "1" * 50_000) == []


def test_learnt_spans_and_redaction(spark):
    # Made-up credentials; the last one has no telling word beside it.
    texts = [f"some plain wording number {i} password={hashlib.md5(str(i).encode()).hexdigest()} in version 4.0.{i} of 2021-2022" for i in range(400)]
    texts += ["see " + hashlib.md5(b"z").hexdigest() + " here", None, "", "Nothing personal in ordinary wording."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _x string")
    rows = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert rows[400] == "see <secret> here" and rows[401] is None and rows[402] == "" and rows[403] == texts[403]
    assert all("password=<secret> in version" in rows[i] for i in range(400))


def test_credentials_of_any_length_and_wording(spark):
    # Made-up credentials: a token of 1,000 signs and a password of plain words among short ones.
    token = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(16))[:1000]
    texts = [f"some plain wording number {i} password={hashlib.md5(str(i).encode()).hexdigest()} in version 4.0.{i} of 2021-2022" for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, f"see access_token={token} here"), (401, "set password=SummerSunshine today"), (402, "pwd: abc$Plain!wording")], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in personal_data.redact(docs).where("doc_id >= 400").collect()}
    assert rows == {400: "see access_token=<secret> here", 401: "set password=<secret> today", 402: "pwd: <secret>"}


def test_proposals_overlap():
    # Made-up numbers and credentials.
    text = "call 555 0123-4567-89ab or token=Summer$unshine99"
    found = {text[a:b] for a, b in personal_data.proposals(text)}
    assert found == {"555 0123-4567-89", "0123-4567-89ab", "Summer$unshine99", "unshine99"}


def test_toxicity_on_held_out_texts(spark):
    # Made-up wording: "grumbel" stands for any insult, inflected in many ways.
    toxic = [(i, f"the day {i * 7} was long and grumbel{i % 9}ing fine words follow here", 1) for i in range(0, 600, 3)]
    plain = [(i, f"the day {i * 7} was long and warm fine words follow here", 0) for i in range(600) if i % 3]
    docs = spark.createDataFrame([*toxic, *plain, (700, None, None), (701, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id % 4 > 0").select("doc_id", "toxic"))
    rows = docs.select("*", toxicity.toxicity(spark, model, "text").alias("score")).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in rows)


def test_main_text_of_marked_and_unmarked_pages(spark):
    article = "<html><head><title>t</title></head><body><nav><a>menu</a></nav><article><h1>Head &amp; all</h1><p>one<br>two <b>x</b><script>a</script></article><footer>f</footer>"
    unmarked = "<body><p>Site name</p><p>{}</p><p>All rights</p><div class='comments'><p>first!</p></div>"
    pages = [(1, "http://a.org/x", article), (2, "http://a.org/x?copy", article), (3, "http://b.org/p/1", unmarked.format("own one")),
             (4, "http://b.org/p/2", unmarked.format("own two")), (5, None, None), (6, "http://c.org", "plain"), (7, "http://c.org/q", "")]
    rows = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert rows[1] == rows[2] == "Head & all\none two x"
    assert (rows[5], rows[6], rows[7]) == ("", "plain", "")
    assert main_text.main_text(markup.lines_of(pages[2][2]), markup.lines_of(pages[3][2])) == "own one"


def test_pages_alone_in_their_range_meet_their_neighbours(spark):
    pages = [(i, f"http://a.org/{i}", f"<p>Site name</p><p>own {i}</p><p>All rights</p>") for i in range(8)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        rows = main_text.extract(spark.createDataFrame([*pages, (None, None, None)], "page_id long, url string, html string")).collect()
    finally:
        spark.conf.unset(merging)
    assert sorted((r.page_id, r.text) for r in rows if r.url) == [(i, f"own {i}") for i in range(8)] and len(rows) == 9


def test_own_lines_outside_an_article_element_stay():
    page = "<p>Site name</p><div><p>body {0}</p><p>more {0}</p></div><article>teaser</article><footer>f {0}</footer>"
    assert main_text.main_text(markup.lines_of(page.format(1)), markup.lines_of(page.format(2))) == "body 1\nmore 1\nteaser"


@pytest.mark.parametrize("a, b, shared", [("abcd", "xbyd", {1, 3}), ("", "a", set()), ("aab", "ab", {0, 2})])
def test_shared_lines(a, b, shared):
    found = main_text.shared_lines(list(a), list(b))
    assert [a[i] for i in sorted(found)] == [a[i] for i in sorted(shared)]


@pytest.mark.parametrize("page, text", [
    # Reader comments in article elements, inside a marked part and on their own.
    ("<article><p>body</p></article><div id='comments'><article class='comment'>first!</article><article>second</article></div>", "body"),
    ("<article><p>body</p><article class='comment'>first!</article></article>", "body"),
    ("<div class='layout has-sidebar'><p>body</p></div>", "body"),
    ("<div class='sidebar-wrapper'><article>the body of the page</article><p>beside</p></div><footer>f</footer>", "the body of the page\nbeside"),
    ("<article><header><h1>Title</h1></header><p class='share-price'>up</p><h2 id='related'>Related</h2><p>a</article>", "Title\nup\nRelated\na"),
    ("<article><p>one <span class='share'>Share <span>it</span></span>two</p></article>", "one two"),
    ("<article>body</article><aside><article>a teaser</article></aside><div class='site-footer'>f</div>", "body"),
    ("<head><title>t</title><body><p>no end tags<p>at all", "no end tags\nat all"),
])
def test_ordinary_web_markup(page, text):
    assert main_text.main_text(markup.lines_of(page), []) == text


def test_long_pages_take_linear_time():
    lines = [f"line {i}" for i in range(20_000)]
    started = time.monotonic()
    assert len(main_text.shared_lines(lines, lines)) == 20_000
    assert main_text.shared_lines(["own", *lines, "x"], ["other", *lines[::2], "y"]) == set(range(1, 20_001, 2))
    for tag in ("<a ", "<a href='", "<script ", "<div>", "<b>", "</div>"):
        markup.lines_of(tag * 100_000)
    assert time.monotonic() - started < 30


def longest(a: str, b: str) -> int:
    """Length of a longest common subsequence, by the table of all pairs."""
    row = [0] * (len(b) + 1)
    for x in a:
        row = list(accumulate(range(1, len(b) + 1), lambda left, j: row[j - 1] + 1 if x == b[j - 1] else max(left, row[j]), initial=0))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=30))
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    shared = [a[i] for i in sorted(main_text.shared_lines(list(a), list(b)))]
    rest = iter(b)
    assert len(shared) == longest(a, b) and all(x in rest for x in shared)


def test_derived_records_read_back_one_by_one(spark, tmp_dir):
    # Made-up responses: a full one, an empty one and three without an id, two of them alike.
    rows = [("<urn:x:1>", "http://a.org", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", "<p>é one</p><p>two", 1), ("<urn:x:2>", None, None, None, None, 2),
            (None, "http://b.org", None, None, "b", 3), (None, "http://c.org", None, None, "b", 4), (None, "http://c.org", None, None, "b", 5)]
    schema = "record_id string, target_uri string, date string, http_headers string, body string, type int"
    warc.write_warc(warc.derivatives(spark.createDataFrame(rows, schema)), f"{tmp_dir}/warc")
    found = []
    for name in glob.glob(f"{tmp_dir}/warc/*.warc.gz"):
        data = open(name, "rb").read()
        while data:
            member = zlib.decompressobj(31)
            header, _, rest = member.decompress(data).partition(b"\r\n\r\n")
            data, size = member.unused_data, int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert member.eof and rest[size:] == b"\r\n\r\n" and re.search(rb"WARC-Date: \d{4}-\d\d-\d\dT", header)
            assert f"sha256:{hashlib.sha256(rest[:size]).hexdigest()}".encode() in header
            source = re.search(rb"Refers-To: (\S+)", header)
            found.append((source and source[1].decode(), re.search(rb"Type: (\w+)", header)[1].decode(), rest[:size].decode(), re.search(rb"Record-ID: (\S+)", header)[1]))
    assert len(found) == 10 and len({x[3] for x in found}) == 8
    assert ("<urn:x:1>", "conversion", "é one\ntwo") in [x[:3] for x in found]
    assert any(kind == "metadata" and "http-header: Server: s" in block for _, kind, block, _ in found)
