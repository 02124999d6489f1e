"""Main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages are sorted by host and path. A page is paired with the neighbour whose path begins
most like its own, their lines are aligned by a longest common subsequence, and lines that
both pages have are taken as the site's own and deleted. Two cases need the page's markup:
copies of an article under two addresses share every line, so lines inside an element
marked as the article are never deleted; and menus or adverts that differ from page to page
aren't shared, so parts marked as such are always deleted.

Outside the article, too, a page keeps what is neither shared nor marked; if nothing would
be left, it is a copy and keeps its shared lines. A page without html has an empty text. Pages are
dealt out by ranges of host and path, so a large host spreads over many tasks; the pages at
the edges of a range are also handed to the next one, so that every page meets both its
neighbours.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.batches import slices
from skyfare.llm.markup import Line, Part, lines_of

#: Host and path of an address.
SITE = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)"


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Positions in ``page`` of a longest common subsequence with ``other``.

    Equal beginnings and ends are matched at once. For the rest, bit i of a row says whether
    the line i of ``page`` leaves the subsequence's length as it is; one addition of long
    integers gives the next row. Only every ``step``-th row is kept, and the rows between are
    made again on the way back, so memory stays far below one bit for each pair of lines.
    """
    common = set(page) & set(other)
    at, b = [i for i, x in enumerate(page) if x in common], [x for x in other if x in common]
    first, last = 0, 0
    while first < min(len(at), len(b)) and page[at[first]] == b[first]:
        first += 1
    while last < min(len(at), len(b)) - first and page[at[-1 - last]] == b[-1 - last]:
        last += 1
    found = {*at[:first], *at[len(at) - last :]}
    at, b = at[first : len(at) - last], b[first : len(b) - last]
    if not at or not b:
        return found

    places: dict[str, list[int]] = {}
    for i, position in enumerate(at):
        places.setdefault(page[position], []).append(i)
    every, width, often = (1 << len(at)) - 1, len(at) // 8 + 1, {}

    def places_of(line: str) -> int:
        if line in often:
            return often[line]
        bits = bytearray(width)
        for i in places.get(line, ()):
            bits[i >> 3] |= 1 << (i & 7)
        mask = int.from_bytes(bits, "little")
        if len(places.get(line, ())) > 64:
            often[line] = mask
        return mask

    def rows(row: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            same = row & places_of(line)
            row = (row + same | row - same) & every
            yield row

    step = math.isqrt(len(b)) + 1
    kept = [every, *islice(rows(every, b), step - 1, None, step)]
    i = len(at) - 1
    for start in range((len(b) - 1) // step * step, -1, -step):
        block = [r.to_bytes(width, "little") for r in (kept[start // step], *rows(kept[start // step], b[start : start + step]))]
        j = len(block) - 1
        while i >= 0 and j > 0:
            if block[j][i >> 3] >> (i & 7) & 1:
                i -= 1
            elif block[j - 1][i >> 3] >> (i & 7) & 1:
                found.add(at[i])
                i, j = i - 1, j - 1
            else:
                j -= 1
    return found


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The lines of a page that are its own or marked as the article, without marked furniture."""
    undecided = any(x.part == Part.OTHER for x in lines)
    shared = shared_lines([x.text for x in lines], [x.text for x in neighbour]) if undecided else set()
    own = [x for i, x in enumerate(lines) if x.part != Part.FURNITURE and (x.part == Part.MAIN or i not in shared)]
    return "\n".join(x.text for x in own or [x for x in lines if x.part != Part.FURNITURE])


def _with_neighbours(pages: Iterable[tuple]) -> Iterator[tuple]:
    """(page_id, url, text) of pages (page_id, url, host, path, lines, own) in order of host and path.

    Pages that aren't ``own`` only serve as neighbours.
    """
    before, page = None, None
    for after in chain(pages, [None]):
        if page and page[5]:
            near = [(len(os.path.commonprefix([page[3], x[3]])), x[4]) for x in (before, after) if x and x[2] == page[2]]
            yield page[0], page[1], main_text(page[4], max(near, key=lambda x: x[0])[1] if near else [])
        before, page = page, after


def _in_ranges(placed: DataFrame) -> DataFrame:
    """One range of host and path a partition, in order, with the nearest page of each range beside it (``own`` is false)."""
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct("host", "path", "page_id")
    dealt = placed.select("host", "path", "page_id").repartitionByRange(parts, "host", "path", "page_id").select(F.spark_partition_id().alias("part"), key.alias("key"))
    ends = dealt.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    edges = ends.agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("edges"))
    numbered = placed.crossJoin(F.broadcast(edges)).withColumn("at", F.size(F.filter("edges", lambda e: e["first"] <= key)) - 1)
    edge = F.get("edges", F.col("at"))
    goes_to = F.array(
        F.struct(F.col("at").alias("range"), F.lit(True).alias("own")),
        F.when((edge["first"] == key) & (F.col("at") > 0), F.struct((F.col("at") - 1).alias("range"), F.lit(False).alias("own"))),
        F.when((edge["last"] == key) & (F.col("at") < F.size("edges") - 1), F.struct((F.col("at") + 1).alias("range"), F.lit(False).alias("own"))))
    handed = numbered.select(*placed.columns, F.explode(F.filter(goes_to, lambda g: g.isNotNull())).alias("to"))
    return handed.select(*placed.columns, "to.own", "to.range").repartitionById(parts, F.col("range")).drop("range").sortWithinPartitions("host", "path", "page_id")


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text for each row of ``pages`` (page_id, url, html)."""
    host, path = (F.regexp_extract(F.coalesce("url", F.lit("")), SITE, k) for k in (1, 2))
    placed = pages.select("page_id", "url", F.lower(host).alias("host"), path.alias("path"), "html")
    kinds = pages.select("page_id", "url").schema

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for batch in batches:
                start = 0
                for some in slices(batch.column("html")):
                    rows = batch.slice(start, len(some))
                    start += len(some)
                    for row in zip(*(rows.column(c).to_pylist() for c in ("page_id", "url", "host", "path", "html", "own"))):
                        yield *row[:4], lines_of(row[4] or ""), row[5]

        held, size = [], 0
        for row in _with_neighbours(parsed()):
            held.append(row)
            size += len(row[2])
            if size > 4_000_000:
                yield _batch(held)
                held, size = [], 0
        if held:
            yield _batch(held)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, urls, found = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(found, pa.string())], ["page_id", "url", "text"])

    return _in_ranges(placed).mapInArrow(texts, kinds.add("text", "string"))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text and that text's length."""
    found = extract(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
