"""Exact Jaccard self-join of documents on word shingles, by partition and pigeonhole.

Two sets with a Jaccard similarity of at least t differ in few shingles, at most H for sets
of their size. Shingles are dealt by hash to m segments, so at most H segments differ and
m - H are equal. Each document indexes its H + 1 most telling segments (those with most
shingles; m is larger than needed, so empty and small ones are passed over), and two
similar documents share one of them, since both choose by the same order. Where sets are so
small that H is 1, the budget goes to one segment with its one-deletion neighbourhood
instead: as many keys as the set has shingles, but each as telling as the whole set.
Sizes are split into bands with a ratio of 1/t, and each document is indexed in its own and
the next band. A band's index only has to find pairs whose smaller set lies in the band below,
since two sets of one band also meet in the next band's index; so H follows from the largest
partner that a set can have there.

Documents that share a key are compared exactly. So that a large group of copies doesn't
make all its pairs, equal sets are one class; each key first links its classes to the one
with the fewest shingles of its own, and later only classes that are still unconnected are
compared with the rest. All links between components are found, so the components are exact.

Null and empty texts have no shingles and no links; a text shorter than a shingle is one
shingle. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare.llm.batches import slices
from skyfare.llm.components import components
from skyfare.llm.tables import maybe_in, written

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
REMEMBERED_WORDS = 50_000
#: Shingles on each side of a square of comparisons.
SQUARE = 500_000


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` / 100 on shingles of ``width`` words."""

    width: int = 5
    percent: int = 80

    def most_differing(self, both_sizes: int) -> int:
        return (100 - self.percent) * both_sizes // (100 + self.percent)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


#: Remembered within a task; cleared at its end, since idle workers keep their memory.
HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[1]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text in UTF-8, lower-cased (A-Z)."""
    words = text.lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=width)] if words else [], np.uint64)
    each = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mixed(total + each[k : k + n] * ODD[0])
    return np.unique(total)


@lru_cache(maxsize=8)
def band_starts(percent: int, up_to: int = 1 << 40) -> np.ndarray:
    """Smallest size of each band; similar sets lie in the same or neighbouring bands."""
    starts = [1]
    while starts[-1] < up_to:
        starts.append(100 * starts[-1] // percent + 1)
    return np.array(starts)


def keys(shingles: np.ndarray, rule: Similarity) -> np.ndarray:
    """The index keys of one set; similar sets share at least one."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    starts = band_starts(rule.percent)
    size = len(shingles)
    own = int(np.searchsorted(starts, size, "right")) - 1
    found = []
    for band in (own, own + 1):
        below, largest = int(starts[band]) - 1, int(starts[band + 1]) - 1
        if not below:
            continue
        differing = rule.most_differing(below + largest)
        name = np.uint64(band * int(ODD[2]) & 0xFFFFFFFFFFFFFFFF)
        if differing <= 1:
            whole = shingles.sum(dtype=np.uint64)
            found.append(mixed(np.append(whole, whole - shingles if differing else []).astype(np.uint64) + name))
            continue
        partner = below if band == own else min(100 * size // rule.percent, largest)
        needed = rule.most_differing(size + partner) + 1
        segments = (differing + 1) * 5 // 4 + 2
        at = (shingles % np.uint64(segments)).astype(np.int64)
        sizes = np.bincount(at, minlength=segments)
        low = np.bincount(at, (shingles & np.uint64(0xFFFFFFFF)).astype(np.float64), segments).astype(np.uint64)
        high = np.bincount(at, (shingles >> np.uint64(32)).astype(np.float64), segments).astype(np.uint64)
        content = mixed(mixed(low + ODD[3] * high) + name + ODD[4] * np.arange(segments, dtype=np.uint64))
        found.append(content[np.lexsort((content, -sizes))[:needed]])
    return np.concatenate(found)


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))


def _bytes(texts: pa.Array):
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts.cast(pa.large_binary()))


def sets_in_parts(batches: Iterator[pa.Array], width: int) -> Iterator[list[np.ndarray]]:
    """The shingle set of every text, in order, for a few MB of text at a time."""
    for batch in batches:
        for texts in slices(batch):
            yield [shingle_set(text, width) for text in _bytes(texts)]
    HASHES.clear()


def indexed(text: str | Column, rule: Similarity) -> Column:
    """A struct of the set's size, a digest of the set, and its index keys."""

    @F.arrow_udf("n_shingles long, digest string, keys array<long>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in sets_in_parts(batches, rule.width):
            sizes = pa.array([len(shingles) for shingles in sets], pa.int64())
            digests = pa.array([xxhash.xxh3_128_hexdigest(shingles.tobytes()) for shingles in sets], pa.string())
            yield pa.StructArray.from_arrays([sizes, digests, _lists([keys(shingles, rule) for shingles in sets])], ["n_shingles", "digest", "keys"])

    return described(text)


def shingled(text: str | Column, width: int) -> Column:
    """The set of shingle hashes of each text."""

    @F.arrow_udf("array<long>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_lists, sets_in_parts(batches, width))

    return hashed(text)


def _verified(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (a, b) that are similar enough, by their whole sets."""
    a, b = (sets.select(F.col("class").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = F.size("set_a") + F.size("set_b")
    return pairs.join(a, "a").join(b, "b").where((100 + rule.percent) * shared >= rule.percent * both).select("a", "b")


def _possible(rule: Similarity) -> Column:
    """Whether the shingles that two classes don't have to themselves leave room for a link."""
    return (100 + rule.percent) * F.least("a_common", "b_common") >= rule.percent * (F.col("a_size") + F.col("b_size"))


def _first_links(rows: pa.Table, rule: Similarity) -> tuple[list[int], list[int]]:
    """For each class apart from its hub, one similar class of every other component."""
    classes, parts, apart = (rows.column(c).to_numpy() for c in ("class", "component", "apart"))
    lists = rows.column("shingles").combine_chunks()
    sizes, starts = lists.value_lengths().to_numpy(), lists.offsets.to_numpy()[:-1]
    codes = np.unique(lists.values.to_numpy(), return_inverse=True)[1]
    mask = np.zeros(codes.max() + 1, bool)
    found = ([], [])
    for i in np.flatnonzero(apart):
        own = codes[starts[i] : starts[i] + sizes[i]]
        mask[own] = True
        shared = np.add.reduceat(mask[codes], starts, dtype=np.int64)
        mask[own] = False
        similar = np.flatnonzero(((100 + rule.percent) * shared >= rule.percent * (sizes + sizes[i])) & (parts != parts[i]))
        others = similar[np.unique(parts[similar], return_index=True)[1]]
        found[0].extend([classes[i]] * len(others))
        found[1].extend(classes[others])
    return found


def _links_between_components(shared: DataFrame, found: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Links (a, b) between classes that share a key but are still unconnected.

    Only classes that aren't connected to their key's hub are compared with the hub's other
    classes. A hub's classes are cut into squares of bounded size, so that a large group
    spreads over many tasks and none gathers it; pairs that aren't similar are never rows.
    """
    named = found.select(F.col("node").alias("class"), "component")
    hubs = named.select(F.col("class").alias("hub"), F.col("component").alias("hub_component"))
    placed = shared.select(F.col("hub.class").alias("hub"), "class", "size").distinct().join(named, "class", "left").join(hubs, "hub", "left")
    component = F.coalesce("component", "class")
    placed = placed.select("hub", "class", "size", component.alias("component"), (component != F.coalesce("hub_component", "hub")).alias("apart"))
    of_hub = Window.partitionBy("hub")
    cuts = [F.ceil(F.sum(size).over(of_hub) / SQUARE).cast("int") for size in (F.when(F.col("apart"), F.col("size")).otherwise(0), F.col("size"))]
    placed = placed.withColumn("rows", cuts[0]).withColumn("columns", cuts[1]).where("rows > 0").join(sets, "class")

    def dealt(own: str, other: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64("class"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)

    columns = ("hub", "rows", "columns", "class", "component", "apart", "shingles")
    across = placed.where("apart").select("hub", "class", "component", "apart", "shingles", *dealt("rows", "columns")).select(*columns)
    down = placed.select("hub", "class", "component", F.lit(False).alias("apart"), "shingles", *dealt("columns", "rows")).select(*columns)

    def linked(rows: pa.Table) -> pa.Table:
        a, b = _first_links(rows, rule)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return across.unionByName(down).groupBy("hub", "rows", "columns").applyInArrow(linked, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, rule: Similarity = Similarity(), text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    documents = documents.select("doc_id", F.col(text).alias("text"))
    described = written(documents.select("doc_id", indexed("text", rule).alias("d")).select("doc_id", "d.*"), "shingle-keys")
    classes = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class"))
    members = written(described.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select("doc_id", "n_shingles", "class"), "shingle-classes")

    same_key = Window.partitionBy("key")
    several = F.min("class").over(same_key) < F.max("class").over(same_key)
    raw = described.select(F.explode("keys").alias("key"), F.col("doc_id").alias("class"))
    raw = raw.withColumn("several", several).where("several").select("key", F.col("class").alias("doc_id"))
    shared = raw.join(members.select("doc_id", "class"), "doc_id").select("key", "class").distinct()
    shared = written(shared.withColumn("several", several).where("several").select("key", "class"), "shared-keys")

    wanted = shared.select(F.col("class").alias("doc_id")).distinct()
    sets = maybe_in(documents, "doc_id", wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = written(sets.select(F.col("doc_id").alias("class"), shingled("text", rule.width).alias("shingles")), "shingle-sets")
    alone = sets.select("class", F.explode("shingles").alias("s")).groupBy("s").agg(F.count("*").alias("n"), F.min("class").alias("class"))
    alone = alone.where("n = 1").groupBy("class").agg(F.count("*").alias("alone"))
    sizes = sets.select("class", F.size("shingles").alias("size")).join(alone, "class", "left")
    sizes = sizes.select("class", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"))
    shared = shared.join(sizes.where(100 * F.col("common") >= rule.percent * F.col("size")), "class")

    own_part = F.struct((1 - F.col("common") / F.col("size")).alias("own"), "class", "size", "common")
    shared = written(shared.withColumn("hub", F.min(own_part).over(same_key)), "linkable")
    stars = shared.where("class <> hub.class").select(
        F.col("hub.class").alias("a"), F.col("class").alias("b"), F.col("hub.size").alias("a_size"), F.col("hub.common").alias("a_common"),
        F.col("size").alias("b_size"), F.col("common").alias("b_common")).where(_possible(rule)).select("a", "b").distinct()
    links = written(_verified(stars, sets, rule), "links")
    found = components(links)

    late = written(_links_between_components(shared, found, sets, rule), "late-links")
    if not late.isEmpty():
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))
    return members.join(found.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, rule: Similarity = Similarity(), text: str = "text") -> DataFrame:
    """Only the document that names its group (the smallest doc_id); all columns stay as they are."""
    kept = near_duplicate_groups(documents, rule, text).where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def near_duplicate_report(spark: SparkSession, folder: str, rule: Similarity = Similarity(width=4, percent=85)) -> DataFrame:
    """Groups of near-duplicate documents on four-word shingles at 85 %."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), rule)
