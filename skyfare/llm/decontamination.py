"""Finding passages of benchmark items inside documents with a prefix-filtered set join.

An item's text is cut into windows of ``window`` consecutive words; a shorter item is one
window. A document is hit by a window only if it holds all its words, so the window's
rarest word must be there too: that one is the window's prefix, and documents are joined on
it alone. Words are ordered by how often the documents hold them, counted by hash bucket. A
match tells where the whole window would lie; it must fit inside the document, and its words
are compared one by one.

Before the join, words that are no window's prefix are dropped by a table of hash buckets.
That table and the counts have at most ``BUCKETS`` short rows whatever the number of items
and documents, so both are broadcast.

Null texts have no words and hit nothing. Items without an id make a document contaminated
but aren't named; repeated items are all reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.tables import written
from skyfare.llm.text import lower_ascii

BUCKETS = 1 << 18
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters and digits; every sign beyond ASCII counts as a letter."""
    return F.filter(F.split(F.coalesce(lower_ascii(text), F.lit("")), SEPARATORS), lambda w: w != "")


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct (item_id, words) for each window of every item."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words")).distinct()


def bucket_counts(documents: DataFrame) -> DataFrame:
    """How many words of the documents fall into each hash bucket."""
    words = documents.select(F.explode(words_of(F.col("text"))).alias("word"))
    return words.groupBy(bucket(F.col("word")).alias("bucket")).agg(F.count("*").alias("n"))


def with_prefix(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word and where in the window that stands (from 0)."""
    placed = windows.select("words").distinct().select("words", F.posexplode("words").alias("at", "word"))
    placed = placed.join(F.broadcast(counts), bucket(F.col("word")) == F.col("bucket"), "left")
    first = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("first")
    return placed.groupBy("words").agg(first).select("words", F.col("first.word").alias("word"), F.col("first.at").alias("at"))


def occurrences(documents: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Every place where a document holds a window: doc_id, start (from 0), words."""
    prefixes = written(with_prefix(windows, bucket_counts(documents)), "window-prefixes")
    placed = documents.select("doc_id", words_of(F.col("text")).alias("all")).select("doc_id", "all", F.posexplode("all").alias("pos", "word"))
    wanted = F.broadcast(prefixes.select(bucket(F.col("word")).alias("bucket")).distinct())
    near = placed.join(wanted, bucket(F.col("word")) == F.col("bucket"), "left_semi")
    base = F.greatest(F.col("pos") - (window - 1), F.lit(0))
    near = near.select("doc_id", "pos", "word", base.alias("base"), F.slice("all", base + 1, 2 * window - 1).alias("around"))
    start = F.col("pos") - F.col("at")
    inside = (start >= 0) & (start - F.col("base") + F.size("words") <= F.size("around"))
    found = near.join(prefixes, "word").where(inside)
    same = F.slice("around", start - F.col("base") + 1, F.size("words")) == F.col("words")
    return found.where(same).select("doc_id", start.alias("start"), "words")


def covered(spans: Column) -> Column:
    """Number of words in the union of sorted (start, end) spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a.n + F.greatest(s.end - F.greatest(s.start, a.end), F.lit(0))).alias("n"), F.greatest(a.end, s.end).alias("end")), lambda a: a.n)


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each contaminated document: doc_id, n_hit words and the sorted item_ids (as text) found in it."""
    windows = item_windows(items, window)
    found = occurrences(documents, windows, window)
    per_window = found.groupBy("doc_id", "words").agg(F.collect_set("start").alias("starts"))
    spans = per_window.select("doc_id", F.explode("starts").alias("start"), F.size("words").alias("n")).groupBy("doc_id").agg(
        covered(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end"))))).alias("n_hit"))
    named = per_window.select("doc_id", "words").join(windows, "words").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return spans.join(named, "doc_id")


def without_contaminated(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Only the documents that hold no window of any item; all columns stay as they are."""
    contaminated = written(contamination(documents, items, window).select("doc_id"), "contaminated")
    return documents.join(contaminated, "doc_id", "left_anti").select(documents.columns)


def contamination_report(spark: SparkSession, folder: str, window: int = 10) -> DataFrame:
    """Every document with its number of words, of hit words and of items found."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"), window)
    counted = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
