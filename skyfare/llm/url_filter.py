"""Judging web addresses by rules on hosts and paths, and by the record of their path templates.

A rule names a host and the beginning of a path; it fits that host and all below it, and the
longest fitting rule decides. Other addresses are judged by the template of their path. Each
host has a tree of path segments, in which digits are a placeholder from the start. From the
top down, a branch keeps its own segment only where its labelled pages differ from those of
its siblings by more than chance; all other branches are merged under a wildcard. A template
is rejected when its share of unwanted pages, smoothed towards the share of its host and of
all pages, reaches a limit.

Null addresses and those without ``://`` have an empty host and path, fit no rule and are
judged like a host of their own. Repeated addresses are judged alike. Segments deeper than
``depth`` are one branch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.tables import join_totals, written
from skyfare.llm.text import lower_ascii

#: (host, beginning of the path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class TemplateLimits:
    """When branches count as different, and when a template is rejected."""

    depth: int = 6
    min_labelled: int = 5
    deviations: float = 3.0
    smoothing: float = 10.0
    max_unwanted: float = 0.5


def host_of(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does.

    ``rules`` is a short list, each of which is compared with every address.
    """
    def fit(name: str, start: str, verdict: str) -> Column:
        rule = F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        return F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), rule)

    return F.array_max(F.array(*(fit(*rule) for rule in rules))) if rules else F.lit(None).cast("struct<length int, rule string, verdict string>")


def segments(path: Column, depth: int) -> Column:
    """The path's segments with digits as ``#``; what lies deeper than ``depth`` is one ``**``."""
    parts = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda s: s != "")
    return F.when(F.size(parts) > depth, F.concat(F.slice(parts, 1, depth), F.array(F.lit("**")))).otherwise(parts)


def path_templates(shapes: DataFrame, limits: TemplateLimits = TemplateLimits()) -> DataFrame:
    """Add to each (host, segments) row the ``template`` that its branch was merged into.

    ``shapes`` has one row per host and segments, with its numbers of labelled and unwanted pages.
    """
    now = shapes.withColumn("template", F.lit(""))
    sums = [F.sum(c).alias(c) for c in ("labelled", "unwanted")]
    for level in range(limits.depth + 1):
        now = written(now.withColumn("segment", F.get("segments", F.lit(level))), "templates")
        branches = now.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*sums)
        if branches.isEmpty():
            break
        all_branches = branches.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("labelled", "unwanted")))
        compared = join_totals(branches.where(F.col("labelled") >= limits.min_labelled), all_branches, ["host", "template"], "segment")
        others = F.col("all_labelled") - F.col("labelled")
        share, pooled = F.col("unwanted") / F.col("labelled"), F.col("all_unwanted") / F.col("all_labelled")
        gap = share - (F.col("all_unwanted") - F.col("unwanted")) / others
        chance = pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others)
        own = compared.where(others > 0).where(gap * gap > limits.deviations**2 * chance).select("host", "template", "segment", F.lit(True).alias("own"))
        named = join_totals(now, own, ["host", "template", "segment"], "segments")
        step = F.concat("template", F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise("*"))
        now = named.withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(step)).drop("own", "segment")
    return now.drop("segment")


def rejected_shapes(shapes: DataFrame, limits: TemplateLimits = TemplateLimits()) -> DataFrame:
    """(host, segments, template) of all rejected templates."""
    templates = path_templates(shapes, limits)
    sums = [F.sum(c).alias(c) for c in ("labelled", "unwanted")]
    per_template = written(templates.groupBy("host", "template").agg(*sums), "template-shares")
    labelled, unwanted = per_template.agg(*sums).first()
    overall = unwanted / labelled if labelled else 0.0

    def smoothed(prefix: str, towards) -> Column:
        return (F.col(f"{prefix}unwanted") + limits.smoothing * towards) / (F.col(f"{prefix}labelled") + limits.smoothing)

    hosts = per_template.groupBy("host").agg(*(F.sum(c).alias(f"host_{c}") for c in ("labelled", "unwanted")))
    judged = join_totals(per_template, hosts, ["host"], "template")
    bad = judged.where(smoothed("", smoothed("host_", F.lit(overall))) >= limits.max_unwanted).select("host", "template", F.lit(True).alias("bad"))
    return join_totals(templates, bad, ["host", "template"], "segments").where("bad").select("host", "segments", "template")


def judge_addresses(addresses: DataFrame, labels: DataFrame, rules=RULES, limits: TemplateLimits = TemplateLimits()) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and, where one rejected the address, template.

    ``addresses`` has page_id, url and label_id; ``labels`` says for some label_ids, once each,
    whether the page is ``unwanted`` (0 or 1). A labelled id counts once per host and path shape.
    """
    parts = addresses.select("page_id", "label_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("segments", segments(F.col("path"), limits.depth))
    seen = parts.select("host", "segments", "label_id").distinct()
    known = seen.join(labels, "label_id").select("host", "segments", F.lit(1).alias("labelled"), "unwanted")
    counted = seen.select("host", "segments", F.lit(0).alias("labelled"), F.lit(0).alias("unwanted")).unionByName(known)
    shapes = counted.groupBy("host", "segments").agg(F.sum("labelled").alias("labelled"), F.sum("unwanted").alias("unwanted"))
    judged = join_totals(parts, rejected_shapes(shapes, limits), ["host", "segments"], "page_id")
    ruled = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_template = F.when(F.col("template").isNull(), "allow").otherwise("block")
    return ruled.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_template).alias("verdict"), "template")


def address_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages.

    The last number in a page's path is the id of the document that it shows; a page is
    unwanted when that document is labelled as toxic or of low quality.
    """
    number = F.regexp_extract(path_of(F.col("url")), r"([0-9]+)[^0-9]*$", 1)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", number.try_cast("long").alias("label_id"))
    unwanted = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("label_id"), unwanted.cast("int").alias("unwanted"))
    return judge_addresses(pages, labels)
