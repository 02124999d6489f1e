"""Metadata and plain-text conversion records derived from archived web responses.

Each response gives two new records: a ``metadata`` record with the source's HTTP status,
headers and digests, and a ``conversion`` record with the page as plain text. Both name the
response in WARC-Refers-To and keep its target address. Their ids are made from the
response's id, so a repeated run gives the same records; for a response without an id, they
are made from its address, date, headers and body, so only exact repeats share them.

``responses`` needs record_id, target_uri, date (text, as in WARC-Date), http_headers and
body, all text; other columns are ignored. Null bodies and headers count as empty, and such
a response still gets both records. Every record needs a date, so an unknown one is written
as ``UNDATED``. Other header fields that would be null are left out.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from skyfare.llm.batches import slices
from skyfare.llm.markup import lines_of

END = "\r\n"
UNDATED = "1970-01-01T00:00:00Z"


def plain_text(html: str | Column) -> Column:
    """Every text block of a page on a line of its own."""

    @F.arrow_udf("string")
    def converted(pages: pa.Array) -> pa.Array:
        return pa.array(["\n".join(x.text for x in lines_of(page or "")) for some in slices(pages) for page in some.to_pylist()], pa.string())

    return converted(html)


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def derived_id(source: str | Column, kind: str) -> Column:
    """A record id that depends only on what identifies the source record and the kind of derivative."""
    code = F.md5(F.concat(source, F.lit(f"#{kind}")))
    parts = (F.substring(code, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def fields(*pairs: tuple[str, Column]) -> Column:
    """``name: value`` lines without the null ones."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in pairs))


def derivatives(responses: DataFrame) -> DataFrame:
    """Two rows per response: record_id, type, refers_to, target_uri, date, content_type, block, block_digest, header."""
    headers, body = (F.coalesce(c, F.lit("")) for c in ("http_headers", "body"))
    content = F.to_json(F.struct("target_uri", "date", F.sha2(headers, 256).alias("headers"), F.sha2(body, 256).alias("body")))
    source = responses.select("record_id", "target_uri", F.coalesce("date", F.lit(UNDATED)).alias("date"), headers.alias("http_headers"), body.alias("body"),
                              F.coalesce("record_id", content).alias("identity"))
    about = F.concat(
        fields(("source-payload-digest", digest(F.col("body"))), ("source-block-digest", digest(F.concat("http_headers", F.lit(END), "body"))),
               ("source-payload-length", F.octet_length("body").cast("string")), ("converted-to", derived_id("identity", "conversion"))),
        F.regexp_replace("http_headers", r"(?m)^(?=[^\r\n])", "http-header: "))
    both = source.select("record_id", "target_uri", "date", F.explode(F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("content_type"), about.alias("block"), derived_id("identity", "metadata").alias("id")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("content_type"), plain_text("body").alias("block"), derived_id("identity", "conversion").alias("id")),
    )).alias("new"))
    records = both.select(
        F.col("new.id").alias("record_id"), "new.type", F.col("record_id").alias("refers_to"), "target_uri", "date",
        "new.content_type", "new.block", digest(F.col("new.block")).alias("block_digest"))
    header = F.concat(F.lit(f"WARC/1.1{END}"), fields(
        ("WARC-Type", F.col("type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Refers-To", F.col("refers_to")), ("WARC-Target-URI", F.col("target_uri")),
        ("WARC-Date", F.col("date")), ("WARC-Block-Digest", F.col("block_digest")), ("Content-Type", F.col("content_type")),
        ("Content-Length", F.octet_length("block").cast("string"))))
    return records.withColumn("header", header)


@dataclass
class WrittenFile(WriterCommitMessage):
    """A task's finished file, under the name it had while being written."""

    name: str


class WarcWriter(DataSourceWriter):
    """Writes each record as a gzip member of its own, so that it can be read alone by its offset.

    Tasks write under ``_unfinished``. Only the files of successful attempts are moved up
    into the folder, once all tasks are done.
    """

    def __init__(self, path: str):
        self.path = path

    def folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[Row]) -> WrittenFile:
        files, root = self.folder()
        files.create_dir(f"{root}/_unfinished")
        name = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/_unfinished/{name}", compression=None) as out:
            for row in iterator:
                out.write(gzip.compress(f"{row.header}{END}{row.block}{END}{END}".encode(), mtime=0))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, root = self.folder()
        for message in messages:
            if message:
                files.move(f"{root}/_unfinished/{message.name}", f"{root}/{message.name}")


class WarcFiles(DataSource):
    """Spark's ``warc`` format, for writing only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_warc(records: DataFrame, path: str) -> None:
    """Add records (header, block) to the WARC files in a folder, given as an absolute path or an address that pyarrow knows."""
    records.sparkSession.dataSource.register(WarcFiles)
    records.select("header", "block").write.format("warc").mode("append").save(path)
