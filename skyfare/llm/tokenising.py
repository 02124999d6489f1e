"""Job: encode every document with an existing vocabulary and decode it again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import bpe

VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer definition; by default the 50k byte-level one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of its ids, digest of the text decoded from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    shared = bpe.share_vocabulary(spark, vocabulary_path(vocabulary))
    coded = bpe.decode(bpe.encode(documents, shared), shared)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
