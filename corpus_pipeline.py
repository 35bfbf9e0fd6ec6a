"""Preparation of a text corpus for language-model training, as a chain of stages.

Each stage is a function of ``(spark, docs, data_dir)``.  ``docs`` has the columns of the table
``documents``, and so has the result of every stage but the last, which returns token ids.  ``run``
writes every stage's result to the shared checkpoint folder and gives the written table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe_codec, decontamination, jaccard_join, line_dedup, quality_rules
from farebox.llm.common import read_documents, write_and_read
from farebox.llm.tokenizer_files import tokenizer_path
from farebox.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated three-line windows out of the texts."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard_join.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and decode them again: (doc_id, ids, n_tokens, decoded_sha256).

    ``ids`` are little-endian unsigned 32-bit integers; the digest is that of the decoded bytes, so a reader can tell that
    the ids stand for the text.
    """
    encoded = bpe_codec.encode_and_decode(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
