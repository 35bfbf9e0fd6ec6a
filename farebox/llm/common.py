"""Helpers shared by the corpus operators: reading, worker-side stores, bounded batches."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import work_dir
from farebox.sources.tables import read_table

# Characters of text that a worker turns into Python objects at a time.
BATCH_CHARS = 4_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table ``documents`` (doc_id, text, lang, source, n_chars) of a data folder."""
    return read_table(spark, data_dir, "documents")


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    This cuts the lineage at a copy that every executor can read, so a lost executor costs only
    its running tasks.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """Key of a document row: its id and a hash of its text.

    Rows that agree in both are copies of one row and get the same decision; a null id or a null
    text is a value like any other.
    """
    return F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"))


def per_worker(key: Any, make: Callable[[], Any]) -> Any:
    """A value kept by the Python worker process between tasks, made on first use.

    Functions shipped by value get new globals in every task, so the store hangs on a module entry.
    """
    store = sys.modules.setdefault("_corpus_worker_store", types.ModuleType("_corpus_worker_store")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


def text_slices(texts: list[str | None], most: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive runs of at most ``most`` characters (or one longer text)."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def map_texts(docs: DataFrame, id_col: str, text_col: str, run: Callable[[list[str | None]], dict[str, pa.Array]],
              schema: str) -> DataFrame:
    """Apply ``run`` to runs of whole texts in Python workers; each row keeps its id.

    ``run`` returns one Arrow array per column of ``schema``, one value per text.  Ids pass through
    untouched, so null ids and large integers are safe.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column("text").to_pylist()
            for a, b in text_slices(texts):
                columns = run(texts[a:b])
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), *columns.values()],
                                                 ["id", *columns])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"id {kind}, {schema}").withColumnRenamed("id", id_col)
