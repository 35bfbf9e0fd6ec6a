"""Fixtures of the corpus tests; texts are made up by the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that the operators use inside, to show that a clash does no harm.
    T.StructField("key", T.StringType()), T.StructField("row", T.StringType()), T.StructField("node", T.LongType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a table of documents from (doc_id, text) pairs, with columns whose names clash."""
    def make(rows, lang=None):
        return spark.createDataFrame([(i, t, lang, None, len(t) if t else None, "k", None, 1) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
