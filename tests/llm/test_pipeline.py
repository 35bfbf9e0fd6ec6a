"""The chain of corpus stages over the smallest tables, and repeated rows."""

from __future__ import annotations

import hashlib

from corpus_samples import make_docs, tokenizer_dir  # fixtures

import corpus_pipeline
from farebox.llm import jaccard_join
from farebox.llm.common import read_documents


def test_stages_keep_their_columns_and_the_ids_stand_for_the_texts(spark, sf0001, tokenizer_dir):
    docs, counts = read_documents(spark, sf0001), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf0001).collect(), docs.schema)
        counts.append(docs.count())
        assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert len(encoded) == len(texts)
    for r in encoded:
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() and len(r["ids"]) == 4 * r["n_tokens"]


def test_a_row_that_is_loaded_twice_stays_once(spark, make_docs):
    words = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, words), (1, words), (2, words), (None, "alone in this table of texts"), (None, "alone in this table of texts"), (3, "another text that nobody copied")]
    kept = jaccard_join.keep_first(make_docs(rows))
    assert sorted((r["doc_id"] or 0, r["row"]) for r in kept.collect()) == [(0, None), (1, None), (3, None)]
