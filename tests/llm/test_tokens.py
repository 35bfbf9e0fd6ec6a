"""Token counts, BPE and token shards against the tokenizer libraries, on odd texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from corpus_samples import make_docs, tokenizer_dir  # fixtures

from farebox.llm import bpe_codec, token_counts, token_shards, tokenizer_files

ODD_TEXTS = ["", None, " ", "\n", "a", "  two  spaces ", "tab\tand\n\nlines \n end", "it's 12,345 items -- ok?!", "x" * 5000,
             "émile crème ça œuf", "你好 世界。 再见", "emoji 👩‍👩‍👧 end", "<|endoftext|> inside <|endoftext|>", "a\x1cb\x85c\xa0d", "word " * 3000]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def rows():
    return [*enumerate(ODD_TEXTS), (3, "repeated id"), (3, "repeated id"), (None, "no id")]


def test_counts_equal_the_library(make_docs, library, tokenizer_dir):
    got = token_counts.count_tokens(make_docs(rows()), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), context=100).collect()
    want = sorted((str(i), len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 100)
                  for i, t in rows())
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in got) == want


def test_counts_with_sentencepiece_models(make_docs, tokenizer_dir):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(make_docs(enumerate(ODD_TEXTS)), path).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}


def test_bpe_equals_the_library_and_round_trips(make_docs, tokenizer_dir):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = bpe_codec.read_ranks(f.read())
    encoding = tiktoken.Encoding("test", pat_str=bpe_codec.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe_codec.encode(make_docs(enumerate(ODD_TEXTS)), path)
    for r in encoded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(ODD_TEXTS[r.doc_id] or "")
    for r in bpe_codec.decode(encoded, path).collect():
        assert bytes(r.decoded).decode() == (ODD_TEXTS[r.doc_id] or "")


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = {str(i).encode(): i for i in range(3000)}
    table = bpe_codec.PerfectHash(keys)
    assert len(table.keys) == len(keys) and all(table.get(k) == v for k, v in keys.items())
    assert table.get(b"stranger") is None and bpe_codec.PerfectHash({}).get(b"x") is None


def test_wavelet_matrix_answers_as_the_plain_sequence():
    rng = np.random.default_rng(3)
    for n, top in ((0, 1), (1, 1), (700, 5), (2000, 50257)):
        ids = rng.integers(0, top, n)
        matrix = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.build(ids).to_bytes())
        assert matrix.tokens().tolist() == ids.tolist()
        for i in range(0, n, 97):
            value = int(ids[i])
            assert matrix.token(i) == value
            assert matrix.count(value, i) == int((ids[:i] == value).sum())
            assert matrix.occurrence(value, matrix.count(value, i)) == i
        assert matrix.occurrence(70000, 0) == -1 and matrix.count(70000) == 0


def test_shards_place_every_document(spark, make_docs, library, tokenizer_dir, tmp_path):
    path = f"file://{tmp_path}/shards"
    token_shards.write_token_shards(make_docs(enumerate(ODD_TEXTS)).repartition(5), os.path.join(tokenizer_dir, "byte_bpe_50k.json"),
                                    path, shard_tokens=500)
    start = 0
    for r in token_shards.read_token_shards(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


class Listening:
    """A tokenizer library that notes the texts it encodes."""

    def __init__(self, library):
        self.library, self.texts = library, []

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return self.library.encode_batch_fast(texts, **options)

    def __getattr__(self, name):
        return getattr(self.library, name)


def test_known_words_are_not_encoded_again_beside_other_marks(library, tokenizer_dir):
    tokenizer = tokenizer_files.LibraryTokenizer(tokenizer_files.read_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")))
    tokenizer.encode(["the stone river"])
    tokenizer.library = Listening(library)
    text = "the stone; river! stone? river's stone\nthe stone) river: stone-river"
    assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert " stone" not in "".join(tokenizer.library.texts) and " river" not in "".join(tokenizer.library.texts)


def test_texts_are_cut_where_the_library_splits(library, tokenizer_dir):
    tokenizer = tokenizer_files.LibraryTokenizer(tokenizer_files.read_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")))
    parts = [*" \n\t  .,'\"srtvlmD19é\xa0\u3000\u2003\x85\x1c语ж-_<|>“", "'re", " the", "\r\n", "<|endoftext|>"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5000)]
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_tables_give_empty_results(spark, make_docs, tokenizer_dir, tmp_path):
    none = make_docs([])
    assert token_counts.count_tokens(none, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
    assert bpe_codec.round_trip(none, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")).count() == 0
    token_shards.write_token_shards(none, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), f"file://{tmp_path}/none")
    assert token_shards.read_token_shards(spark, f"file://{tmp_path}/none").count() == 0
