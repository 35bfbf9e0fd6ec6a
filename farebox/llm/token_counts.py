"""Token counts of documents without shuffling text or words.

Lookups have two tiers.  The driver broadcasts a table of frequent pre-tokens with their lengths in
tokens: the entries of the tokenizer's own vocabulary that are whole pre-tokens, which are the
strings that were frequent when it was built.  Its size is bounded by the vocabulary.  Everything
else is encoded once per Python worker and remembered there.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import map_texts, per_worker, read_documents
from farebox.llm.tokenizer_files import LibraryTokenizer, read_file, tokenizer_path
from farebox.llm.words import word_values

# The split of byte-level tokenizers into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def frequent_lengths(data: bytes) -> dict[str, int]:
    """Length in tokens of every vocabulary entry that is a whole pre-token, by its text."""
    tokenizer = LibraryTokenizer(data)
    if not tokenizer.by_word:
        return {}
    library, pattern = tokenizer.library, regex.compile(PRE_TOKENS)
    texts = {library.decode([i], skip_special_tokens=False) for i in range(library.get_vocab_size())}
    whole = [t for t in texts if t not in tokenizer.added and "�" not in t and pattern.fullmatch(t)]
    return dict(zip(whole, map(len, tokenizer.encode_pieces(whole)), strict=True))


class TokenCounter:
    """Counts tokens of whole texts in a worker."""

    def __init__(self, data: bytes, frequent: dict[str, int], is_model: bool):
        self.pieces = None
        if is_model:
            import sentencepiece

            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
            return
        self.tokenizer = LibraryTokenizer(data)
        self.frequent, self.pattern = frequent, regex.compile(PRE_TOKENS)
        self.known: dict[str, int] = {}

    def lengths(self, words: list[str]) -> list[int]:
        """Tokens of new words: known pre-tokens by the table, the others by the library in one call."""
        parts = [self.pattern.findall(w) for w in words]
        missing = list({p for ps in parts for p in ps if p not in self.frequent})
        extra = dict(zip(missing, map(len, self.tokenizer.encode_pieces(missing)), strict=True))
        return [sum(self.frequent.get(p) or extra[p] for p in ps) for ps in parts]

    def count(self, texts: list[str]) -> list[int]:
        if self.pieces is not None:
            return [len(ids) for ids in self.pieces.encode(texts, num_threads=1)]
        if not self.tokenizer.by_word:
            return [len(self.tokenizer.encode_whole(t)) // 4 for t in texts]
        found = word_values(texts, self.known, self.lengths, self.tokenizer.added)
        return [sum(v) if v is not None else len(self.tokenizer.encode_whole(t)) // 4
                for t, v in zip(texts, found, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_file: str, context: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every row's whole text, and whether it exceeds ``context`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` .json or a ``sentencepiece`` .model.  No begin, end or other
    special tokens are added; special strings inside a text are treated as the library does by default.
    A null text counts as empty.  Rows map one to one, so repeated rows, null ids and ties stay as
    they are, an empty table gives an empty result, and other columns are not read.
    """
    data, is_model = read_file(tokenizer_file), tokenizer_file.endswith(".model")
    shared = docs.sparkSession.sparkContext.broadcast((data, {} if is_model else frequent_lengths(data)))

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        counter = per_worker(("token counter", hash(shared.value[0])),
                             lambda: TokenCounter(*shared.value, is_model=is_model))
        known = [t or "" for t in texts]
        return {"n_bytes": pa.array([len(t.encode()) for t in known], pa.int64()),
                "n_tokens": pa.array(counter.count(known), pa.int64())}

    counted = map_texts(docs, id_col, text_col, run, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
