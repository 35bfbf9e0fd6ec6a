"""Byte-level BPE encoding and decoding from a file of token ranks.

A text is cut into pre-tokens by the split pattern.  A minimal perfect hash over the vocabulary
resolves pre-tokens that are tokens themselves.  The others are merged: their bytes form a linked
list, and a heap yields the mergeable neighbours with the lowest rank, so a piece of n bytes takes
O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import hashlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from farebox.llm.common import map_texts, per_worker, read_documents
from farebox.llm.tokenizer_files import read_file, tokenizer_path
from farebox.llm.words import word_values

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES_KEPT = 500_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys in n slots, with the key kept for comparison.

    Keys fall into buckets by their 64-bit hash.  Buckets are placed from the largest on; each takes the
    first number that, mixed into the hashes, sends its keys to free slots.  Buckets of one key take the
    free slots that are left and store the slot itself, as a negative number.
    """

    def __init__(self, values: dict[bytes, int]):
        self.size = max(1, len(values))
        self.n_buckets = self.size // 2 + 1
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(self.n_buckets)]
        for key in values:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.n_buckets].append((h, key))
        self.moves = [0] * self.n_buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        free = None
        for b in sorted(range(self.n_buckets), key=lambda b: -len(buckets[b])):
            members = buckets[b]
            if len(members) > 1:
                while True:
                    slots = [self.slot(h, self.moves[b]) for h, _ in members]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    self.moves[b] += 1
            elif members:
                free = free or iter([s for s in range(self.size) if self.keys[s] is None])
                slots = [next(free)]
                self.moves[b] = -slots[0] - 1
            for s, (_, key) in zip(slots if members else (), members, strict=True):
                self.keys[s], self.values[s] = key, values[key]

    def slot(self, h: int, move: int) -> int:
        if move < 0:
            return -move - 1
        return (((h ^ move * 0x9E3779B97F4A7C15) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF) >> 32) % self.size

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        slot = self.slot(h, self.moves[h % self.n_buckets])
        return self.values[slot] if self.keys[slot] == key else None


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece: always merge the leftmost pair of neighbours with the lowest rank."""
    n = len(piece)
    after = list(range(1, n + 1))  # start of the next part; also the end of this one
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapify(heap)
    alive = bytearray(b"\x01") * n
    while heap:
        _, i, end = heappop(heap)
        # Stale unless the part at i and its neighbour still end where they did.
        if not alive[i] or (j := after[i]) >= n or after[j] != end:
            continue
        alive[j] = 0
        after[i] = end
        if end < n:
            before[end] = i
            rank = ranks.get(piece[i:after[end]])
            if rank is not None:
                heappush(heap, (rank, i, after[end]))
        if (h := before[i]) >= 0:
            rank = ranks.get(piece[h:end])
            if rank is not None:
                heappush(heap, (rank, h, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Codec:
    """Encodes whole texts to ids and back in a worker."""

    def __init__(self, data: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(data)
        self.vocabulary = PerfectHash(self.ranks)
        self.pattern = regex.compile(pattern)
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            raw = piece.encode()
            whole = self.vocabulary.get(raw)
            found = np.array([whole] if whole is not None else merge(raw, self.ranks), "<u4").tobytes()
            if len(piece) < 64:
                self.pieces[piece] = found
        return found

    def encode_whole(self, text: str) -> bytes:
        if len(self.pieces) > PIECES_KEPT:
            self.pieces.clear()
        return b"".join(map(self.encode_piece, self.pattern.findall(text)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        found = word_values(texts, self.words, lambda ws: list(map(self.encode_whole, ws)))
        return [b"".join(v) if v is not None else self.encode_whole(t) for t, v in zip(texts, found, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _codec(data: bytes) -> Codec:
    return per_worker(("codec", hash(data)), lambda: Codec(data))


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every row's whole text: (id, ids), ids being little-endian unsigned 32-bit integers.

    Special strings are ordinary text.  A null text counts as empty and gives no ids.  Rows map one to
    one, so repeated rows and null ids stay; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))
    return map_texts(docs, id_col, text_col, lambda texts: {
        "ids": pa.array(_codec(shared.value).encode([t or "" for t in texts]), pa.binary())}, "ids binary")


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Bytes of every row's ids: (id, decoded).  The inverse of ``encode``; null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_file(rank_file))
    return map_texts(encoded, id_col, ids_col, lambda ids: {
        "decoded": pa.array([_codec(shared.value).decode(x or b"") for x in ids], pa.binary())}, "decoded binary")


def encode_and_decode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every row's whole text and the bytes that they stand for: (id, ids, decoded), as ``encode`` and ``decode``
    give them."""
    shared = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        codec = _codec(shared.value)
        ids = codec.encode([t or "" for t in texts])
        return {"ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(codec.decode, ids), pa.binary())}

    return map_texts(docs, id_col, text_col, run, "ids binary, decoded binary")


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and digest both sides in one pass.

    Returns (id, n_tokens, ids_sha256, decoded_sha256); rows and nulls are treated as by ``encode``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        codec = _codec(shared.value)
        ids = codec.encode([t or "" for t in texts])
        return {"n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                "decoded_sha256": pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids])}

    return map_texts(docs, id_col, text_col, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded under the multilingual 50k ranks, with digests of both."""
    return round_trip(read_documents(spark, data_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
