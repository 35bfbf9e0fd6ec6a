"""Token ids of a corpus in compact shards, each a wavelet matrix.

A shard keeps its ids as bit-planes with running counts of ones.  That one structure gives back the
token at a position, counts a token in a prefix, and finds its k-th occurrence, without unpacking the
shard.  Shards are rows of a Parquet table that Spark writes and commits, so a lost executor leaves no
half-written file.

Layout of the ``matrix`` column, little-endian: unsigned 32-bit length, unsigned 32-bit number of
planes; per plane, from the highest bit on, the unsigned 32-bit number of zeros, the count of ones
before every block of 512 positions (unsigned 32-bit), and the bits, most significant first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import per_worker, read_documents, text_slices, work_dir
from farebox.llm.tokenizer_files import LibraryTokenizer, read_file, tokenizer_path

BLOCK = 512
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes with rank and select."""

    def __init__(self, length: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        self.length, self.planes = length, planes

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max()) if len(ids) else 0
        width = max(1, top.bit_length())
        rest, planes = ids.astype(np.uint16 if width <= 16 else np.uint32), []
        for shift in range(width - 1, -1, -1):
            ones = (rest >> shift) & 1 != 0
            bits = np.packbits(ones)
            padded = np.zeros(-(-len(rest) // BLOCK) * (BLOCK // 8), np.uint8)
            padded[:len(bits)] = bits
            sums = _ONES[padded].reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            before = np.concatenate([np.zeros(1, np.uint32), np.cumsum(sums, dtype=np.uint32)])
            left = rest[~ones]
            planes.append((len(left), before, padded))
            rest = np.concatenate([left, rest[ones]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        head = np.array([self.length, len(self.planes)], "<u4").tobytes()
        return head + b"".join(np.uint32(zeros).astype("<u4").tobytes() + before.astype("<u4").tobytes() + bits.tobytes()
                               for zeros, before, bits in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, width = (int(x) for x in np.frombuffer(data, "<u4", 2))
        blocks, at, planes = -(-length // BLOCK), 8, []
        for _ in range(width):
            zeros = int(np.frombuffer(data, "<u4", 1, at)[0])
            before = np.frombuffer(data, "<u4", blocks + 1, at + 4)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 4 * (blocks + 2))
            at += 4 * (blocks + 2) + len(bits)
            planes.append((zeros, before, bits))
        return cls(length, planes)

    @staticmethod
    def _ones_before(plane: tuple[int, np.ndarray, np.ndarray], i: int) -> int:
        _, before, bits = plane
        block = i // BLOCK
        count = int(before[block]) + int(_ONES[bits[block * BLOCK // 8:i // 8]].sum())
        return count + (bin(int(bits[i // 8]) >> (8 - i % 8)).count("1") if i % 8 else 0)

    def token(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for plane in self.planes:
            ones, bit = self._ones_before(plane, i), int(plane[2][i // 8]) >> (7 - i % 8) & 1
            value = value << 1 | bit
            i = plane[0] + ones if bit else i - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` before ``end`` stand after the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for k, plane in enumerate(self.planes):
            a, b = self._ones_before(plane, start), self._ones_before(plane, end)
            start, end = (plane[0] + a, plane[0] + b) if value >> (len(self.planes) - 1 - k) & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (by default in the whole sequence)."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def occurrence(self, value: int, k: int) -> int:
        """Position of the ``k``-th copy of ``value``, counted from 0; -1 if there are fewer."""
        start, end = self._range(value, self.length)
        if not 0 <= k < end - start:
            return -1
        i = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            zeros, before, bits = self.planes[level]
            one = value >> (len(self.planes) - 1 - level) & 1
            rank = i - zeros if one else i
            starts = before if one else np.arange(len(before), dtype=np.int64) * BLOCK - before
            block = int(np.searchsorted(starts, rank, "right")) - 1
            inside = np.unpackbits(bits[block * BLOCK // 8:(block + 1) * BLOCK // 8])
            i = block * BLOCK + int(np.flatnonzero(inside == one)[rank - int(starts[block])])
        return i

    def tokens(self) -> np.ndarray:
        """The whole sequence: the planes undone from the last to the first."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, (zeros, _, bits) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(bits, count=self.length).view(bool)
            earlier = np.empty_like(values)
            earlier[~ones] = values[:zeros]
            earlier[ones] = values[zeros:] | values.dtype.type(1 << shift)
            values = earlier
        return values


SHARD_SCHEMA = ("part int, doc_ids array<long>, lengths array<long>, first_token long, n_tokens long, matrix binary")


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0,
                       shard_tokens: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id`` to each, and write shards in ascending id order to ``path``.

    A shard closes with the document that takes it to ``shard_tokens``.  A null text counts as empty;
    repeated rows are written as often as they occur, ordered by their text; a null id comes first; an
    empty table writes an empty set of shards.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    def shards(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = per_worker(("tokenizer", hash(shared.value)), lambda: LibraryTokenizer(shared.value))
        part, end, written = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), 0
        ids: list[int | None] = []
        tokens: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(tokens), "<u4")
            row = {"part": part, "doc_ids": ids, "lengths": [len(t) // 4 for t in tokens], "first_token": written,
                   "n_tokens": len(joined), "matrix": WaveletMatrix.build(joined).to_bytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("matrix", pa.binary())]))

        for batch in source:
            texts, doc_ids = [t or "" for t in batch.column("text").to_pylist()], batch.column("id").to_pylist()
            for a, b in text_slices(texts):
                for doc_id, encoded in zip(doc_ids[a:b], tokenizer.encode(texts[a:b]), strict=True):
                    ids.append(doc_id)
                    tokens.append(encoded + end)
                    size += len(encoded) // 4 + 1
                    if size >= shard_tokens:
                        yield close()
                        written, size, ids, tokens = written + size, 0, [], []
        if ids:
            yield close()

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents as they stand in the shards at ``path``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  Parts hold ascending id ranges, so one total
    per part (a few numbers per written file) places every document.
    """
    table = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = dict(table.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts, before = {}, 0
    for part in sorted(totals):
        starts[part], before = before, before + totals[part]

    def documents(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                tokens = WaveletMatrix.from_bytes(row["matrix"]).tokens().astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(tokens[e - n:e].tobytes()) for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - lengths + row["first_token"] + starts[row["part"]], pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards in the shared folder and list the documents read back."""
    path = f"{work_dir(spark, 'token-shards')}/shards"
    write_token_shards(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_shards(spark, path)
