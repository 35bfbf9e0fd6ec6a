"""Benchmark items inside documents, found with a bounded number of edits.

An item of m characters that occurs with at most k edits still shares m + 1 - q (k + 1) of its
q-grams with the text, all within k neighbouring diagonals (text position minus item position).
Shared q-grams are therefore counted per item in overlapping bands of diagonals.  Only bands that reach
the bound are aligned, within the band.

The benchmark is a stated query set: it is read in blocks of bounded size, each block is broadcast,
and every document is held against all blocks.  No document is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from farebox.llm.common import per_worker, read_documents, text_slices
from farebox.sources.tables import read_table

Q = 12
EDIT_RATE = 0.07
# Characters of benchmark text that are broadcast at a time.
BLOCK_CHARS = 5_000_000
# Characters of documents that are searched at a time; the search holds some 40 bytes for each.
SEARCH_CHARS = 500_000
_FILTER_BITS = 22


def codes(text: str) -> np.ndarray:
    """Code points in lower case, with every white space character as a space; as long as the text."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), "<u4").copy()
    points[(points < 33) | (points == 160)] = 32
    return points


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` code points from each position on."""
    if len(points) < Q:
        return np.zeros(0, np.uint32)
    base = 0x9E3779B1
    power = lambda n: np.uint32(pow(base, n, 1 << 32))
    one = points ^ (points >> np.uint32(7))
    two = one[:-1] + power(1) * one[1:]
    four = two[:-2] + power(2) * two[2:]
    eight = four[:-4] + power(4) * four[4:]
    n = len(points) - Q + 1
    out = eight[:n] + power(8) * four[8:8 + n]
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x85EBCA77)
    return out


def align(item: np.ndarray, text: np.ndarray, k: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and a part of ``text``, if at most ``k``: (edits, start, end).

    The part may start at any offset from 0 to ``len(text) - len(item) + k``, and its path leaves the diagonal it
    starts on by at most k.  Cells hold the edits in their high half and the start in their low half.
    """
    exact = text.tobytes().find(item.tobytes())
    if exact >= 0 and exact % 4 == 0:
        return 0, exact // 4, exact // 4 + len(item)
    width = max(1, len(text) - len(item) + 2 * k + 1)  # diagonals -k .. width - k - 1
    diagonal = np.arange(width, dtype=np.int64) - k
    one, never = np.int64(1 << 32), np.int64(1 << 60)
    padded = np.full(len(text) + 2 * (k + width + len(item)), 0xFFFFFFFF, np.uint32)
    pad = k + width
    padded[pad:pad + len(text)] = text
    row = np.where((diagonal >= 0) & (diagonal <= len(text)), diagonal, never)
    steps = np.arange(width, dtype=np.int64) * one
    for i, c in enumerate(item):
        there = padded[pad + i - k:pad + i - k + width]
        skip = np.append(row[1:], never) + one  # the item's character is missing from the text
        row = np.minimum(row + np.where(there == c, 0, one), skip)
        row = np.minimum.accumulate(row - steps) + steps  # the text has extra characters
        if row.min() >= (k + 1) * one:
            return None
    ends = diagonal + len(item)
    row = np.where((ends >= 0) & (ends <= len(text)), row, never)
    best = int(row.argmin())
    edits, start = int(row[best] >> 32), int(row[best] & 0xFFFFFFFF)
    return (edits, start, int(ends[best])) if edits <= k else None


class ItemIndex:
    """Q-grams of a block of benchmark items, and the search for the items in whole texts."""

    def __init__(self, items: list[str]):
        self.items = [codes(t) for t in items]
        sizes = np.array([len(t) for t in self.items], np.int64)
        #: Edits allowed: a share of the length, or fewer where the bound would fall below one q-gram.
        self.budget = np.minimum((sizes * EDIT_RATE).astype(np.int64), np.maximum(sizes // Q - 1, 0))
        self.bound = np.maximum(1, sizes + 1 - Q * (self.budget + 1))
        self.band = self.budget + 1
        hashes = [gram_hashes(t) for t in self.items]
        flat = np.concatenate([*hashes, np.zeros(0, np.uint32)])
        order = np.argsort(flat, kind="stable")
        self.owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)])[order]
        self.grams, self.first, self.copies = np.unique(flat[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint32(32 - _FILTER_BITS)] = True

    def hits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text position, item and item position of every shared q-gram."""
        hashes = gram_hashes(points)
        at = np.flatnonzero(self.maybe[hashes >> np.uint32(32 - _FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.grams, hashes[at]), max(0, len(self.grams) - 1))
        same = self.grams[slot] == hashes[at] if len(self.grams) else np.zeros(0, bool)
        at, slot = at[same], slot[same]
        n = self.copies[slot]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        entry = np.repeat(self.first[slot], n) + within
        return np.repeat(at, n), self.owner[entry], self.place[entry]

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """Per text the items in it: (item, start, end, edits), one best place per overlapping stretch."""
        parts = [codes(t) for t in texts]
        gap = np.full(Q, 0xFFFFFFFF, np.uint32)
        starts = np.cumsum([0, *(len(p) + Q for p in parts)])
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        at, item, place = self.hits(np.concatenate([x for p in parts for x in (p, gap)] or [gap]))
        if not len(at):
            return found
        text = np.searchsorted(starts, at, "right") - 1
        shift = max(map(len, self.items)) + 2 * int(self.band.max())
        lane = (at - starts[text] - place + shift) // self.band[item]
        lanes = int(lane.max()) + 2
        key = (text * len(self.items) + item) * lanes + lane
        keys, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)  # a band is two lanes
        good = counts >= self.bound[keys // lanes % len(self.items)]
        for code in keys[good].tolist():
            t, i = divmod(code // lanes, len(self.items))
            k = int(self.budget[i])
            low = code % lanes * (k + 1) - shift
            a = max(0, low - k)
            region = parts[t][a:low + 3 * k + 2 + len(self.items[i])]
            match = align(self.items[i], region, k)
            if match:
                found[t].append((i, a + match[1], a + match[2], match[0]))
        return [best_places(f) for f in found]


def best_places(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Overlapping finds of one item reduced to the one with the fewest edits."""
    kept: list[tuple[int, int, int, int]] = []
    for one in sorted(found, key=lambda f: (f[0], f[3], f[1], f[2])):
        if not any(one[0] == k[0] and one[1] < k[2] and k[1] < one[2] for k in kept):
            kept.append(one)
    return sorted(kept, key=lambda f: (f[1], f[0]))


def blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[Any, str]]]:
    """Benchmark items of at least ``Q`` characters, in blocks of about ``BLOCK_CHARS``."""
    rows = benchmark.select(F.col(f"`{item_col}`"), F.col(f"`{text_col}`")).where(F.length(F.col(f"`{text_col}`")) >= Q)
    block, size = [], 0
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_with(shared: Broadcast, arrow_type: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        ids, items = shared.value
        index = per_worker(("items", hash(tuple(items))), lambda: ItemIndex(items))
        known, rows = [t or "" for t in texts.to_pylist()], []
        for a, b in text_slices(known, SEARCH_CHARS):
            rows += [[{"item_id": ids[i], "start": start, "end": end, "edits": edits} for i, start, end, edits in found]
                     for found in index.search(known[a:b])]
        return pa.array(rows, arrow_type)

    return search


def matches_column(benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> Column:
    """The benchmark items in a text: an array of (item_id, start, end, edits), spans in code points.

    Case and the kind of white space don't count as edits.  An item may differ by 7% of its length (fewer
    edits for items under 24 characters per edit).  Items that are null or shorter than 12 characters
    can't be told from chance and are skipped; a null or empty text has no matches; an item that occurs
    twice in the benchmark is reported twice.
    """
    result_type = f"array<struct<item_id:{benchmark.schema[item_col].dataType.simpleString()},start:long,end:long,edits:int>>"
    arrow_type = pa.list_(pa.struct([("item_id", to_arrow_type(benchmark.schema[item_col].dataType)),
                                     ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
    result = F.array().cast(result_type)
    context = benchmark.sparkSession.sparkContext
    for block in blocks(benchmark, item_col, item_text_col):
        shared = context.broadcast(([b[0] for b in block], [b[1] for b in block]))
        udf = F.arrow_udf(_search_with(shared, arrow_type), result_type)
        result = F.concat(result, udf.asNondeterministic()(F.col(f"`{text_col}`")))
    return result


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row and place of a benchmark item: (id, item_id, start, end, edits)."""
    found = docs.select(F.col(f"`{id_col}`").alias(id_col), matches_column(benchmark, text_col).alias("m"))
    return found.select(F.col(f"`{id_col}`"), F.inline("m"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark item, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), matches_column(benchmark, text_col).alias("m"))
    return rows.where(F.size("m") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a benchmark item stands in a document."""
    return find_items(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
