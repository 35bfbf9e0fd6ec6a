"""Near-duplicate documents: a chosen-path join on the Jaccard similarity of word shingles.

1. Every text becomes a set of five-word shingles and a MinHash sketch.  Texts with equal sets are one
   *node*, so exact copies cost nothing further.
2. Each run sends every node down a path: at each step the path samples one coordinate of the sketch, a
   shingle that the set shares with others with probability equal to their similarity, and splits by it.
   Small buckets are compared pair by pair.  In a large bucket all nodes are compared with one pivot;
   those near it are linked to it and leave, the others are split further.  Runs repeat until the
   expected recall reaches the target.
3. Links found so far rest on sketches and are loose.  Their connected components are the groups in
   which exact similarities are computed, in blocks of bounded size, from the whole shingle sets.

A bucket or group never becomes one task, and links are counted where they are found instead of being
written out as pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import map_texts, read_documents, row_key, write_and_read
from farebox.llm.components import components
from farebox.llm.shingles import shingle_sets, sketches
from farebox.operators.relational import sized_broadcast

SKETCH = 64
SMALL_BUCKET = 40
# How far below the threshold a sketch may put a pair that is still looked at: over three standard errors.
SLACK = 0.17
RUNS_AT_ONCE = 4
BLOCK_NODES = 2_000
BLOCK_SHINGLES = 1_000_000


def shingled(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(key, node, size, sketch) of every row; ``node`` identifies the shingle set."""
    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        sets = shingle_sets([t or "" for t in texts], width)
        flat = pa.array(sketches(sets, SKETCH).ravel(), pa.int32())
        return {"node": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                "size": pa.array(list(map(len, sets)), pa.int64()),
                "sketch": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH), flat)}

    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(f"`{text_col}`").alias("text"))
    return map_texts(rows, "key", "text", run, "node long, size long, sketch array<int>")


def agreement(a: Column, b: Column) -> Column:
    """Share of equal coordinates of two sketches, which estimates the similarity."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.lit(SKETCH)


def loose_links(nodes: DataFrame, threshold: float, target_recall: float) -> DataFrame:
    """Links (a, b) between nodes whose sketches agree, from runs repeated until the target recall."""
    near, found, missed, run = threshold - SLACK, [], 1.0, 0
    while missed > 1 - target_recall:
        paths = nodes.select("node", "sketch", F.explode(F.array(*[F.lit(r) for r in range(run, run + RUNS_AT_ONCE)])).alias("run"))
        active = paths.select("node", "sketch", F.xxhash64("run").alias("path"))
        run, depth, placed = run + RUNS_AT_ONCE, 0, [0.0, 0.0]
        while active is not None:
            depth += 1
            chosen = F.element_at("sketch", (F.pmod("path", F.lit(SKETCH)) + 1).cast("int"))
            active = active.select("node", F.xxhash64("path", chosen).alias("path"))
            # The pivot is the smallest node after a shift that differs from bucket to bucket.
            buckets = active.groupBy("path").agg(F.count("*").alias("n"), F.min(F.col("node").bitwiseXOR(F.col("path"))).alias("p"))
            buckets = write_and_read(buckets.where("n > 1").select("path", "n", F.col("p").bitwiseXOR(F.col("path")).alias("pivot")), "buckets")
            small, large = buckets.agg(F.sum(F.when(F.col("n") <= SMALL_BUCKET, F.col("n"))), F.max("n")).first()
            placed = [placed[0] + (small or 0), placed[1] + (small or 0) * threshold ** depth]
            members = active.join(buckets, "path").join(nodes, "node")
            few = members.where(F.col("n") <= SMALL_BUCKET).select("path", "node", "sketch")
            pairs = few.join(few.select("path", F.col("node").alias("other"), F.col("sketch").alias("sketch2")), "path") \
                .where("node < other").where(agreement(F.col("sketch"), F.col("sketch2")) >= near)
            found.append(write_and_read(pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct(), "links"))
            active = None
            if (large or 0) > SMALL_BUCKET:
                pivots = nodes.select(F.col("node").alias("pivot"), F.col("sketch").alias("sketch2"))
                many = members.where(F.col("n") > SMALL_BUCKET).join(pivots, "pivot") \
                    .select("path", "node", "sketch", "pivot", (agreement(F.col("sketch"), F.col("sketch2")) >= near).alias("near"))
                many = write_and_read(many, "large-buckets")
                found.append(many.where("near").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
                active = many.where("not near").select("node", "sketch", "path")
        recall = placed[1] / placed[0] if placed[0] else 1.0
        missed *= (1 - recall) ** RUNS_AT_ONCE
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes.  Shingles in few sets are counted pair by pair, common ones by products."""
    k, few = len(sets), 16
    owner = np.repeat(np.arange(k), [len(s) for s in sets])
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    out = np.zeros((k, k), np.float32)
    rare = (copies[column] > 1) & (copies[column] <= few)
    order = np.lexsort((owner[rare], column[rare]))
    o, c = owner[rare][order], column[rare][order]
    for gap in range(1, few):
        same = c[gap:] == c[:-gap]
        if not same.any():
            break
        cell, n = np.unique(o[:-gap][same] * k + o[gap:][same], return_counts=True)
        out.ravel()[cell] += n
    out += out.T
    common = np.flatnonzero(copies > few)
    rank = np.full(len(copies), -1)
    rank[common] = np.arange(len(common))
    place = rank[column]
    for start in range(0, len(common), 2048):
        inside = (place >= start) & (place < start + 2048)
        slab = np.zeros((k, min(2048, len(common) - start)), np.float32)
        slab[owner[inside], place[inside] - start] = 1
        out += slab @ slab.T
    return out


def link_block(block: pd.DataFrame, threshold: float, width: int) -> pd.DataFrame:
    """Exact links in one pair of blocks of a group: (node, n_links, root).

    A block paired with itself counts the links inside it, two different blocks only those between
    them, so that each link counts once for each end.  ``root`` is the smallest node reached.
    """
    block = block.drop_duplicates("node").sort_values("node", ignore_index=True)
    sets = shingle_sets(block["text"].fillna("").tolist(), width)
    sizes, part = np.array([len(s) for s in sets], np.float32), block["block"].to_numpy()
    linked = shared_shingles(sets) * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None]) - 1e-3
    np.fill_diagonal(linked, False)
    if (part != part[0]).any():
        linked &= part[:, None] != part[None]
    label = np.arange(len(block))
    while True:
        reached = np.minimum(label, np.where(linked, label[None], len(label)).min(axis=1, initial=len(label)))
        reached = np.minimum(reached, reached[reached])
        if (reached == label).all():
            break
        label = reached
    nodes = block["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "n_links": linked @ block["copies"].to_numpy(), "root": nodes[label]})


def exact_links(docs: DataFrame, rows: DataFrame, nodes: DataFrame, groups: DataFrame, id_col: str, text_col: str,
                threshold: float, width: int) -> tuple[DataFrame, DataFrame]:
    """Links per node (node, n_links) and exact components (node, root) within the loose ``groups``."""
    sized = groups.join(nodes.select("node", "copies", "size"), "node")
    blocks = sized.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("size") / BLOCK_SHINGLES)).alias("n"))
    sized = sized.join(blocks, "root").select("node", "root", "copies", "n", F.pmod(F.xxhash64("node"), "n").alias("block"))
    # One row stands for all copies of a node.
    chosen = write_and_read(rows.select("key.*", "node").join(sized, "node").dropDuplicates(["node"]), "grouped")
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(f"`{text_col}`").alias("text"))
    chosen = sized_broadcast(chosen, 500_000)
    texts = texts.join(chosen, texts["key.id"].eqNullSafe(chosen["id"]) & (texts["key.text_hash"] == chosen["text_hash"])) \
        .select("node", "root", "copies", "n", "block", "text")
    paired = texts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("other")) \
        .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})

    def link(block: pd.DataFrame) -> pd.DataFrame:
        return link_block(block, threshold, width).assign(n=block["n"].iloc[0])

    found = paired.groupBy("root", "x", "y").applyInPandas(link, "node long, n_links long, root long, n long")
    found = write_and_read(found, "exact-links")
    whole = found.where("n = 1").select("node", "root")
    parts = components(found.where("n > 1").select(F.col("node").alias("a"), F.col("root").alias("b")))
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links")), whole.union(parts)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                    width: int = 5, target_recall: float = 0.99) -> DataFrame:
    """One row per document row: (key, class_id, n_links, is_first); ``key`` holds the id and the text's hash.

    Two rows are linked when the sets of their ``width``-word shingles have a Jaccard similarity of at
    least ``threshold``.  ``n_links`` counts the other rows that a row is linked to, copies included.
    ``class_id`` is the smallest id of its connected component.  ``is_first`` marks the row with that
    id, with the smallest text hash if the id repeats; rows that repeat id and text are marked alike.

    Texts without words, null ones included, count as copies of each other.  Null ids come last.
    Other columns are not read; an empty table gives an empty result.
    """
    rows = write_and_read(shingled(docs, id_col, text_col, width), "shingled")
    lead = F.struct(F.col("key.id").isNull().alias("no_id"), F.col("key.id").alias("id"), F.col("key.text_hash").alias("text_hash"))
    nodes = write_and_read(rows.groupBy("node").agg(
        F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch"),
        F.min(lead).alias("lead")), "nodes")
    groups = components(loose_links(nodes.where("size > 0").select("node", "sketch"), threshold, target_recall))
    links, roots = exact_links(docs, rows, nodes, groups, id_col, text_col, threshold, width)
    placed = write_and_read(nodes.select("node", "copies", "lead").join(roots, "node", "left").join(links, "node", "left")
                            .select("node", F.coalesce("root", "node").alias("root"), "lead",
                                    (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "placed")
    leads = write_and_read(placed.groupBy("root").agg(F.min("lead").alias("lead")), "leads")
    classes = write_and_read(placed.drop("lead").join(leads, "root").select("node", "lead", "n_links"), "classes")
    return rows.select("key", "node", lead.alias("own")).join(classes, "node") \
        .select("key", F.col("lead.id").alias("class_id"), "n_links", (F.col("own") == F.col("lead")).alias("is_first"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each class of near duplicates, with all their columns.

    Of rows that repeat both id and text, the one with the least other columns stays.
    """
    gone = near_duplicates(docs, id_col, text_col).where(~F.col("is_first")) \
        .select(F.col("key.id").alias("gone_id"), F.col("key.text_hash").alias("gone_hash")).distinct()
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    same = F.col("key.id").eqNullSafe(F.col("gone_id")) & (F.col("key.text_hash") == F.col("gone_hash"))
    kept = rows.join(sized_broadcast(write_and_read(gone, "duplicates"), 500_000), same, "left_anti")
    repeated = write_and_read(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        F.col("key.id").alias("gone_id"), F.col("key.text_hash").alias("gone_hash")), "repeated-rows")
    if repeated.isEmpty():
        return kept.select("row.*")
    again = sized_broadcast(repeated, 500_000)
    once = kept.join(again, same, "left_semi").groupBy("key").agg(F.min("row").alias("row"))
    return kept.join(again, same, "left_anti").unionByName(once).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates(read_documents(spark, data_dir)) \
        .select(F.col("key.id").alias("doc_id"), "class_id", "n_links", "is_first")
