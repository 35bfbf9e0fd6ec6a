"""Hard negatives for contrastive training: rows of another label that score just below a true match.

Scores are exact inner products of whole-number vectors.  Several candidates are scored by one
multiplication: their components, shifted to be non-negative, stand in separate bit fields of one wide
number, so a product with an anchor's component adds to all fields at once.  Fields are wide enough never to
run over, and the shifts are taken out of the sums afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import write_and_read
from farebox.llm.vectors import is_finite, matrix, scaled, with_equal_length

# Whole numbers up to two to this power are exact in a double, whose matrix products are the fast ones.
EXACT_BITS = 53
# Anchors scored at a time, so that a score table stays within tens of megabytes.
ANCHORS_AT_ONCE = 256


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors (rows) and candidates (columns)."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    length = anchors.shape[1]
    least = int(min(anchors.min(), candidates.min()))
    span = int(max(anchors.max(), candidates.max())) - least
    bits = (length * span * span).bit_length() or 1
    fields = EXACT_BITS // bits
    if fields < 1:
        # Components too wide for a field: plain products, exact while the score fits in 64 bits.
        return anchors @ candidates.T
    groups = -(-len(candidates) // fields)
    shifted = np.zeros((fields * groups, length), np.int64)
    shifted[:len(candidates)] = candidates - least
    packed = sum(part << (bits * k) for k, part in enumerate(shifted.reshape(fields, groups, length)))
    sums = ((anchors - least).astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    scores = np.concatenate([(sums >> (bits * k)) & ((1 << bits) - 1) for k in range(fields)], axis=1)[:, :len(candidates)]
    scores += least * candidates.sum(1)
    scores += (least * anchors.sum(1) - length * least * least)[:, None]
    return scores


def first_of_each_id(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, labels, vectors and places in ``table``; of rows with one id, the least label and vector."""
    ids = table["id"].to_numpy()
    labels, vectors = table["label"].to_numpy(), matrix(table["vector"], length)
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort([*vectors.T[::-1], np.unique(labels, return_inverse=True)[1], ids])
    order = order[np.append(True, ids[order][1:] != ids[order][:-1])] if len(order) else order
    return ids[order], labels[order], vectors[order], order


def leaders(row: np.ndarray, column: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` highest scores of their row; equal scores go by column."""
    order = np.lexsort((column, -score, row))
    sorted_rows = row[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
    return order[place < most]


def score_blocks(anchors: DataFrame, candidates: DataFrame, n_anchors: int, n_candidates: int, compare, schema: str,
                 anchors_per_block: int, candidates_per_block: int) -> DataFrame:
    """Apply ``compare`` to every block of anchors with every block of candidates.

    Blocks are cut by a hash of the id, so rows that share an id meet in one block.
    """
    a, c = -(-n_anchors // anchors_per_block) or 1, -(-n_candidates // candidates_per_block) or 1
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", block(a, 1).alias("anchor_block"), every(c).alias("candidate_block"))
    right = candidates.select("*", block(c, 2).alias("candidate_block"), every(a).alias("anchor_block"))
    keys = ["anchor_block", "candidate_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, anchors_per_block: int = 8_192, candidates_per_block: int = 16_384) -> DataFrame:
    """For each anchor and each of its best matches, the hardest rows of other labels.

    Components count as ``floor(scale * x)``.  An anchor's positives are its ``positives`` highest-scoring other rows of
    the same label; for each, the ``negatives`` highest-scoring rows of other labels are returned whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's.  Equal scores go by the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Rows with a null id or label, or
    a vector that is null or not finite, take no part.  Of rows that share an id, one counts: the one with the least
    label, then vector.  Shorter vectors count as if zeros followed.  Anchors without a positive, or with negative
    scores only, give no rows.  Other columns are not read.
    """
    source = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").alias("label"),
                            F.col(f"`{vector_col}`").alias("vector"), is_anchor.alias("is_anchor"))
    rows, n, length = with_equal_length(
        source.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
        .withColumn("vector", scaled(F.col("vector"), scale)), "vector")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    n_anchors = anchors.count()

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels, points, _ = first_of_each_id(left, length)
        other_ids, other_labels, others, _ = first_of_each_id(right, length)
        found = [(np.empty(0, np.int64),) * 3]
        for label in np.unique(labels):
            own, same = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
            for start in range(0, len(own), ANCHORS_AT_ONCE):
                some = own[start:start + ANCHORS_AT_ONCE]
                scores = inner_products(points[some], others[same])
                allowed = ids[some][:, None] != other_ids[same]
                if len(same) > positives + 1:
                    # The anchor itself may take one of the places above the bound.
                    bound = np.partition(scores, len(same) - positives - 1, axis=1)[:, len(same) - positives - 1]
                    allowed &= scores >= bound[:, None]
                row, column = np.nonzero(allowed)
                score = scores[row, column]
                best = leaders(row, column, score, positives)
                found.append((ids[some[row[best]]], other_ids[same[column[best]]], score[best]))
        return pa.table([np.concatenate(part) for part in zip(*found, strict=True)], ["anchor_id", "positive_id", "positive_score"])

    def contrast(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels, points, order = first_of_each_id(left, length)
        other_ids, other_labels, others, _ = first_of_each_id(right, length)
        matches = left["positives"].combine_chunks().take(pa.array(order))
        count = matches.value_lengths().to_numpy()
        flat = matches.flatten()
        place = np.arange(positives) < count[:, None]
        match_ids, match_scores = np.zeros(place.shape, np.int64), np.full(place.shape, -1, np.int64)
        match_ids[place] = flat.field("positive_id").to_numpy()
        match_scores[place] = flat.field("positive_score").to_numpy()
        lowest, highest = -(-least_percent * match_scores // 100), most_percent * match_scores // 100
        lowest[~place], highest[~place] = 1, 0
        found = [(np.empty(0, np.int64),) * 5]
        for start in range(0, len(ids), ANCHORS_AT_ONCE):
            some = slice(start, start + ANCHORS_AT_ONCE)
            scores = inner_products(points[some], others)
            low, high = lowest[some], highest[some]
            row, column = np.nonzero((scores >= low.min(1)[:, None]) & (scores <= high.max(1)[:, None]))
            differs = labels[some][row] != other_labels[column]
            row, column = row[differs], column[differs]
            score = scores[row, column]
            for k in range(positives):
                fits = np.flatnonzero((score >= low[row, k]) & (score <= high[row, k]))
                best = fits[leaders(row[fits], column[fits], score[fits], negatives)]
                anchor = start + row[best]
                found.append((ids[anchor], match_ids[anchor, k], other_ids[column[best]], match_scores[anchor, k], score[best]))
        return pa.table([np.concatenate(part) for part in zip(*found, strict=True)],
                        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    sizes = (n_anchors, n)
    blocks = (anchors_per_block, candidates_per_block)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matches = score_blocks(anchors, rows, *sizes, match, "anchor_id long, positive_id long, positive_score long", *blocks) \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives) \
        .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = write_and_read(anchors.join(matches, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchor-matches")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return score_blocks(known, rows, *sizes, contrast, "anchor_id long, positive_id long, negative_id long, "
                        "positive_score long, negative_score long", *blocks) \
        .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
