"""Vector operators against plain numpy, on vectors made up by the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm.hard_negatives import hard_negatives, inner_products
from farebox.llm.metric_tree import MetricTree
from farebox.llm.vector_codes import compress, restored

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, row string, id string"


@pytest.fixture(scope="module")
def vector_rows():
    """Clustered vectors with a large group of copies, ties, and rows that must be left out."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 16))
    points = np.concatenate([centres[rng.integers(0, 4, 260)] + rng.normal(0, 0.6, (260, 16)), np.repeat(centres[:1], 140, 0)])
    points /= np.linalg.norm(points, axis=1)[:, None]
    rows = [(int(i), [float(x) for x in np.float32(p)], int(rng.integers(0, 4))) for i, p in enumerate(points)]
    bad = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] * 16, 2), (903, [float("inf")] + [0.0] * 15, 2), (904, rows[0][1], None)]
    return rows + bad


def make(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA)


def expected_negatives(rows, every):
    kept = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: r[0])
    ids, labels = np.array([r[0] for r in kept]), np.array([r[2] for r in kept])
    points = np.array([np.floor(256 * np.array(r[1])) for r in kept], int)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = points @ points[a]
        ranked = np.lexsort((ids, -score))
        for p in [i for i in ranked if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in ranked if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8_192, 16_384), (7, 50)])
def test_hard_negatives_equal_brute_force_however_blocks_are_cut(spark, vector_rows, blocks):
    found = hard_negatives(make(spark, vector_rows), F.col("vec_id") % 20 == 0, anchors_per_block=blocks[0], candidates_per_block=blocks[1])
    assert sorted(map(tuple, found.collect())) == expected_negatives(vector_rows, 20)


def test_repeated_ids_count_once_and_empty_tables_give_no_rows(spark, vector_rows):
    twice = make(spark, vector_rows + vector_rows[:50])
    anchor = F.col("vec_id") % 20 == 0
    assert sorted(map(tuple, hard_negatives(twice, anchor).collect())) == expected_negatives(vector_rows, 20)
    assert hard_negatives(make(spark, vector_rows).limit(0), anchor).count() == 0


def test_packed_products_are_exact_for_any_width():
    rng = np.random.default_rng(3)
    for most in (1, 300, 2**20, 2**30):
        a, b = rng.integers(-most, most, (7, 33)), rng.integers(-most, most, (11, 33))
        b[0], a[0] = most, -most
        assert (inner_products(a, b) == a @ b.T).all()


def expected_codes(rows, entries=16, parts=8, rounds=6):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([np.floor(4096 * np.array(r[1])) for r in kept], int).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((points[:, :, None] - books) ** 2).sum(3)
        codes = distance.argmin(2)
        for part in range(parts if step < rounds else 0):
            for entry in set(codes[:, part].tolist()):
                own = points[codes[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    return {r[0]: (c.tolist(), int(d)) for r, c, d in zip(kept, codes, distance.min(2).sum(1), strict=True)}, books


@pytest.mark.parametrize("size", [None, 5])
def test_codes_equal_plain_averaging(spark, vector_rows, size):
    rows = vector_rows[:size]
    codes, books = compress(make(spark, rows), keep=("label", "row"))
    expected, expected_books = expected_codes(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert (books == expected_books).all()


def test_codes_restore_vectors_within_their_error(spark, vector_rows):
    frame = make(spark, vector_rows)
    codes, books = compress(frame)
    back = codes.select("vec_id", "error", restored(F.col("code"), books).alias("back")).join(frame, "vec_id").collect()
    for r in back:
        distance = np.sqrt(((np.array(r["back"]) - np.array(r["embedding"])) ** 2).sum()) * 4096
        assert abs(distance - r["error"] ** 0.5) <= 4
    assert compress(frame.limit(0))[0].count() == 0


def test_trees_assign_like_a_full_search():
    rng = np.random.default_rng(9)
    for points in (rng.integers(-50, 50, (3_000, 4)), rng.integers(0, 3, (500, 3)), np.zeros((200, 2), int), np.array([[4, 5]])):
        entries = np.concatenate([points[:6], points[:2], rng.integers(-50, 50, (4, points.shape[1]))])
        nearest, error = MetricTree.of(points).assign(entries)
        distance = ((points[:, None] - entries) ** 2).sum(2)
        assert (nearest == distance.argmin(1)).all() and (error == distance.min(1)).all()
        sums = MetricTree.of(points).sums(entries)
        assert (sums[:, -1] == np.bincount(nearest, minlength=len(entries))).all() and (sums[:, :-1].sum(0) == points.sum(0)).all()
