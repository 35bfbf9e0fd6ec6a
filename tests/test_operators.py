"""The skew-safe operators against brute-force answers computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

from farebox.operators.ordered import prior_max, running_number, trailing_count
from farebox.operators.quantiles import kth_smallest, lower_median


def _rows(n=400, seed=3):
    rng = random.Random(seed)
    base = dt.datetime(2021, 1, 1)
    out = []
    for i in range(n):
        part = rng.randrange(3)
        key = rng.choice(["a", "a", "a", "b", "c"])  # one hot key
        out.append((part, i, key, base + dt.timedelta(seconds=rng.randrange(0, 120)), rng.random()))
    return out


def test_running_number_matches_row_number(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "partition int, offset long, key string, ts timestamp, v double")
    got = {(r["partition"], r["offset"]): r["n"] for r in
           running_number(df, ["key"], ["partition", "offset"], chunk_size=7).collect()}
    expected = {}
    for key in {r[2] for r in rows}:
        mine = sorted((r for r in rows if r[2] == key), key=lambda r: (r[0], r[1]))
        for i, r in enumerate(mine, 1):
            expected[(r[0], r[1])] = i
    assert got == expected


def test_prior_max_matches_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "partition int, offset long, key string, ts timestamp, v double")
    got = {(r["partition"], r["offset"]): r["m"] for r in prior_max(df, ["partition"], "offset", "ts", "m", chunk_size=5).collect()}
    for part in range(3):
        best = None
        for r in sorted((r for r in rows if r[0] == part), key=lambda r: r[1]):
            assert got[(r[0], r[1])] == best
            best = r[3] if best is None else max(best, r[3])


def test_trailing_count_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "partition int, offset long, key string, ts timestamp, v double")
    got = {(r["partition"], r["offset"]): r["count"] for r in
           trailing_count(df, "key", "ts", 10, ["partition", "offset"]).collect()}
    for r in rows:
        want = sum(1 for o in rows if o[2] == r[2] and r[3] - dt.timedelta(seconds=10) <= o[3] <= r[3])
        assert got[(r[0], r[1])] == want


def test_kth_smallest_and_lower_median(spark):
    rng = random.Random(5)
    values = [rng.choice([None, rng.randrange(50), rng.random() * 100]) for _ in range(999)]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    present = sorted(float(v) for v in values if v is not None)
    for k in (1, 17, len(present) // 2, len(present)):
        assert kth_smallest(df, "x", k) == present[k - 1]
    assert lower_median(df, "x") == present[math.ceil(len(present) / 2) - 1]
    assert kth_smallest(df, "x", len(present) + 1) is None


def test_band_joins_match_brute_force(spark):
    from farebox.operators.intervals import band_full_join, band_join, band_left_join
    rng = random.Random(9)
    base = dt.datetime(2021, 1, 1)
    left = [(i, rng.choice(["a", "b", None]), base + dt.timedelta(seconds=rng.randrange(0, 3600))) for i in range(60)]
    right = [(j, rng.choice(["a", "b", "c"]), base + dt.timedelta(seconds=rng.randrange(0, 3600))) for j in range(60)]
    l_df = spark.createDataFrame(left, "lid int, k string, lt timestamp")
    r_df = spark.createDataFrame(right, "rid int, rk string, rt timestamp")
    want = {(a[0], b[0]) for a in left for b in right
            if a[1] is not None and a[1] == b[1] and abs((a[2] - b[2]).total_seconds()) <= 300}
    inner = {(r["lid"], r["rid"]) for r in band_join(l_df, r_df, "k", "rk", "lt", "rt", 300).collect()}
    assert inner == want
    lefts = band_left_join(l_df, r_df, "k", "rk", "lt", "rt", 300, ["lid"]).collect()
    assert {(r["lid"], r["rid"]) for r in lefts if r["rid"] is not None} == want
    assert {r["lid"] for r in lefts if r["rid"] is None} == {a[0] for a in left} - {p[0] for p in want}
    full = band_full_join(l_df, r_df, "k", "rk", "lt", "rt", 300, ["lid"], ["rid"]).collect()
    assert {r["rid"] for r in full if r["lid"] is None} == {b[0] for b in right} - {p[1] for p in want}
    assert len(full) == len(want) + len({a[0] for a in left} - {p[0] for p in want}) + \
        len({b[0] for b in right} - {p[1] for p in want})
