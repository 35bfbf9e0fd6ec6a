"""Exact order statistics without collecting a column into one task or the driver.

``kth_smallest`` asks ``percentile_approx`` for two values close around the wanted rank and counts the
rows below, at and between them.  Either one of the two values is the answer, or the search goes on in
the part that holds the rank, which shrinks about a thousandfold each time.  Only a part of at most
``SORTED_ROWS`` rows is ever sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000
SORTED_ROWS = 10_000


def kth_smallest(df: DataFrame, column: str, k: int, n: int | None = None):
    """The ``k``-th smallest (1-based) non-null value of ``column``; None when there are fewer values."""
    part = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = part.count()
    if k < 1 or k > n:
        return None
    v, eps = F.col("v"), 2.0 / APPROX_ACCURACY
    while n > SORTED_ROWS:
        lo, hi = part.agg(F.percentile_approx("v", [max(0.0, k / n - eps), min(1.0, k / n + eps)], APPROX_ACCURACY)).first()[0]
        below, at_lo, between, at_hi = part.agg(F.count_if(v < lo), F.count_if(v == lo), F.count_if((v > lo) & (v < hi)),
                                                F.count_if(v == hi)).first()
        if k <= below:
            part, n = part.where(v < lo), below
        elif k <= below + at_lo:
            return lo
        elif k <= below + at_lo + between:
            part, k, n = part.where((v > lo) & (v < hi)), k - below - at_lo, between
        elif k <= below + at_lo + between + at_hi:
            return hi
        else:
            seen = below + at_lo + between + (at_hi if hi != lo else 0)
            part, k, n = part.where(v > hi), k - seen, n - seen
    return part.orderBy("v").offset(k - 1).limit(1).first()["v"]


def lower_median(df: DataFrame, column: str):
    """The smallest value with at least half of the non-null values at or below it."""
    n = df.where(F.col(column).isNotNull()).count()
    return kth_smallest(df, column, math.ceil(n / 2), n) if n else None
