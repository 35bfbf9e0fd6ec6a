"""Relational building blocks used across the jobs.

- ``sized_broadcast``: broadcast a join side only after counting it against a bound; beyond the
  bound the join is left to the planner (sort-merge or shuffled hash, with AQE skew handling).
- ``keep_one_per_key``: keyed deduplication with a fixed survivor.  It is an aggregate, not a
  window, so each partition first reduces every key to one row (map-side combine) and a hot key
  never has to fit in one task.
- ``common_columns``: the columns two frames share, in the first frame's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, otherwise ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_one_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the member with the smallest ``order`` tuple (nulls first).

    ``order`` defaults to all other columns in their order, which makes the survivor independent
    of partitioning and input order; exact copies give the same survivor.
    """
    rest = [c for c in df.columns if c not in keys]
    order = order or rest
    tail = [c for c in rest if c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in order + tail]).alias("_row")
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(packed).alias("_row"))
    return picked.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"_row.`{c}`").alias(c) for c in order + tail]) \
        .select(*df.columns)


def common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Columns of ``left`` that ``right`` also has, by exact name, in ``left``'s order."""
    names = set(right.columns)
    return [c for c in left.columns if c in names]


def null_safe_not_equal(col: Column, value) -> Column:
    """True unless ``col`` equals ``value``; a null ``col`` counts as different (pandas ``!=``)."""
    return ~col.eqNullSafe(value)
