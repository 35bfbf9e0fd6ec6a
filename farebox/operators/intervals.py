"""Interval (band) joins without all-pairs per key.

Pairs ``left`` and ``right`` rows with equal keys whose times differ by at most ``within``.  Time is
cut into buckets of width ``within``; a left row is offered to the right rows of its own bucket and
the two neighbours, so the equi-join key is (key, bucket) and each candidate group spans at most three
buckets of one key.  The exact band and any residual predicate are applied after the join.  The same
condition also serves stream-stream joins (see ``farebox.streaming.rides``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.sinks.tables import materialize


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / width_us)


def band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
              within_seconds: int, residual: Column | None = None) -> DataFrame:
    """Inner join on key equality and ``|left_ts - right_ts| <= within_seconds``, plus ``residual``.

    Column names of the two sides must not collide.
    """
    w = within_seconds * 1_000_000
    lb = left.withColumn("_lb", _bucket(F.col(left_ts), w)).withColumn(
        "_b", F.explode(F.array(F.col("_lb") - 1, F.col("_lb"), F.col("_lb") + 1)))
    rb = right.withColumn("_rb", _bucket(F.col(right_ts), w)).withColumnRenamed(right_key, "_rkey")
    cond = (F.col(left_key) == F.col("_rkey")) & (F.col("_b") == F.col("_rb"))
    joined = lb.join(rb, cond, "inner").where(
        F.abs(F.unix_micros(F.col(left_ts)) - F.unix_micros(F.col(right_ts))) <= w)
    if residual is not None:
        joined = joined.where(residual)
    return joined.withColumnRenamed("_rkey", right_key).drop("_lb", "_b", "_rb")


def band_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str,
                   right_ts: str, within_seconds: int, left_ids: list[str], residual: Column | None = None) -> DataFrame:
    """Left outer form of ``band_join``: left rows without a partner appear once with null right columns.

    ``left_ids`` identify a left row.  The pairs are written once, so the join runs once.
    """
    pairs = materialize(band_join(left, right, left_key, right_key, left_ts, right_ts, within_seconds, residual), "band-pairs")
    matched = pairs.select(*left_ids).distinct()
    lonely = left.join(matched, left_ids, "left_anti")
    right_cols = [f for f in right.schema.fields]
    padded = lonely.select(*left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_cols])
    return pairs.select(*left.columns, *[f.name for f in right_cols]).unionByName(padded)


def band_full_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
                   within_seconds: int, left_ids: list[str], right_ids: list[str],
                   residual: Column | None = None) -> DataFrame:
    """Full outer form of ``band_join``: unmatched rows of either side appear once, padded with nulls.

    ``left_ids`` and ``right_ids`` identify a row of each side.  The pairs are written once, so the join runs once.
    """
    pairs = materialize(band_join(left, right, left_key, right_key, left_ts, right_ts, within_seconds, residual), "band-pairs")
    lonely_left = left.join(pairs.select(*left_ids).distinct(), left_ids, "left_anti")
    lonely_right = right.join(pairs.select(*right_ids).distinct(), right_ids, "left_anti")
    cols = left.columns + right.columns
    pad = lambda df, other: df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(other.schema[c].dataType)
                                        .alias(c) for c in cols])
    return pairs.select(*cols).unionByName(pad(lonely_left, right)).unionByName(pad(lonely_right, left))
