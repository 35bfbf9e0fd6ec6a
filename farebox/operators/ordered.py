"""Order-dependent operators that stay parallel when one key or one stream partition is hot.

A plain window over ``partitionBy(key).orderBy(offset)`` sends every row of a key to one task.  The
operators here cut each key's ordered rows into bounded *chunks* (for example ``offset div 2^20``),
aggregate the chunks (one small row per chunk), take the prefix over the chunk summaries, and finish
inside each chunk with a window whose partitions are bounded by the chunk size.  Results are exact.

Time-bucketed operators use the same idea with a time bucket instead of an offset chunk:

- ``gap_sessions``: sessions separated by more than ``gap``.  Rows in one bucket of width ``gap``
  are less than ``gap`` apart, so each bucket lies inside one session; only the per-bucket
  summaries (first, last, count) are ordered and merged.
- ``trailing_count``: per row, rows of the same key in ``[t - span, t]``, computed inside
  (key, bucket of width ``span``) partitions from the row's bucket and the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK = 1 << 20


def running_number(df: DataFrame, group: list[str], order: list[str], out: str = "n",
                   chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """1-based position of each row within its ``group`` in ``order`` order (last order column integral).

    Equivalent to ``row_number() over (partition by group order by order)`` with unique order values.
    """
    lead = order[:-1]
    d = df.withColumn("_chunk", F.floor(F.col(order[-1]) / chunk_size))
    ck = group + lead + ["_chunk"]
    sizes = d.groupBy(*ck).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy(*lead, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.withColumn("_base", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    within = Window.partitionBy(*ck).orderBy(*order)
    return d.join(base, ck).withColumn(out, (F.col("_base") + F.row_number().over(within)).cast("long")) \
        .drop("_chunk", "_base")


def prior_max(df: DataFrame, group: list[str], order: str, value: str, out: str,
              chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Largest ``value`` among the rows before each row (by integral ``order``) in its ``group``; null if none."""
    d = df.withColumn("_chunk", F.floor(F.col(order) / chunk_size))
    ck = group + ["_chunk"]
    tops = d.groupBy(*ck).agg(F.max(value).alias("_top"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    base = tops.withColumn("_base", F.max("_top").over(before)).drop("_top")
    within = Window.partitionBy(*ck).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return d.join(base, ck).withColumn(out, F.greatest(F.col("_base"), F.max(value).over(within))) \
        .drop("_chunk", "_base")


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Sessions per ``key``: maximal runs whose consecutive ``ts`` gaps are at most ``gap_seconds``.

    Returns key, session_start (first ts), session_end (last ts) and count.
    """
    g = gap_seconds * 1_000_000
    summary = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(
        key, F.floor(_micros(F.col(ts)) / g).alias("_bucket")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    return sessions_from_summary(summary, key, gap_seconds)


def sessions_from_summary(summary: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge per-bucket summaries (key, _first, _last, _n) into sessions."""
    g = gap_seconds * 1_000_000
    w = Window.partitionBy(key).orderBy("_first")
    starts = F.when(F.lag("_last").over(w).isNull()
                    | ((_micros(F.col("_first")) - _micros(F.lag("_last").over(w))) > g), 1).otherwise(0)
    flagged = summary.withColumn("_new", starts)
    numbered = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").cast("long").alias("count")).drop("_sid")


def trailing_count(df: DataFrame, key: str, ts: str, span_seconds: int, ids: list[str],
                   out: str = "count") -> DataFrame:
    """Per row, the number of rows with the same ``key`` whose ``ts`` lies in ``[ts - span, ts]``.

    Rows of bucket b (width ``span``) are counted against the rows of b and, shifted by ``span``, the
    rows of b - 1; window partitions are (key, bucket), so their size is bounded by the key's rate.
    Returns ``ids``, ``key`` and the count (one row per input row).
    """
    s = span_seconds * 1_000_000
    base = df.withColumn("_t", _micros(F.col(ts))).withColumn("_b", F.floor(F.col("_t") / s)) \
        .withColumn("_rid", F.struct(*ids))
    own = base.select(key, "_b", "_t", F.lit(0).alias("_is_prev"), "_rid")
    prev = base.select(key, (F.col("_b") + 1).alias("_b"), (F.col("_t") + s).alias("_t"),
                       F.lit(1).alias("_is_prev"), F.lit(None).cast(base.schema["_rid"].dataType).alias("_rid"))
    both = own.unionByName(prev)
    part = Window.partitionBy(key, "_b")
    upto = part.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    strictly_before = part.orderBy("_t", "_is_prev").rowsBetween(Window.unboundedPreceding, 0)
    counted = both.withColumns({
        "_own_le": F.sum(1 - F.col("_is_prev")).over(upto),
        "_prev_lt": F.sum("_is_prev").over(strictly_before),
        "_prev_all": F.sum("_is_prev").over(part),
    }).where(F.col("_is_prev") == 0)
    return counted.select(*[F.col(f"_rid.{c}").alias(c) for c in ids], key,
                          (F.col("_own_le") + F.col("_prev_all") - F.col("_prev_lt")).cast("long").alias(out))
