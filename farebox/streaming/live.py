"""Ride results that stay current while the stream runs: window counts with late records, sliding counts and revenue
per zone, and the outer joins of rides and pickups.

Every function runs what a stream offers, below a root folder that also holds its progress.  Called again with the same
root, it goes on where it stopped.  How the stream is cut into batches makes no difference to a result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.ordered import trailing_count
from farebox.operators.relational import sized_broadcast
from farebox.session import ship_by_value, work_dir
from farebox.sources.tables import read_parquet, read_table, table_path
from farebox.streaming import rides, topics
from farebox.streaming.results import CarriedState, ResultTable

ship_by_value(__name__)

log = logging.getLogger(__name__)


def _ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.topic_stream(spark, table_path(data_dir, rides.MESSAGES))


def quarantine_rides(stream: DataFrame, root: str) -> None:
    """Copy ride records that cannot be decoded to ``<root>/quarantine``, with partition, offset and reason."""
    rides.stream_to_files(topics.ride_quarantine(stream), f"{root}/quarantine", f"{root}/_quarantine_checkpoint", "ride_quarantine")


# ---------------------------------------------------------------------------------------------
# Running count per key
# ---------------------------------------------------------------------------------------------

KEY_COUNTS = T.StructType().add("key", "string").add("seen", "long")


def keep_running_counts(stream: DataFrame, root: str) -> ResultTable:
    """Number every ride among those of its key, in order of arrival: batch by batch, then by partition and offset.

    How many rides each key had is carried from batch to batch, and a batch is numbered in chunks, so a key with most of
    the rides is spread over many tasks.
    """
    spark = stream.sparkSession
    table = ResultTable(spark, f"{root}/counts", rides.RUNNING_COUNT_SCHEMA, lambda rows: rows)
    seen = CarriedState(spark, f"{root}/seen", KEY_COUNTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = seen.before(batch_id)
        numbered = rides.running_count(batch).join(sized_broadcast(earlier), "key", "left")
        new = table.add(numbered.withColumn("count", F.col("count") + F.coalesce("seen", F.lit(0))), batch_id)
        seen.store(new.groupBy("key").agg(F.max("count").alias("seen")).union(earlier).groupBy("key").agg(F.max("seen").alias("seen")), batch_id)

    topics.run_available(topics.decode_rides(stream).writeStream.foreachBatch(apply)
                         .option("checkpointLocation", f"{root}/_checkpoint"), "ride_running_counts")
    return table


def ride_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_running_counts(_ride_stream(spark, data_dir), work_dir(spark, "streams", "ride_running_count")).read()


# ---------------------------------------------------------------------------------------------
# Tumbling windows with grace
# ---------------------------------------------------------------------------------------------

WINDOW_COUNTS = T.StructType().add("key", "string").add("window_start", "timestamp").add("window_end", "timestamp") \
    .add("count", "long").add("late", "long")
STREAM_TIMES = T.StructType().add("partition", "integer").add("stream_time", "timestamp")


def window_count_table(spark: SparkSession, root: str) -> ResultTable:
    """Kept and late records per key and window."""
    return ResultTable(spark, f"{root}/windows", WINDOW_COUNTS, lambda rows: rows.groupBy("key", "window_start", "window_end")
                       .agg(F.sum("count").alias("count"), F.sum("late").alias("late")))


def keep_window_counts(stream: DataFrame, root: str, size_seconds: int = 10, grace_seconds: int = 5) -> ResultTable:
    """Count rides per key and tumbling window, and count apart those that come after the grace period.

    Lateness is judged as in ``rides.judged_windows``; the stream time of each partition is carried from batch to batch.
    After each batch, the new totals of the windows that it changed are written to ``<root>/updates/<batch>``.
    """
    spark = stream.sparkSession
    table, times = window_count_table(spark, root), CarriedState(spark, f"{root}/stream_times", STREAM_TIMES)

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = times.before(batch_id)
        judged = rides.judged_windows(batch, size_seconds, grace_seconds, earlier)
        changed = table.add(judged.groupBy("key", "window_start", "window_end").agg(
            F.count_if(~F.col("late")).alias("count"), F.count_if("late").alias("late")), batch_id)
        newest = batch.where(F.col("key").isNotNull()).select("partition", F.col("timestamp").alias("stream_time"))
        times.store(newest.union(earlier).groupBy("partition").agg(F.max("stream_time").alias("stream_time")), batch_id)
        first, last = changed.agg(F.min("window_start"), F.max("window_start")).first()
        # The range lets the reader pass over files of other times.
        totals = table.read(before=batch_id + 1).where(F.col("window_start").between(F.lit(first), F.lit(last)))
        totals.join(changed.select("key", "window_start"), ["key", "window_start"], "left_semi") \
            .write.mode("overwrite").parquet(f"{root}/updates/{batch_id:012d}")

    topics.run_available(topics.decode_rides(stream).writeStream.foreachBatch(apply)
                         .option("checkpointLocation", f"{root}/_checkpoint"), "ride_window_counts")
    return table


def ride_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per message key and ten-second window, five seconds' grace; logs how many records came too late."""
    root, stream = work_dir(spark, "streams", "ride_window_count"), _ride_stream(spark, data_dir)
    quarantine_rides(stream, root)
    counts = keep_window_counts(stream, root).read()
    log.warning("%s records dropped as late", counts.agg(F.sum("late")).first()[0] or 0)
    return counts.where(F.col("count") > 0).select("key", "window_start", "window_end", "count")


# ---------------------------------------------------------------------------------------------
# Sliding counts
# ---------------------------------------------------------------------------------------------

SLIDING_COUNTS = T.StructType().add("partition", "integer").add("offset", "long").add("key", "string").add("count", "long")
RECENT_RIDES = T.StructType().add("partition", "integer").add("offset", "long").add("key", "string").add("timestamp", "timestamp")


def changed_sliding_counts(new: DataFrame, recent: DataFrame, span_seconds: int = 10) -> DataFrame:
    """For each ride, the rides of its key in the ``span_seconds`` up to its timestamp, both ends included.

    Gives the counts of the ``new`` rides, and those of ``recent`` rides that new ones raise.
    """
    ids = ["partition", "offset", "key"]
    given = trailing_count(recent, "key", "timestamp", span_seconds, ids[:2], "given").groupBy(*ids).agg(F.max("given").alias("given"))
    counts = trailing_count(new.unionByName(recent), "key", "timestamp", span_seconds, ids[:2])
    return counts.join(sized_broadcast(given), ids, "left").where(F.col("given").isNull() | (F.col("count") > F.col("given"))).drop("given")


def keep_sliding_counts(stream: DataFrame, root: str, span_seconds: int = 10, latest_seconds: int = 26 * 60) -> ResultTable:
    """Keep the sliding count of every ride; a corrected count takes the place of the earlier one.

    A record that comes late raises counts that were given before.  Records may lag by less than ``latest_seconds`` behind
    the newest timestamp, taken without the batch just before theirs; later ones are dropped.  Only the rides that such a
    record can still reach are carried from batch to batch.
    """
    spark = stream.sparkSession
    # Late records can only add to a count, so the last one is the largest.
    table = ResultTable(spark, f"{root}/counts", SLIDING_COUNTS,
                        lambda rows: rows.groupBy("partition", "offset", "key").agg(F.max("count").alias("count")))
    carried, moment = CarriedState(spark, f"{root}/recent", RECENT_RIDES), F.unix_micros("timestamp")
    newest = lambda rows: rows.agg(F.max(moment)).first()[0]

    def apply(batch: DataFrame, batch_id: int) -> None:
        recent, new = carried.before(batch_id), batch.where(F.col("key").isNotNull()).select(*RECENT_RIDES.names)
        settled = newest(carried.before(batch_id - 1))
        if settled is not None:
            new = new.where(moment > settled - latest_seconds * 1_000_000)
        new = new.persist()
        table.add(changed_sliding_counts(new, recent, span_seconds), batch_id)
        both, last = new.unionByName(recent), newest(recent)
        if last is not None:
            # The newest ride always stays, since the next batches' limit is taken from it.
            both = both.where(moment >= last - (latest_seconds + span_seconds) * 1_000_000)
        carried.store(both, batch_id)
        new.unpersist()

    topics.run_available(topics.decode_rides(stream).writeStream.foreachBatch(apply)
                         .option("checkpointLocation", f"{root}/_checkpoint"), "ride_sliding_counts")
    return table


def ride_sliding_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root, stream = work_dir(spark, "streams", "ride_sliding_counts"), _ride_stream(spark, data_dir)
    quarantine_rides(stream, root)
    return keep_sliding_counts(stream, root).read()


# ---------------------------------------------------------------------------------------------
# Revenue per zone and hour
# ---------------------------------------------------------------------------------------------

ZONE_REVENUE = T.StructType().add("hour", "timestamp").add("zone", "long").add("amount", "double").add("number_records", "long")


def keep_zone_revenue(stream: DataFrame, root: str) -> ResultTable:
    """Keep revenue and rides per pickup hour and zone; a ride that is sent again, however late, counts once.

    Rides are told apart by key, timestamp and a digest of the value.  These stay in the query's state for good, so it
    is kept in files and not in memory.
    """
    table = ResultTable(stream.sparkSession, f"{root}/revenue", ZONE_REVENUE, lambda rows: rows.groupBy("hour", "zone")
                        .agg(F.sum("amount").alias("amount"), F.sum("number_records").alias("number_records")))
    sent = stream.where((F.col("topic") == "rides") & topics.is_json_object(F.col("value")))
    once = sent.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["key", "timestamp", "digest"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").alias("hour"), F.col("PULocationID").alias("zone"))
                  .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records")), batch_id)

    with topics.state_in_files(stream.sparkSession):
        topics.run_available(topics.decode_rides(once).writeStream.foreachBatch(apply)
                             .option("checkpointLocation", f"{root}/_checkpoint"), "ride_zone_revenue")
    return table


def ride_stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue and rides per pickup zone with the zone's names, kept current from the ride stream."""
    root, stream = work_dir(spark, "streams", "ride_zone_revenue"), _ride_stream(spark, data_dir)
    quarantine_rides(stream, root)
    zones = read_table(spark, data_dir, "taxi_zones").select(
        F.col("LocationID").cast("long").alias("zone"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone_name"))
    return keep_zone_revenue(stream, root).read().join(sized_broadcast(zones), "zone", "left") \
        .select("hour", "zone", "borough", "zone_name", "amount", "number_records")


# ---------------------------------------------------------------------------------------------
# Board of zones
# ---------------------------------------------------------------------------------------------

def _latest(**fields: str) -> T.StructType:
    place = T.StructType().add("timestamp", "timestamp").add("partition", "integer").add("offset", "long")
    for name, kind in fields.items():
        place = place.add(name, kind)
    return place


ZONE_BOARD = T.StructType().add("zone", "long").add("ride", _latest(VendorID="string", time="timestamp")) \
    .add("pickup", _latest(time="timestamp"))


def keep_zone_board(stream: DataFrame, root: str) -> ResultTable:
    """Keep each zone's latest drop-off and latest pickup, by record time, then partition and offset.

    A record that comes late replaces nothing newer, and a zone has one row however long the stream runs.
    """
    latest = lambda rows: rows.groupBy("zone").agg(F.max("ride").alias("ride"), F.max("pickup").alias("pickup"))
    table = ResultTable(stream.sparkSession, f"{root}/board", ZONE_BOARD, latest)
    none = lambda side: F.lit(None).cast(ZONE_BOARD[side].dataType).alias(side)
    place = ["timestamp", "partition", "offset"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        dropped = topics.decode_rides(batch).select(F.col("DOLocationID").alias("zone"), F.struct(
            *place, "VendorID", F.col("tpep_dropoff_datetime").alias("time")).alias("ride"), none("pickup"))
        picked = topics.decode_pickups(batch).select(F.col("PULocationID").cast("long").alias("zone"), none("ride"), F.struct(
            *place, F.col("tpep_pickup_datetime").alias("time")).alias("pickup"))
        table.add(latest(dropped.unionByName(picked).where(F.col("zone").isNotNull())), batch_id)

    topics.run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint"), "zone_board")
    return table


def zone_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone with its latest drop-off and its latest pickup."""
    root, stream = work_dir(spark, "streams", "zone_board"), _ride_stream(spark, data_dir)
    quarantine_rides(stream, root)
    return keep_zone_board(stream, root).read().select(
        "zone", F.col("ride.timestamp").alias("ride_timestamp"), "ride.VendorID", F.col("ride.time").alias("last_dropoff_time"),
        F.col("pickup.timestamp").alias("pickup_timestamp"), F.col("pickup.time").alias("last_pickup_time"))


# ---------------------------------------------------------------------------------------------
# Outer joins of rides and pickups
# ---------------------------------------------------------------------------------------------

def _joined(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    root = work_dir(spark, "streams", f"ride_pickup_{how}")
    with topics.state_in_files(spark, tasks_per_core=3):
        rides.stream_to_files(rides.ride_pickup_join_stream(_ride_stream(spark, data_dir), how=how), f"{root}/data",
                              f"{root}/_checkpoint", f"ride_pickup_{how}_join")
    return read_parquet(spark, f"{root}/data")


def ride_pickup_stream_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with their pickups; a ride without one appears once the watermark rules a match out."""
    return _joined(spark, data_dir, "left").drop("pickup_partition", "pickup_offset")


def ride_pickup_stream_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and pickups, paired or alone; a lone one appears once the watermark rules a match out."""
    return _joined(spark, data_dir, "full")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the results above
# ---------------------------------------------------------------------------------------------

RIDE_STREAM_ZONE_REVENUE_SQL = f"""
WITH sent AS (
  SELECT DISTINCT key, "timestamp", value FROM ride_messages
  WHERE topic = 'rides' AND json_valid(value) AND json_type(value) = 'OBJECT'
), r AS (
  SELECT date_trunc('hour', try_strptime(value->>'tpep_pickup_datetime', '%Y-%m-%dT%H:%M:%S')) AS hour,
         TRY_CAST(value->>'PULocationID' AS BIGINT) AS zone, TRY_CAST(value->>'total_amount' AS DOUBLE) AS total
  FROM sent
)
SELECT hour, r.zone, any_value(z.Borough) AS borough, any_value(z.Zone) AS zone_name, sum(total) AS amount,
       count(*) AS number_records
FROM r LEFT JOIN taxi_zones z ON r.zone = LocationID GROUP BY hour, r.zone
"""

ZONE_BOARD_SQL = f"""
WITH r AS (
  SELECT DOLocationID AS zone, "timestamp" AS ride_timestamp, VendorID, tpep_dropoff_datetime AS last_dropoff_time
  FROM ({rides.VALID_RIDES_SQL}) WHERE DOLocationID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY DOLocationID ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
), p AS (
  SELECT PULocationID AS zone, p_timestamp AS pickup_timestamp, pickupTime AS last_pickup_time
  FROM ({rides._PICKUPS_SQL.replace('SELECT CAST(', 'SELECT partition, "offset", CAST(', 1)}) WHERE PULocationID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY p_timestamp DESC, partition DESC, "offset" DESC) = 1
)
SELECT zone, ride_timestamp, VendorID, last_dropoff_time, pickup_timestamp, last_pickup_time FROM r FULL JOIN p USING (zone)
"""

# The watermark is the smaller of both topics' newest times, less the 20 minutes of the join and 5 minutes' grace.
_WATERMARK_SQL = f"""
SELECT least((SELECT max(epoch_us("timestamp")) FROM ({rides.VALID_RIDES_SQL})),
             (SELECT max(epoch_us(p_timestamp)) FROM ({rides._PICKUPS_SQL}))) - 1500000000
"""

_PAIRS_SQL = f"""
SELECT r.partition AS ride_partition, r."offset" AS ride_offset, p.pickup_partition, p.pickup_offset,
       coalesce(r.key, p.p_key) AS key, r.VendorID, p.PULocationID, p.pickupTime, r.tpep_dropoff_datetime AS lastDropoffTime,
       coalesce(r."timestamp", p.p_timestamp) AS t, r."offset" IS NOT NULL AND p.pickup_offset IS NOT NULL AS paired
FROM ({rides.VALID_RIDES_SQL}) r FULL OUTER JOIN
     (SELECT * FROM ({rides._PICKUPS_SQL.replace('SELECT CAST(', 'SELECT partition AS pickup_partition, "offset" AS pickup_offset, CAST(', 1)})) p
  ON r.key = p.p_key AND abs(epoch_us(r."timestamp") - epoch_us(p.p_timestamp)) <= 1200000000
  AND abs(epoch_us(p.pickupTime) - epoch_us(r.tpep_dropoff_datetime)) < 660000000
"""

RIDE_PICKUP_STREAM_FULL_OUTER_JOIN_SQL = f"""
SELECT ride_partition, ride_offset, pickup_partition, pickup_offset, key, VendorID, PULocationID, pickupTime, lastDropoffTime
FROM ({_PAIRS_SQL}) WHERE paired OR epoch_us(t) + 1200000000 < ({_WATERMARK_SQL})
"""

RIDE_PICKUP_STREAM_OUTER_JOIN_SQL = f"""
SELECT ride_partition, ride_offset, key, VendorID, PULocationID, pickupTime, lastDropoffTime
FROM ({_PAIRS_SQL}) WHERE ride_offset IS NOT NULL AND (paired OR epoch_us(t) + 1200000000 < ({_WATERMARK_SQL}))
"""
