"""Ride-stream analytics: running, grouped, windowed and session counts, interval joins, enrichment,
changelog compaction, schema-version conforming and the streaming sinks.

Each operator is given twice where the two differ:

- an exact form over a whole topic (batch frame), built from skew-safe operators, which is what the
  jobs registered over a data folder return; and
- a streaming form (``*_stream``) over ``readStream`` frames, with checkpointed state, for
  continuous use.  Where Spark's per-query watermark differs from per-partition stream time, the
  docstring says so.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.streaming.state import GroupStateTimeout

from farebox.operators.intervals import band_full_join, band_join, band_left_join
from farebox.operators.ordered import gap_sessions, prior_max, running_number, sessions_from_summary, trailing_count
from farebox.operators.relational import sized_broadcast
from farebox.session import ship_by_value, work_dir
from farebox.sources.tables import read_parquet, read_table, table_path
from farebox.streaming import topics
from farebox.streaming.results import ResultTable

ship_by_value(__name__)

MESSAGES = "ride_messages"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def _stream(spark: SparkSession, data_dir: str, table: str = MESSAGES) -> DataFrame:
    return topics.topic_stream(spark, table_path(data_dir, table))


def keyed_rides(messages: DataFrame) -> DataFrame:
    return topics.decode_rides(messages).where(F.col("key").isNotNull())


# ---------------------------------------------------------------------------------------------
# Decode, select, sinks
# ---------------------------------------------------------------------------------------------

def ride_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the ride topic; records that can't be decoded are kept apart with their place and the reason."""
    messages = _messages(spark, data_dir)
    topics.ride_quarantine(messages).write.parquet(f"{work_dir(spark, 'topics', 'ride_decode')}/quarantine")
    return topics.decode_rides(messages)


def stream_to_files(frame: DataFrame, path: str, checkpoint: str, name: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to Parquet files; the sink's commit log with the checkpoint gives exactly-once output."""
    w = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    topics.run_available(w, name)


def stream_to_database(frame: DataFrame, url: str, table: str, checkpoint: str, batch_size: int = 10_000,
                       properties: dict[str, str] | None = None):
    """Continuously append a stream to a database table in insert batches.

    Each micro-batch first deletes nothing and appends; a retried batch is made idempotent by the
    ``(partition, offset)`` primary key expected on the target table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").option("batchsize", batch_size).options(**(properties or {})).jdbc(url, table)
    return frame.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def stream_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy decoded rides to Parquet as a checkpointed stream; rerunning adds nothing."""
    root = work_dir(spark, "streams", "ride_sink")
    stream_to_files(topics.decode_rides(_stream(spark, data_dir)), f"{root}/data", f"{root}/_checkpoint", "ride_file_sink")
    return read_parquet(spark, f"{root}/data")


def ride_stream_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared three-column stream, selected continuously into files and read back."""
    root = work_dir(spark, "streams", "ride_select")
    stream_to_files(topics.declared_ride_stream(_stream(spark, data_dir)), f"{root}/data", f"{root}/_checkpoint",
                    "ride_stream_select")
    return read_parquet(spark, f"{root}/data")


def ride_zone_enrichment(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Stream-static lookup of pickup and dropoff borough and zone (broadcast zone table)."""
    z = sized_broadcast(zones.select(F.col("LocationID").cast("long").alias("_id"), "Borough", "Zone"))
    pu = z.select(F.col("_id").alias("_pu"), F.col("Borough").alias("pickup_borough"), F.col("Zone").alias("pickup_zone"))
    do = z.select(F.col("_id").alias("_do"), F.col("Borough").alias("dropoff_borough"),
                  F.col("Zone").alias("dropoff_zone"))
    out = rides.join(pu, F.col("PULocationID") == F.col("_pu"), "left").join(do, F.col("DOLocationID") == F.col("_do"), "left")
    return out.select("partition", "offset", "PULocationID", "pickup_borough", "pickup_zone", "DOLocationID",
                      "dropoff_borough", "dropoff_zone")


def ride_zone_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streams", "ride_enrich")
    enriched = ride_zone_enrichment(topics.decode_rides(_stream(spark, data_dir)), read_table(spark, data_dir, "taxi_zones"))
    stream_to_files(enriched, f"{root}/data", f"{root}/_checkpoint", "ride_zone_enrich")
    return read_parquet(spark, f"{root}/data")


# ---------------------------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------------------------

def rides_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "topics", "rides")
    topics.publish(topics.ride_messages_of(read_table(spark, data_dir, "yellow_trips")), out)
    return spark.read.parquet(out)


def pickup_location_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "topics", "rides_location")
    topics.publish(topics.pickup_messages_of(read_table(spark, data_dir, "yellow_trips")), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------------------------
# Running count per key
# ---------------------------------------------------------------------------------------------

RUNNING_COUNT_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                                     T.StructField("key", T.StringType()), T.StructField("count", T.LongType())])


def running_count(rides: DataFrame) -> DataFrame:
    """Per keyed ride, its number among the key's rides in (partition, offset) order."""
    keyed = rides.where(F.col("key").isNotNull()).select("partition", "offset", "key")
    return running_number(keyed, ["key"], ["partition", "offset"], out="count").select("partition", "offset", "key", "count")


def _count_records(key, batches, state):
    seen = state.get[0] if state.exists else 0
    frames = []
    for pdf in batches:
        frames.append(pdf)
    pdf = pd.concat(frames).sort_values(["partition", "offset"]) if frames else pd.DataFrame()
    if len(pdf):
        pdf = pdf.assign(count=range(seen + 1, seen + 1 + len(pdf)))
        state.update((seen + len(pdf),))
        yield pdf[["partition", "offset", "key", "count"]]


def running_count_stream(rides: DataFrame) -> DataFrame:
    """Streaming running count: one output row per record (not per batch), state = count per key.

    Within a micro-batch a key's records are numbered in (partition, offset) order; the count resumes
    from the checkpointed state after a restart.
    """
    keyed = rides.where(F.col("key").isNotNull()).select("partition", "offset", "key")
    return keyed.groupBy("key").applyInPandasWithState(
        _count_records, RUNNING_COUNT_SCHEMA, "count long", "append", GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------------------------------------
# Grouped counts kept current in a result table
# ---------------------------------------------------------------------------------------------

def counts_by(rides: DataFrame, column: str, alias: str, allowed: tuple[str, ...] | None = None) -> DataFrame:
    c = rides.where(F.col(column).isNotNull())
    if allowed:
        c = c.where(F.col(column).isin(*allowed))
    return c.groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("count"))


def maintained_counts(spark: SparkSession, stream: DataFrame, column: str, alias: str, name: str,
                      allowed: tuple[str, ...] | None = None) -> DataFrame:
    """Run a grouped count in update mode into a result table keeping one current row per group."""
    root = work_dir(spark, "streams", name)
    counts = counts_by(topics.decode_rides(stream), column, alias, allowed)
    w = counts.writeStream.outputMode("update").foreachBatch(topics.upsert_snapshot(f"{root}/table", [alias])) \
        .option("checkpointLocation", f"{root}/_checkpoint")
    topics.run_available(w, name)
    return topics.read_snapshot(spark, f"{root}/table", T.StructType([T.StructField(alias, T.StringType()),
                                                                       T.StructField("count", T.LongType(), False)]))


def vendor_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintained_counts(spark, _stream(spark, data_dir), "VendorID", "VendorId", "vendor_ride_count")


def payment_type_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintained_counts(spark, _stream(spark, data_dir), "payment_type", "payment_type",
                             "payment_type_ride_count", ("1", "2"))


# ---------------------------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------------------------

def judged_windows(rides: DataFrame, size_seconds: int = 10, grace_seconds: int = 5, earlier: DataFrame | None = None) -> DataFrame:
    """Keyed rides with their tumbling window and whether they are ``late``.

    A record's stream time is the largest timestamp of the earlier keyed records of its partition (by
    offset); it is late when its window end plus the grace is at or before that time.  ``earlier`` holds the
    stream time (partition, stream_time) that partitions had reached before these records.
    """
    keyed = rides.where(F.col("key").isNotNull()).select("partition", "offset", "key", "timestamp")
    timed = prior_max(keyed, ["partition"], "offset", "timestamp", "_stream_time")
    if earlier is not None:
        timed = timed.join(sized_broadcast(earlier), "partition", "left") \
            .withColumn("_stream_time", F.greatest("_stream_time", "stream_time")).drop("stream_time")
    size_us = size_seconds * 1_000_000
    start_us = F.floor(F.unix_micros("timestamp") / size_us) * size_us
    late = F.unix_micros("window_end") + grace_seconds * 1_000_000 <= F.unix_micros("_stream_time")
    return timed.withColumn("window_start", F.timestamp_micros(start_us)) \
        .withColumn("window_end", F.timestamp_micros(start_us + size_us)) \
        .withColumn("late", F.coalesce(late, F.lit(False))).drop("_stream_time")


def tumbling_counts_with_grace(rides: DataFrame, size_seconds: int = 10, grace_seconds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Counts per (key, tumbling window) over a whole topic, and the records that came too late for them."""
    judged = judged_windows(rides, size_seconds, grace_seconds)
    counts = judged.where(~F.col("late")).groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))
    return counts, judged.where("late").drop("late")


def window_counts_stream(rides: DataFrame, size: str = "10 seconds", grace: str = "5 seconds") -> DataFrame:
    """Streaming tumbling counts in update mode.  Spark's watermark is one value per query that
    advances between micro-batches (largest time seen minus ``grace``).  Spark guarantees that records
    within ``grace`` are counted, but not that older ones are dropped while their window's state is
    still held; the exact per-partition rule is ``tumbling_counts_with_grace``."""
    return rides.where(F.col("key").isNotNull()).withWatermark("timestamp", grace) \
        .groupBy("key", F.window("timestamp", size).alias("w")).agg(F.count(F.lit(1)).alias("count")) \
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def hopping_counts(rides: DataFrame, size_seconds: int = 10, advance_seconds: int = 5) -> DataFrame:
    keyed = rides.where(F.col("key").isNotNull())
    w = F.window("timestamp", f"{size_seconds} seconds", f"{advance_seconds} seconds")
    return keyed.groupBy("key", w.alias("w")).agg(F.count(F.lit(1)).alias("count")) \
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def ride_hopping_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return hopping_counts(topics.decode_rides(_messages(spark, data_dir)))


def sliding_counts(rides: DataFrame, span_seconds: int = 10) -> DataFrame:
    keyed = rides.where(F.col("key").isNotNull()).select("partition", "offset", "key", "timestamp")
    return trailing_count(keyed, "key", "timestamp", span_seconds, ["partition", "offset"]) \
        .select("partition", "offset", "key", "count")


def ride_sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_counts(topics.decode_rides(_messages(spark, data_dir)))


# ---------------------------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------------------------

SESSION_GAP = 60


def payment_sessions(rides: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    s = gap_sessions(rides.select("payment_type", "timestamp"), "payment_type", "timestamp", gap_seconds)
    return s.select("payment_type", "session_start", "session_end", "count")


def payment_type_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_sessions(topics.decode_rides(_messages(spark, data_dir)))


def session_counts_stream(rides: DataFrame, gap: str = "60 seconds", delay: str = "60 seconds") -> DataFrame:
    """Streaming session counts with Spark's session windows (append mode: a session is emitted once
    the watermark passes its end)."""
    return rides.where(F.col("payment_type").isNotNull()).withWatermark("timestamp", delay) \
        .groupBy("payment_type", F.session_window("timestamp", gap).alias("s")) \
        .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
             F.count(F.lit(1)).alias("count")).drop("s")


SUMMARY_SCHEMA = T.StructType([T.StructField("payment_type", T.StringType()), T.StructField("_bucket", T.LongType()),
                               T.StructField("_first", T.TimestampType()), T.StructField("_last", T.TimestampType()),
                               T.StructField("_n", T.LongType())])


def session_table(spark: SparkSession, root: str) -> ResultTable:
    """First and last record and their number, per payment type and gap-wide bucket of time."""
    return ResultTable(spark, f"{root}/summary", SUMMARY_SCHEMA, lambda rows: rows.groupBy("payment_type", "_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").cast("long").alias("_n")))


def persistent_sessions(spark: SparkSession, stream: DataFrame, root: str, gap_seconds: int = SESSION_GAP,
                        name: str = "payment_type_sessions") -> DataFrame:
    """Keep the session table current as a restartable query and return the current sessions.

    Each micro-batch adds a summary of its own records; sessions are merged on read, an ordered merge over one
    small row per active bucket.  Progress lives in the checkpoint, so a restart resumes from the stored offsets
    and neither recounts nor misses records.
    """
    g = gap_seconds * 1_000_000
    table = session_table(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.where(F.col("payment_type").isNotNull()).groupBy(
            "payment_type", F.floor(F.unix_micros("timestamp") / g).cast("long").alias("_bucket")).agg(
            F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
            F.count(F.lit(1)).alias("_n")), batch_id)

    rides_ = topics.decode_rides(stream).select("payment_type", "timestamp")
    w = rides_.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint")
    topics.run_available(w, name)
    return current_sessions(table, gap_seconds)


def current_sessions(table: ResultTable, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """The sessions that the stored bucket summaries add up to."""
    return sessions_from_summary(table.read(), "payment_type", gap_seconds).select(
        "payment_type", "session_start", "session_end", "count")


def payment_type_sessions_persistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions as the persistent query keeps them."""
    root = work_dir(spark, "streams", "payment_type_sessions")
    return persistent_sessions(spark, _stream(spark, data_dir), root)


# ---------------------------------------------------------------------------------------------
# Ride and pickup joins
# ---------------------------------------------------------------------------------------------

JOIN_WITHIN = 20 * 60
# A stream compares records of the same stretch of this many seconds, so that a key's whole history is never gone through.
JOIN_STRETCH = 60 * 60
PAYLOAD_GAP_LIMIT_US = 11 * 60 * 1_000_000  # at most 10 whole minutes: strictly under 11 minutes


def _pickups(messages: DataFrame) -> DataFrame:
    p = topics.decode_pickups(messages)
    return p.select(F.col("PULocationID").cast("string").alias("p_key"), F.col("timestamp").alias("p_timestamp"),
                    "PULocationID", F.col("tpep_pickup_datetime").alias("pickupTime"))


def _payload_close():
    return F.abs(F.unix_micros("pickupTime") - F.unix_micros("tpep_dropoff_datetime")) < PAYLOAD_GAP_LIMIT_US


def ride_pickup_pairs(messages: DataFrame, outer: bool = False) -> DataFrame:
    """Rides joined to pickups of the same zone within 20 minutes of record time whose payload times are
    at most 10 whole minutes apart; ``outer`` keeps unmatched rides with null pickup columns."""
    rides = keyed_rides(messages).select(F.col("partition").alias("ride_partition"),
                                         F.col("offset").alias("ride_offset"), "key", "timestamp", "VendorID",
                                         F.col("tpep_dropoff_datetime"))
    if outer:
        all_rides = topics.decode_rides(messages).select(
            F.col("partition").alias("ride_partition"), F.col("offset").alias("ride_offset"), "key", "timestamp",
            "VendorID", "tpep_dropoff_datetime")
        joined = band_left_join(all_rides, _pickups(messages), "key", "p_key", "timestamp", "p_timestamp",
                                JOIN_WITHIN, ["ride_partition", "ride_offset"], _payload_close())
        return joined.select("ride_partition", "ride_offset", "key", "VendorID", "PULocationID", "pickupTime",
                             F.col("tpep_dropoff_datetime").alias("lastDropoffTime"))
    joined = band_join(rides, _pickups(messages), "key", "p_key", "timestamp", "p_timestamp", JOIN_WITHIN,
                       _payload_close())
    return joined.select("key", "VendorID", "PULocationID", "pickupTime",
                         F.col("tpep_dropoff_datetime").alias("lastDropoffTime"))


def ride_pickup_full_pairs(messages: DataFrame) -> DataFrame:
    """Full outer form: every valid ride and every valid pickup record appears, paired where the
    interval-join condition holds and padded with nulls otherwise."""
    rides_ = topics.decode_rides(messages).select(
        F.col("partition").alias("ride_partition"), F.col("offset").alias("ride_offset"), "key", "timestamp",
        "VendorID", "tpep_dropoff_datetime")
    picks = topics.decode_pickups(messages).select(
        F.col("partition").alias("pickup_partition"), F.col("offset").alias("pickup_offset"),
        F.col("PULocationID").cast("string").alias("p_key"), F.col("timestamp").alias("p_timestamp"), "PULocationID",
        F.col("tpep_pickup_datetime").alias("pickupTime"))
    joined = band_full_join(rides_, picks, "key", "p_key", "timestamp", "p_timestamp", JOIN_WITHIN,
                            ["ride_partition", "ride_offset"], ["pickup_partition", "pickup_offset"], _payload_close())
    return joined.select("ride_partition", "ride_offset", "key", "VendorID", "pickup_partition", "pickup_offset",
                         "PULocationID", "pickupTime", F.col("tpep_dropoff_datetime").alias("lastDropoffTime"))


def ride_pickup_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_pickup_full_pairs(_messages(spark, data_dir))


def ride_pickup_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval join, written to files as the output topic and read back."""
    out = work_dir(spark, "topics", "vendor_info")
    ride_pickup_pairs(_messages(spark, data_dir)).write.mode("overwrite").parquet(out)
    return read_parquet(spark, out)


def ride_pickup_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_pickup_pairs(_messages(spark, data_dir), outer=True)


def ride_pickup_join_stream(stream: DataFrame, how: str = "inner", latest: str = "25 minutes") -> DataFrame:
    """The interval join of two streams: 'inner', 'left' (all rides) or 'full'.

    Equality on the key and a band on the record times let Spark drop what can't match any more.  The watermark is
    ``latest`` behind the smaller of both topics' newest times; when it has passed a record's band, a record without a partner
    is emitted, padded with nulls.  Rows: key, VendorID, PULocationID, pickupTime and lastDropoffTime; those of the outer joins
    start with the partitions and offsets of both records.
    """
    # A null key matches nothing; a key of its own keeps such records apart, and off a single task.
    own = lambda name, key: F.coalesce(key, F.concat_ws(":", F.lit(name), "partition", "offset"))
    rides_ = topics.decode_rides(stream).select(
        F.col("partition").alias("ride_partition"), F.col("offset").alias("ride_offset"), own("ride", F.col("key")).alias("r_match"), "key",
        F.col("timestamp").alias("r_timestamp"), "VendorID", "tpep_dropoff_datetime").withWatermark("r_timestamp", latest)
    zone = F.col("PULocationID").cast("string")
    picks = topics.decode_pickups(stream).select(
        F.col("partition").alias("pickup_partition"), F.col("offset").alias("pickup_offset"), own("pickup", zone).alias("p_match"),
        zone.alias("p_key"), F.col("timestamp").alias("p_timestamp"), "PULocationID",
        F.col("tpep_pickup_datetime").alias("pickupTime")).withWatermark("p_timestamp", latest)
    band, stretch = F.expr(f"INTERVAL {JOIN_WITHIN} SECONDS"), lambda ts: F.floor(F.unix_seconds(ts) / JOIN_STRETCH)
    # Times that may be null stand inside the coalesce, or Spark would leave such records out before it takes the watermark.
    cond = (F.col("r_match") == F.col("p_match")) & (F.col("r_stretch") == F.col("p_stretch")) & \
        (F.col("p_timestamp") >= F.col("r_timestamp") - band) & (F.col("p_timestamp") <= F.col("r_timestamp") + band) & \
        F.coalesce(_payload_close(), F.lit(False))
    once = lambda rows, side: rows.withColumn(f"{side}_stretch", stretch(F.col(f"{side}_timestamp")))
    spread = lambda rows, side: rows.withColumn(f"{side}_stretch", F.explode(F.array_distinct(F.array(
        stretch(F.col(f"{side}_timestamp") - band), stretch(F.col(f"{side}_timestamp") + band)))))
    places = [] if how == "inner" else ["ride_partition", "ride_offset", "pickup_partition", "pickup_offset"]
    result = lambda joined: joined.select(
        *places, F.coalesce("key", "p_key").alias("key"), "VendorID",
        "PULocationID", "pickupTime", F.col("tpep_dropoff_datetime").alias("lastDropoffTime"))
    joined = result(once(rides_, "r").join(spread(picks, "p"), cond, "inner" if how == "inner" else "left"))
    if how != "full":
        return joined
    # A pickup that is spread over two stretches may have its ride in either, so lone pickups take a join of their own.
    return joined.unionByName(result(once(picks, "p").join(spread(rides_, "r"), cond, "left").where(F.col("ride_offset").isNull())))


# ---------------------------------------------------------------------------------------------
# Changelog compaction
# ---------------------------------------------------------------------------------------------

def latest_per_key(messages: DataFrame) -> DataFrame:
    """Per (topic, partition, key): the record with the largest offset (a partial aggregate)."""
    keyed = messages.where(F.col("key").isNotNull())
    best = keyed.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "timestamp", "value")).alias("r"))
    return best.select("topic", "partition", "key", "r.offset", "r.timestamp", "r.value")


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(_messages(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Schema versions
# ---------------------------------------------------------------------------------------------

VERSION_SCHEMAS = {
    1: T.StructType([T.StructField("vendor_id", T.StringType()), T.StructField("passenger_count", T.IntegerType()),
                     T.StructField("trip_distance", T.DoubleType())]),
    2: T.StructType([T.StructField("vendorId", T.StringType()), T.StructField("passenger_count", T.IntegerType()),
                     T.StructField("trip_distance", T.DoubleType()), T.StructField("pu_location_id", T.LongType())]),
}
# Writer-to-reader field renames per accepted version.
VERSION_ALIASES = {1: {}, 2: {"vendorId": "vendor_id"}}
# Versions whose change cannot be read by the reader schema, with the reason.
INCOMPATIBLE_VERSIONS = {3: "vendorId changed type from string to int"}

READER_FIELDS = ["vendor_id", "passenger_count", "trip_distance", "pu_location_id"]
REQUIRED_FIELDS = ["vendor_id", "passenger_count", "trip_distance"]


def conform_versions(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read each record with its writer schema and map it to the reader schema.

    Returns (accepted, rejected with reason).  Unknown or incompatible versions, values that are not
    JSON objects and records missing a required field are rejected.
    """
    parts = []
    for version, schema in VERSION_SCHEMAS.items():
        rows = records.where(F.col("schema_id") == version)
        p = F.from_json(F.col("value"), schema)
        aliases = VERSION_ALIASES[version]
        cols = {aliases.get(f.name, f.name): p[f.name] for f in schema.fields}
        parts.append(rows.select("partition", "offset", "schema_id", "value", *[
            (cols[n] if n in cols else F.lit(None)).cast(
                {"vendor_id": "string", "passenger_count": "int", "trip_distance": "double",
                 "pu_location_id": "bigint"}[n]).alias(n) for n in READER_FIELDS]))
    known = parts[0]
    for p in parts[1:]:
        known = known.unionByName(p)
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])
    reason = F.when(~topics.is_json_object(F.col("value")), F.lit("value is not a JSON object")) \
        .when(missing != "", F.concat(F.lit("missing "), missing))
    judged = known.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select("partition", "offset", "schema_id", *READER_FIELDS)
    other = records.where(~F.col("schema_id").isin(*VERSION_SCHEMAS.keys()) | F.col("schema_id").isNull())
    other_reason = F.coalesce(*[F.when(F.col("schema_id") == v, F.lit(r)) for v, r in INCOMPATIBLE_VERSIONS.items()],
                              F.lit("unknown schema version"))
    rejected = judged.where(F.col("reason").isNotNull()).select("partition", "offset", "schema_id", "reason") \
        .unionByName(other.select("partition", "offset", "schema_id", other_reason.alias("reason")))
    return accepted, rejected


def versioned_ride_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streams", "versioned_rides")
    accepted, rejected = conform_versions(read_table(spark, data_dir, "versioned_ride_messages"))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return accepted


# ---------------------------------------------------------------------------------------------
# Binary records of a three-field schema
# ---------------------------------------------------------------------------------------------

AVRO_RIDE_SCHEMA = ('{"type": "record", "name": "RideRecord", "namespace": "rides", "fields": ['
                    '{"name": "vendor_id", "type": "string"}, {"name": "passenger_count", "type": "int"}, '
                    '{"name": "trip_distance", "type": "double"}]}')


BINARY_RIDE = T.StructType().add("vendor_id", "string").add("passenger_count", "integer").add("trip_distance", "double")


def has_avro(spark: SparkSession) -> bool:
    """Whether the Avro connector is on the classpath."""
    loader = spark.sparkContext._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    return loader.getResource("org/apache/spark/sql/avro/AvroDataToCatalyst.class") is not None


def encode_ride(record: Column, avro: bool) -> Column:
    """A ride record as bytes: Avro where its connector is there, JSON text otherwise."""
    return to_avro(record, AVRO_RIDE_SCHEMA) if avro else F.encode(F.to_json(record), "UTF-8")


def decode_ride(value: Column, avro: bool) -> Column:
    return from_avro(value, AVRO_RIDE_SCHEMA) if avro else F.from_json(F.decode(value, "UTF-8"), BINARY_RIDE)


def binary_rides(yellow: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rides as binary messages keyed by vendor id, and the rows that lack a required field."""
    ok = F.col("VendorID").isNotNull() & F.col("passenger_count").isNotNull() & F.col("trip_distance").isNotNull()
    record = F.struct(F.col("VendorID").cast("string").alias("vendor_id"), F.col("passenger_count").cast("int").alias("passenger_count"),
                      F.col("trip_distance").cast("double").alias("trip_distance"))
    messages = yellow.where(ok).select(F.col("VendorID").cast("string").alias("key"),
                                       encode_ride(record, has_avro(yellow.sparkSession)).alias("value"))
    return messages, yellow.where(~ok)


def avro_ride_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish binary ride records to files, then decode them back."""
    root = work_dir(spark, "topics", "rides_avro")
    messages, rejected = binary_rides(read_table(spark, data_dir, "yellow_trips"))
    messages.write.mode("overwrite").parquet(f"{root}/data")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/data").select("key", decode_ride(F.col("value"), has_avro(spark)).alias("r")).select("key", "r.*")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the ride jobs over the raw message table registered as ``ride_messages``.
# ---------------------------------------------------------------------------------------------

VALID_RIDES_SQL = """
SELECT partition, "offset", key, "timestamp",
       value->>'VendorID' AS VendorID,
       try_strptime(value->>'tpep_pickup_datetime', '%Y-%m-%dT%H:%M:%S') AS tpep_pickup_datetime,
       try_strptime(value->>'tpep_dropoff_datetime', '%Y-%m-%dT%H:%M:%S') AS tpep_dropoff_datetime,
       TRY_CAST(value->>'passenger_count' AS INTEGER) AS passenger_count,
       TRY_CAST(value->>'trip_distance' AS DOUBLE) AS trip_distance,
       TRY_CAST(value->>'RatecodeID' AS BIGINT) AS RatecodeID,
       value->>'store_and_fwd_flag' AS store_and_fwd_flag,
       TRY_CAST(value->>'PULocationID' AS BIGINT) AS PULocationID,
       TRY_CAST(value->>'DOLocationID' AS BIGINT) AS DOLocationID,
       value->>'payment_type' AS payment_type,
       TRY_CAST(value->>'fare_amount' AS DOUBLE) AS fare_amount, TRY_CAST(value->>'extra' AS DOUBLE) AS extra,
       TRY_CAST(value->>'mta_tax' AS DOUBLE) AS mta_tax, TRY_CAST(value->>'tip_amount' AS DOUBLE) AS tip_amount,
       TRY_CAST(value->>'tolls_amount' AS DOUBLE) AS tolls_amount,
       TRY_CAST(value->>'improvement_surcharge' AS DOUBLE) AS improvement_surcharge,
       TRY_CAST(value->>'total_amount' AS DOUBLE) AS total_amount,
       TRY_CAST(value->>'congestion_surcharge' AS DOUBLE) AS congestion_surcharge
FROM ride_messages
WHERE topic = 'rides' AND json_valid(value) AND json_type(value) = 'OBJECT'
"""

RIDE_RUNNING_COUNT_SQL = f"""
SELECT partition, "offset", key, row_number() OVER (PARTITION BY key ORDER BY partition, "offset") AS count
FROM ({VALID_RIDES_SQL}) WHERE key IS NOT NULL
"""

VENDOR_RIDE_COUNT_SQL = f"""
SELECT VendorID AS VendorId, count(*) AS count FROM ({VALID_RIDES_SQL}) WHERE VendorID IS NOT NULL GROUP BY 1
"""

PAYMENT_TYPE_RIDE_COUNT_SQL = f"""
SELECT payment_type, count(*) AS count FROM ({VALID_RIDES_SQL}) WHERE payment_type IN ('1', '2') GROUP BY 1
"""

RIDE_WINDOW_COUNT_SQL = f"""
WITH r AS (
  SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
         make_timestamp(floor(epoch_us("timestamp") / 10000000)::BIGINT * 10000000) AS window_start
  FROM ({VALID_RIDES_SQL}) WHERE key IS NOT NULL
)
SELECT key, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS count
FROM r WHERE stream_time IS NULL OR window_start + INTERVAL 15 SECOND > stream_time
GROUP BY 1, 2, 3
"""

RIDE_HOPPING_WINDOW_COUNT_SQL = f"""
WITH r AS (SELECT key, epoch_us("timestamp") AS t FROM ({VALID_RIDES_SQL}) WHERE key IS NOT NULL),
w AS (SELECT key, t, unnest(range(floor(t / 5000000)::BIGINT * 5000000 - 5000000,
                                  floor(t / 5000000)::BIGINT * 5000000 + 1, 5000000)) AS s FROM r)
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS count
FROM w WHERE s <= t AND t < s + 10000000 GROUP BY 1, 2, 3
"""

RIDE_SLIDING_WINDOW_COUNT_SQL = f"""
SELECT partition, "offset", key,
       count(*) OVER (PARTITION BY key ORDER BY "timestamp"
                      RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND CURRENT ROW) AS count
FROM ({VALID_RIDES_SQL}) WHERE key IS NOT NULL
"""

PAYMENT_TYPE_SESSIONS_SQL = f"""
WITH r AS (
  SELECT payment_type, "timestamp",
         CASE WHEN lag("timestamp") OVER w IS NULL
                OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 60000000 THEN 1 ELSE 0 END AS new
  FROM ({VALID_RIDES_SQL}) WHERE payment_type IS NOT NULL
  WINDOW w AS (PARTITION BY payment_type ORDER BY "timestamp")
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY payment_type ORDER BY "timestamp", new DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r
)
SELECT payment_type, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS count
FROM s GROUP BY payment_type, sid
"""

_PICKUPS_SQL = """
SELECT CAST(TRY_CAST(value->>'PULocationID' AS BIGINT) AS VARCHAR) AS p_key, "timestamp" AS p_timestamp,
       TRY_CAST(value->>'PULocationID' AS BIGINT) AS PULocationID,
       try_strptime(value->>'tpep_pickup_datetime', '%Y-%m-%dT%H:%M:%S') AS pickupTime
FROM ride_messages
WHERE topic = 'rides_location' AND json_valid(value) AND json_type(value) = 'OBJECT'
"""

RIDE_PICKUP_INTERVAL_JOIN_SQL = f"""
SELECT r.key, r.VendorID, p.PULocationID, p.pickupTime, r.tpep_dropoff_datetime AS lastDropoffTime
FROM ({VALID_RIDES_SQL}) r JOIN ({_PICKUPS_SQL}) p ON r.key = p.p_key
WHERE abs(epoch_us(r."timestamp") - epoch_us(p.p_timestamp)) <= 1200000000
  AND abs(epoch_us(p.pickupTime) - epoch_us(r.tpep_dropoff_datetime)) < 660000000
"""

RIDE_PICKUP_OUTER_JOIN_SQL = f"""
SELECT r.partition AS ride_partition, r."offset" AS ride_offset, r.key, r.VendorID, p.PULocationID, p.pickupTime,
       r.tpep_dropoff_datetime AS lastDropoffTime
FROM ({VALID_RIDES_SQL}) r LEFT JOIN ({_PICKUPS_SQL}) p ON r.key = p.p_key
  AND abs(epoch_us(r."timestamp") - epoch_us(p.p_timestamp)) <= 1200000000
  AND abs(epoch_us(p.pickupTime) - epoch_us(r.tpep_dropoff_datetime)) < 660000000
"""

RIDE_PICKUP_FULL_OUTER_JOIN_SQL = f"""
WITH p AS (
  SELECT partition AS pickup_partition, "offset" AS pickup_offset, * FROM ({_PICKUPS_SQL.replace(
      'SELECT CAST(', 'SELECT partition, "offset", CAST(', 1)})
)
SELECT r.partition AS ride_partition, r."offset" AS ride_offset, r.key, r.VendorID, p.pickup_partition,
       p.pickup_offset, p.PULocationID, p.pickupTime, r.tpep_dropoff_datetime AS lastDropoffTime
FROM ({VALID_RIDES_SQL}) r FULL OUTER JOIN p ON r.key = p.p_key
  AND abs(epoch_us(r."timestamp") - epoch_us(p.p_timestamp)) <= 1200000000
  AND abs(epoch_us(p.pickupTime) - epoch_us(r.tpep_dropoff_datetime)) < 660000000
"""

RIDE_ZONE_ENRICH_SQL = f"""
SELECT r.partition, r."offset", r.PULocationID, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       r.DOLocationID, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM ({VALID_RIDES_SQL}) r LEFT JOIN taxi_zones pz ON r.PULocationID = pz.LocationID
     LEFT JOIN taxi_zones dz ON r.DOLocationID = dz.LocationID
"""

RIDE_STREAM_SELECT_SQL = f"""
SELECT partition, "offset", VendorID AS VendorId, trip_distance, payment_type FROM ({VALID_RIDES_SQL})
"""

LATEST_VALUE_PER_KEY_SQL = """
SELECT topic, partition, key, max("offset") AS "offset", arg_max("timestamp", "offset") AS "timestamp",
       arg_max(value, "offset") AS value
FROM ride_messages WHERE key IS NOT NULL GROUP BY 1, 2, 3
"""

VERSIONED_RIDE_CONFORM_SQL = """
WITH v AS (
  SELECT partition, "offset", schema_id,
         CASE schema_id WHEN 1 THEN value->>'vendor_id' WHEN 2 THEN value->>'vendorId' END AS vendor_id,
         TRY_CAST(value->>'passenger_count' AS INTEGER) AS passenger_count,
         TRY_CAST(value->>'trip_distance' AS DOUBLE) AS trip_distance,
         CASE WHEN schema_id = 2 THEN TRY_CAST(value->>'pu_location_id' AS BIGINT) END AS pu_location_id
  FROM versioned_ride_messages
  WHERE schema_id IN (1, 2) AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT * FROM v WHERE vendor_id IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
"""
