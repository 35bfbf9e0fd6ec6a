"""Ride topics: sources, decoding with quarantine, publishing, and the snapshot result table.

Records carry the Kafka envelope ``(key, value, topic, partition, offset, timestamp, timestampType)``.
Offline, a topic is a folder of Parquet files with that envelope and is read with ``readStream``
like any file source; with the Kafka connector on the classpath, ``kafka_stream`` reads the broker.
The same decode and publish functions serve batch and streaming frames.
"""

from __future__ import annotations

import logging
import os
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import PICKUP_LOCATION, RIDE
from farebox.session import configure, file_system
from farebox.sources.tables import with_session_timestamps

log = logging.getLogger(__name__)

RIDE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
JSON_OPTIONS = {"timestampFormat": RIDE_TIME_FORMAT}
PUBLISH_OPTIONS = {"timestampFormat": RIDE_TIME_FORMAT, "ignoreNullFields": "false"}


# ---------------------------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------------------------

def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """A streaming frame over a folder (or one file) of envelope records stored as Parquet.

    A single file is read through its folder with a file-name filter, since a file source watches
    folders.  Without ``schema`` (for example ``schemas.MESSAGE_ENVELOPE``, needed when the folder is
    still empty) the schema is taken from the files' metadata, not inferred from data.
    """
    configure(spark)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, target = file_system(spark, path)
    if path.endswith(".parquet") and not fs.getFileStatus(target).isDirectory():
        folder, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return with_session_timestamps(reader.parquet(path))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Records of Kafka topics (comma-separated) from the earliest offsets by default, or 'latest'.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
        .option("subscribe", topics).option("startingOffsets", starting_offsets).options(**(options or {}))
    return reader.load().select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition",
                                "offset", "timestamp", "timestampType")


# ---------------------------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------------------------

def is_json_object(value: Column) -> Column:
    """True when the whole text is one JSON object (invalid JSON, other values and text after it give false)."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.json_object_keys(value).isNotNull() & F.coalesce(alone, F.lit(False))


def decode(messages: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    """Envelope plus parsed payload fields and ``_valid``/``_reason`` for the records of ``topic``.

    Fields match by exact name; missing fields are null.
    """
    own = messages.where(F.col("topic") == topic)
    ok = is_json_object(F.col("value"))
    parsed = F.from_json(F.col("value"), schema, JSON_OPTIONS)
    return own.select("partition", "offset", "key", "timestamp", ok.alias("_valid"),
                      F.when(~ok, F.lit("value is not a JSON object")).alias("_reason"),
                      parsed.alias("_p")).select("partition", "offset", "key", "timestamp", "_valid", "_reason",
                                                 *[F.col(f"_p.`{f.name}`").alias(f.name) for f in schema.fields])


def decode_rides(messages: DataFrame) -> DataFrame:
    """Valid ride records (topic 'rides'), typed: partition, offset, key, timestamp and the 18 fields."""
    return decode(messages, "rides", RIDE).where("_valid").drop("_valid", "_reason")


def ride_quarantine(messages: DataFrame) -> DataFrame:
    """Undecodable ride records with partition, offset and reason."""
    return decode(messages, "rides", RIDE).where(~F.col("_valid")).select("partition", "offset", "key", "timestamp",
                                                                            F.col("_reason").alias("reason"))


def decode_pickups(messages: DataFrame) -> DataFrame:
    """Valid pickup-location records (topic 'rides_location')."""
    return decode(messages, "rides_location", PICKUP_LOCATION).where("_valid").drop("_valid", "_reason")


def declared_ride_stream(messages: DataFrame) -> DataFrame:
    """The three-column stream view: VendorId (payload VendorID), trip_distance, payment_type."""
    rides = decode_rides(messages)
    return rides.select("partition", "offset", F.col("VendorID").alias("VendorId"), "trip_distance", "payment_type")


# ---------------------------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------------------------

RIDE_PUBLISH_FIELDS = [f.name for f in RIDE.fields]


def ride_messages_of(yellow: DataFrame) -> DataFrame:
    """Yellow rows as ride messages: key the dropoff id as text, value the JSON of the 18 fields."""
    payload = F.struct(
        F.col("VendorID").cast("string").alias("VendorID"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
        F.col("payment_type").cast("string").alias("payment_type"), "fare_amount", "extra", "mta_tax", "tip_amount",
        "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge")
    return yellow.select(F.col("DOLocationID").cast("string").alias("key"),
                         F.to_json(payload, PUBLISH_OPTIONS).alias("value"))


def pickup_messages_of(yellow: DataFrame) -> DataFrame:
    """Yellow rows as pickup-location messages keyed by the pickup id."""
    payload = F.struct("PULocationID", "tpep_pickup_datetime")
    return yellow.select(F.col("PULocationID").cast("string").alias("key"),
                         F.to_json(payload, PUBLISH_OPTIONS).alias("value"))


def publish(messages: DataFrame, path: str | None = None, topic: str | None = None,
            bootstrap_servers: str | None = None) -> None:
    """Write (key, value) messages to a Kafka topic, or to Parquet files at ``path``.

    The Kafka writer retries failed sends (idempotent producer), so no message is lost on retry.
    """
    if bootstrap_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
            .option("topic", topic).option("kafka.enable.idempotence", "true").save()
    else:
        messages.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------------------------------------
# Snapshot result tables, kept current by foreachBatch
# ---------------------------------------------------------------------------------------------

def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest complete snapshot folder below ``root`` (``v=<batch>`` with a success marker), of a batch
    earlier than ``before`` if that is given."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and (before is None or int(name[2:]) < before) and fs.exists(st.getPath().suffix("/_SUCCESS")):
            if best is None or int(name[2:]) > int(best[2:]):
                best = name
    return f"{root}/{best}" if best else None


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(v)


def upsert_snapshot(root: str, keys: list[str]):
    """A ``foreachBatch`` function keeping one current row per key at ``root``.

    Batch n writes the merged table to ``v=n`` (overwriting a half-written attempt), so a retried
    batch gives the same snapshot and readers always see a complete version.  Each batch rewrites the
    whole table, so this suits results bounded by key cardinality (per vendor, per payment type);
    results that grow with time, such as closed windows, belong in an append-mode file sink.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A replayed batch starts from the version before it, not from the one it is about to replace.
        current = read_snapshot(spark, root, batch.schema, before=batch_id)
        merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{root}/v={batch_id:012d}")
    return apply


@contextmanager
def state_in_files(spark: SparkSession, tasks_per_core: int | None = None):
    """Queries started within keep their state in RocksDB files, so it may outgrow the executors' memory.

    With ``tasks_per_core`` the state is dealt over that many partitions for each core, and never more than the session's.
    Every partition opens and commits stores of its own in every batch, which for joins takes longer than the rows do.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                # Counting rows for the metrics costs a lookup for every write.
                "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}
    if tasks_per_core:
        settings["spark.sql.shuffle.partitions"] = str(min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), tasks_per_core * spark.sparkContext.defaultParallelism))
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def run_available(query_builder, name: str) -> None:
    """Start a streaming write, process everything available, and wait for it to end."""
    q = query_builder.queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
