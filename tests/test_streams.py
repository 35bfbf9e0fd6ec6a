"""Structured Streaming jobs: results equal the batch forms, restarts neither recount nor miss."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.streaming import rides, topics

BASE = dt.datetime(2021, 1, 15, 18, 0, 0)


def _message(offset, key, seconds, payment="1", vendor="2", partition=0, value=None):
    payload = {"VendorID": vendor, "tpep_pickup_datetime": "2021-01-15T18:00:00",
               "tpep_dropoff_datetime": "2021-01-15T18:10:00", "passenger_count": 1, "trip_distance": 1.5,
               "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 238, "DOLocationID": int(key) if (key or "").isdigit() else 0,
               "payment_type": payment, "fare_amount": 9.0, "extra": 0.5, "mta_tax": 0.5, "tip_amount": 1.0,
               "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 11.3, "congestion_surcharge": 2.5}
    return (key, value if value is not None else json.dumps(payload), "rides", partition, offset,
            BASE + dt.timedelta(seconds=seconds), 0)


SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"b{i}"))


def _batch_file(spark, folder, i, rows):
    # Each micro-batch input is one Parquet file directly inside the watched folder.
    tmp = tempfile.mkdtemp(prefix="part-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, name), os.path.join(folder, f"batch-{i:03d}.parquet"))


def test_running_count_stream_resumes_after_restart(spark):
    src = tempfile.mkdtemp(prefix="topic-")
    root = tempfile.mkdtemp(prefix="run-")
    _batch_file(spark, src, 0, [_message(0, "100", 1), _message(1, "100", 2), _message(2, "200", 3)])

    def run():
        stream = topics.topic_stream(spark, src, max_files_per_trigger=1)
        counted = rides.running_count_stream(topics.decode_rides(stream))
        rides.stream_to_files(counted, f"{root}/out", f"{root}/cp", "running_count_test")

    run()
    _batch_file(spark, src, 1, [_message(3, "100", 4), _message(4, None, 5), _message(5, "200", 6, value="{bad")])
    run()
    got = sorted((r["offset"], r["key"], r["count"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(0, "100", 1), (1, "100", 2), (2, "200", 1), (3, "100", 3)]


def test_persistent_sessions_survive_restarts(spark):
    src = tempfile.mkdtemp(prefix="topic-")
    root = tempfile.mkdtemp(prefix="run-")
    seconds = [0, 30, 60, 200, 230, 400]
    msgs = [_message(i, "1", s, payment="1" if i % 2 else "2") for i, s in enumerate(seconds)]
    for i, m in enumerate(msgs):
        _batch_file(spark, src, i, [m])
        rides.persistent_sessions(spark, topics.topic_stream(spark, src, max_files_per_trigger=1), root,
                                  name="sessions_test")
    final = rides.persistent_sessions(spark, topics.topic_stream(spark, src), root, name="sessions_test")
    batch = rides.payment_sessions(topics.decode_rides(spark.read.parquet(src)))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))


def test_file_sink_is_exactly_once(spark):
    src = tempfile.mkdtemp(prefix="topic-")
    root = tempfile.mkdtemp(prefix="run-")
    _batch_file(spark, src, 0, [_message(0, "1", 1), _message(1, "2", 2)])
    for _ in range(2):
        rides.stream_to_files(topics.decode_rides(topics.topic_stream(spark, src)), f"{root}/d", f"{root}/cp", "sink_test")
    _batch_file(spark, src, 1, [_message(2, "1", 3), _message(2, "1", 3)])
    rides.stream_to_files(topics.decode_rides(topics.topic_stream(spark, src)), f"{root}/d", f"{root}/cp", "sink_test")
    assert spark.read.parquet(f"{root}/d").count() == 4


def test_maintained_counts_keep_one_row_per_key(spark):
    src = tempfile.mkdtemp(prefix="topic-")
    _batch_file(spark, src, 0, [_message(0, "1", 1, vendor="1"), _message(1, "1", 2, vendor="2")])
    _batch_file(spark, src, 1, [_message(2, "1", 3, vendor="1"), _message(3, "1", 4, vendor=None)])
    stream = topics.topic_stream(spark, src, max_files_per_trigger=1)
    got = rides.maintained_counts(spark, stream, "VendorID", "VendorId", "vendor_count_test").collect()
    assert sorted(map(tuple, got)) == [("1", 2), ("2", 1)]


def test_stream_window_counts_follow_the_watermark(spark):
    # Spark promises only that records within the delay are kept; dropping later ones is not guaranteed.
    src = tempfile.mkdtemp(prefix="topic-")
    root = tempfile.mkdtemp(prefix="run-")
    for i, s in enumerate([1, 14, 2, 16, 3]):
        _batch_file(spark, src, i, [_message(i, "k", s)])
    stream = topics.topic_stream(spark, src, max_files_per_trigger=1)
    counts = rides.window_counts_stream(topics.decode_rides(stream))
    w = counts.writeStream.outputMode("update").foreachBatch(topics.upsert_snapshot(f"{root}/t", ["key", "window_start"])) \
        .option("checkpointLocation", f"{root}/cp")
    topics.run_available(w, "window_stream_test")
    snap = topics.read_snapshot(spark, f"{root}/t", counts.schema).collect()
    got = {r["window_start"].second: r["count"] for r in snap}
    assert got[10] == 2 and got[0] >= 2


def test_stream_interval_join_matches_batch(spark):
    src = tempfile.mkdtemp(prefix="topic-")
    drop = "2021-01-15T18:10:00"
    pick = lambda off, key, secs, when: (key, json.dumps({"PULocationID": int(key), "tpep_pickup_datetime": when}),
                                        "rides_location", 0, off, BASE + dt.timedelta(seconds=secs), 0)
    rows = [_message(0, "75", 0), pick(0, "75", 60, drop), pick(1, "75", 1300, drop), pick(2, "75", 90, "2021-01-15T18:21:00")]
    _batch_file(spark, src, 0, rows)
    stream = topics.topic_stream(spark, src)
    root = tempfile.mkdtemp(prefix="run-")
    rides.stream_to_files(rides.ride_pickup_join_stream(stream), f"{root}/d", f"{root}/cp", "join_stream_test")
    streamed = spark.read.parquet(f"{root}/d").collect()
    batch = rides.ride_pickup_pairs(spark.read.parquet(src)).collect()
    assert len(batch) == 1 and sorted(map(tuple, streamed)) == sorted(map(tuple, batch))
    assert batch[0]["key"] == "75" and batch[0]["VendorID"] == "2"


def test_decode_quarantines_invalid_values(spark):
    df = spark.createDataFrame([_message(0, "1", 1), _message(1, "1", 2, value='{"VendorID": "1", "trip'),
                                _message(2, "1", 3, value="[1, 2]")], SCHEMA)
    assert topics.decode_rides(df).count() == 1
    assert sorted(r["offset"] for r in topics.ride_quarantine(df).collect()) == [1, 2]


def test_published_rides_decode_back(spark):
    from farebox.schemas import YELLOW
    row = tuple({"VendorID": 2, "tpep_pickup_datetime": BASE, "tpep_dropoff_datetime": BASE, "passenger_count": None,
                 "trip_distance": 1.5, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 4,
                 "DOLocationID": 75, "payment_type": 1, "fare_amount": 9.0, "extra": 0.5, "mta_tax": 0.5,
                 "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 11.3,
                 "congestion_surcharge": None}[f.name] for f in YELLOW.fields)
    msg = topics.ride_messages_of(spark.createDataFrame([row], YELLOW)).first()
    assert msg["key"] == "75"
    value = json.loads(msg["value"])
    assert value["VendorID"] == "2" and value["payment_type"] == "1" and value["passenger_count"] is None
    assert value["tpep_pickup_datetime"] == "2021-01-15T18:00:00"
    env = spark.createDataFrame([(msg["key"], msg["value"], "rides", 0, 0, BASE, 0)], SCHEMA)
    back = topics.decode_rides(env).first()
    assert back["DOLocationID"] == 75 and back["tpep_pickup_datetime"] == BASE


def test_binary_ride_records_round_trip(spark):
    df = spark.createDataFrame([(1, 2, 3.5), (2, None, 1.0), (None, 1, 1.0)],
                               "VendorID int, passenger_count int, trip_distance double")
    messages, rejected = rides.binary_rides(df)
    back = messages.select("key", rides.decode_ride(F.col("value"), rides.has_avro(spark)).alias("r")).select("key", "r.*").collect()
    assert [tuple(r) for r in back] == [("1", "1", 2, 3.5)] and rejected.count() == 2


def test_conform_versions(spark):
    rows = [(1, '{"vendor_id":"1","passenger_count":1,"trip_distance":2.0}'),
            (2, '{"vendorId":"2","passenger_count":2,"trip_distance":3.0,"pu_location_id":7}'),
            (3, '{"vendorId":3,"passenger_count":2,"trip_distance":3.0}'),
            (4, '{"vendor_id":"1","passenger_count":1,"trip_distance":2.0}'),
            (1, '{"vendor_id":"1","trip_distance":2.0}'),
            (2, '{"vendorId":"2","passe')]
    df = spark.createDataFrame([(r[0], r[1], i) for i, r in enumerate(rows)], "schema_id int, value string, offset long") \
        .withColumn("partition", F.lit(0))
    accepted, rejected = rides.conform_versions(df)
    got = sorted((r["offset"], r["vendor_id"], r["pu_location_id"]) for r in accepted.collect())
    assert got == [(0, "1", None), (1, "2", 7)]
    assert sorted(r["offset"] for r in rejected.collect()) == [2, 3, 4, 5]


def test_binary_records_decode_with_the_avro_library(spark):
    # The Avro Java library bundled with Spark reads the encoded bytes with the declared schema.
    if not rides.has_avro(spark):
        pytest.skip("the Avro connector is not on the classpath")
    df = spark.createDataFrame([(2, 3, 4.25), (1, 0, 0.0)], "VendorID int, passenger_count int, trip_distance double")
    messages, _ = rides.binary_rides(df)
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(rides.AVRO_RIDE_SCHEMA)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    decoded = []
    for row in messages.orderBy("key").collect():
        decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(row["value"]), None)
        decoded.append(json.loads(reader.read(None, decoder).toString()))
    assert decoded == [{"vendor_id": "1", "passenger_count": 0, "trip_distance": 0.0},
                       {"vendor_id": "2", "passenger_count": 3, "trip_distance": 4.25}]


def test_stream_starts_on_an_empty_topic_with_a_declared_schema(spark):
    from farebox.schemas import MESSAGE_ENVELOPE
    src = tempfile.mkdtemp(prefix="topic-")
    root = tempfile.mkdtemp(prefix="run-")
    stream = topics.topic_stream(spark, src, schema=MESSAGE_ENVELOPE)
    rides.stream_to_files(topics.decode_rides(stream), f"{root}/d", f"{root}/cp", "empty_topic_test")
    _batch_file(spark, src, 0, [_message(0, "1", 1)])
    stream = topics.topic_stream(spark, src, schema=MESSAGE_ENVELOPE)
    rides.stream_to_files(topics.decode_rides(stream), f"{root}/d", f"{root}/cp", "empty_topic_test")
    assert spark.read.parquet(f"{root}/d").count() == 1


def test_stream_left_outer_join_emits_unmatched_rides(spark):
    src = tempfile.mkdtemp(prefix="topic-")
    drop = "2021-01-15T18:10:00"
    pick = lambda off, key, secs, when: (key, json.dumps({"PULocationID": int(key), "tpep_pickup_datetime": when}),
                                        "rides_location", 0, off, BASE + dt.timedelta(seconds=secs), 0)
    # A matched ride, a ride whose only pickup is 11 minutes off in payload time, and late sentinels.
    _batch_file(spark, src, 0, [_message(0, "75", 0), pick(0, "75", 60, drop),
                                _message(1, "80", 0), pick(1, "80", 60, "2021-01-15T18:21:00")])
    _batch_file(spark, src, 1, [_message(2, "99", 7200), pick(2, "99", 7200, "2021-01-15T20:00:00")])
    _batch_file(spark, src, 2, [_message(3, "98", 7300), pick(3, "98", 7300, "2021-01-15T20:01:00")])
    root = tempfile.mkdtemp(prefix="run-")
    stream = topics.topic_stream(spark, src, max_files_per_trigger=1)
    rides.stream_to_files(rides.ride_pickup_join_stream(stream, how="left"), f"{root}/d", f"{root}/cp", "outer_stream_test")
    got = {r["key"]: r for r in spark.read.parquet(f"{root}/d").collect()}
    assert got["75"]["PULocationID"] == 75
    assert got["80"]["PULocationID"] is None and got["80"]["pickupTime"] is None
