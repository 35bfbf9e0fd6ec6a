"""Results that streams keep current: the same however the stream is cut, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from conftest import ALL_TABLES, assert_same_rows, duck
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.tables import read_table
from farebox.streaming import live, rides, topics
from farebox.streaming.results import CarriedState, ResultTable

ENVELOPE = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def deliver(spark, rows, folder, number):
    """Put rows into the watched folder as its next file."""
    part = tempfile.mkdtemp(prefix="part-")
    rows.coalesce(1).write.mode("overwrite").parquet(part)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.replace(os.path.join(part, name), os.path.join(folder, f"{number:03d}.parquet"))


@pytest.fixture(scope="module")
def arriving(spark, sf0001):
    """Runs a job while a topic arrives in six files, stopping it after the first three."""
    messages = read_table(spark, sf0001, "ride_messages")
    ends = messages.groupBy("topic", "partition").agg(F.max("offset").alias("end"))
    part = F.floor(F.col("offset") * 6 / (F.col("end") + 1))
    dealt = messages.join(ends, ["topic", "partition"]).withColumn("part", part).drop("end").select(*messages.columns, "part").cache()

    def run(job):
        folder, root = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="run-")
        for first in (0, 3):
            for i in range(first, first + 3):
                deliver(spark, dealt.where(F.col("part") == i).drop("part"), folder, i)
            result = job(topics.topic_stream(spark, folder, max_files_per_trigger=1), root)
        return result, root

    return run


def expected(sf0001, sql):
    return duck(sf0001, ALL_TABLES).sql(sql).fetchall()


@pytest.mark.parametrize("how, sql", [("left", live.RIDE_PICKUP_STREAM_OUTER_JOIN_SQL), ("full", live.RIDE_PICKUP_STREAM_FULL_OUTER_JOIN_SQL)])
def test_outer_joins_over_many_batches_and_a_restart(spark, arriving, sf0001, how, sql):
    def job(stream, root):
        rides.stream_to_files(rides.ride_pickup_join_stream(stream, how=how), f"{root}/data", f"{root}/_checkpoint", f"{how}_join_test")
        return spark.read.parquet(f"{root}/data")

    joined, _ = arriving(job)
    assert_same_rows((joined.drop("pickup_partition", "pickup_offset") if how == "left" else joined).collect(), expected(sf0001, sql))


def test_window_counts_late_records_and_updates(spark, arriving, sf0001):
    table, root = arriving(live.keep_window_counts)
    counts = table.read().where("count > 0").drop("late")
    assert_same_rows(counts.collect(), expected(sf0001, rides.RIDE_WINDOW_COUNT_SQL))
    keyed = expected(sf0001, f"SELECT count(*) FROM ({rides.VALID_RIDES_SQL}) WHERE key IS NOT NULL")[0][0]
    assert table.read().agg(F.sum(F.col("count") + F.col("late"))).first()[0] == keyed
    # The last update of each window is its final count.
    updates = spark.read.schema(live.WINDOW_COUNTS).parquet(*[f"{root}/updates/{d}" for d in sorted(os.listdir(f"{root}/updates"))])
    last = updates.where("count > 0").groupBy("key", "window_start", "window_end").agg(F.max("count").alias("count"))
    assert_same_rows(last.collect(), counts.collect())


def test_sliding_counts_are_corrected_by_late_records(spark, arriving, sf0001):
    table, _ = arriving(live.keep_sliding_counts)
    assert_same_rows(table.read().collect(), expected(sf0001, rides.RIDE_SLIDING_WINDOW_COUNT_SQL))


def test_running_counts_go_on_after_a_restart(spark, arriving):
    table, _ = arriving(live.keep_running_counts)
    by_key = {}
    for r in table.read().collect():
        by_key.setdefault(r["key"], []).append(r["count"])
    assert len(by_key) > 1 and all(sorted(counts) == list(range(1, len(counts) + 1)) for counts in by_key.values())


def test_the_zone_board_shows_the_latest_records(spark, arriving, sf0001):
    table, _ = arriving(live.keep_zone_board)
    board = table.read().select("zone", "ride.timestamp", "ride.VendorID", "ride.time", "pickup.timestamp", "pickup.time")
    assert_same_rows(board.collect(), expected(sf0001, live.ZONE_BOARD_SQL))


def test_zone_revenue_counts_resent_rides_once(spark, arriving, sf0001):
    table, _ = arriving(live.keep_zone_revenue)
    sql = f"SELECT hour, zone, amount, number_records FROM ({live.RIDE_STREAM_ZONE_REVENUE_SQL})"
    assert_same_rows(table.read().collect(), expected(sf0001, sql))


def message(topic, offset, key, minutes, **payload):
    # A made-up record.
    return key, json.dumps(payload), topic, 0, offset, dt.datetime(2021, 1, 15, 18) + dt.timedelta(minutes=minutes), 0


def test_a_lone_ride_waits_until_the_watermark_has_passed_its_band(spark):
    """The newest times are 60 and 90 minutes, so the watermark stands at 35: only rides before minute 15 are settled."""
    drop = {"VendorID": "1", "tpep_dropoff_datetime": "2021-01-15T18:00:00"}
    rows = [message("rides", 0, "7", 14.9, **drop), message("rides", 1, "7", 15, **drop), message("rides", 2, "7", 15.1, **drop),
            message("rides", 3, None, 2, **drop), message("rides", 4, "9", 60, **drop),
            message("rides_location", 0, None, 1, tpep_pickup_datetime="2021-01-15T18:00:00"),
            message("rides_location", 1, "8", 90, PULocationID=8, tpep_pickup_datetime="2021-01-15T18:00:00")]
    folder, root = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="run-")
    deliver(spark, spark.createDataFrame(rows, ENVELOPE), folder, 0)
    stream = topics.topic_stream(spark, folder)
    rides.stream_to_files(rides.ride_pickup_join_stream(stream, how="full"), f"{root}/data", f"{root}/_checkpoint", "band_test")
    found = sorted((r["ride_offset"] is None, r["ride_offset"], r["pickup_offset"]) for r in spark.read.parquet(f"{root}/data").collect())
    assert found == [(False, 0, None), (False, 3, None), (True, None, 0)]


@pytest.mark.parametrize("how", ["left", "full"])
def test_outer_joins_compare_records_of_neighbouring_times_only(spark, how):
    """A pair on both sides of a full hour is found once.  The newest pickup moves the watermark although it has no time."""
    rows = [message("rides", 0, "7", 59, VendorID="1", tpep_dropoff_datetime="2021-01-15T18:59:00"),
            message("rides", 1, "9", 10, VendorID="1", tpep_dropoff_datetime="2021-01-15T18:10:00"), message("rides", 2, "9", 200, VendorID="1"),
            message("rides_location", 0, "7", 61, PULocationID=7, tpep_pickup_datetime="2021-01-15T19:01:00"),
            message("rides_location", 1, "8", 200, PULocationID=8)]
    folder, root = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="run-")
    deliver(spark, spark.createDataFrame(rows, ENVELOPE), folder, 0)
    joined = rides.ride_pickup_join_stream(topics.topic_stream(spark, folder), how=how)
    assert "r_stretch" in joined._jdf.queryExecution().analyzed().toString()
    rides.stream_to_files(joined, f"{root}/data", f"{root}/_checkpoint", f"hour_test_{how}")
    found = {(r["ride_offset"], r["pickup_offset"]) for r in spark.read.parquet(f"{root}/data").collect()}
    assert found == {(0, 0), (1, None)} and spark.read.parquet(f"{root}/data").count() == 2


def test_sliding_counts_carry_only_rides_that_late_ones_can_reach(spark):
    """A late ride three seconds before another raises that one's count; the ride an hour earlier is out of reach."""
    folder, root = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="run-")
    for number, minutes in enumerate([{0: 0, 1: 60, 2: 60.1}, {3: 60.05}]):
        deliver(spark, spark.createDataFrame([message("rides", n, "7", m, VendorID="1") for n, m in minutes.items()], ENVELOPE), folder, number)
        table = live.keep_sliding_counts(topics.topic_stream(spark, folder), root)
    assert {r["offset"]: r["count"] for r in table.read().collect()} == {0: 1, 1: 1, 2: 3, 3: 2}
    last = table.spark.read.parquet(table.sources()[-1])
    assert {r["offset"] for r in last.collect()} == {2, 3}
    assert {r["offset"] for r in CarriedState(spark, f"{root}/recent", live.RECENT_RIDES).before(99).collect()} == {1, 2, 3}


def test_result_tables_read_few_files_and_survive_repeated_batches(spark):
    schema = T.StructType().add("name", "string").add("n", "long")
    table = ResultTable(spark, f"{tempfile.mkdtemp(prefix='run-')}/sums", schema, lambda rows: rows.groupBy("name").agg(F.sum("n").alias("n")), 4)
    for batch in range(10):
        for _ in range(2):
            table.add(spark.createDataFrame([("a", 1), (f"b{batch % 2}", batch)], schema), batch)
    assert {r["name"]: r["n"] for r in table.read().collect()} == {"a": 10, "b0": 20, "b1": 25}
    assert {r["name"]: r["n"] for r in table.read(before=5).collect()} == {"a": 5, "b0": 6, "b1": 4}
    assert len(table.sources()) == 3
