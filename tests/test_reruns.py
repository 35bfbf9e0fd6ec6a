"""Months come from file names, existing tables survive a listing, and replays give the same result.

File names, rows and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from farebox.operators.quantiles import kth_smallest
from farebox.plans import layout
from farebox.sinks.tables import write_table
from farebox.streaming import topics


def test_listing_leaves_existing_tables(spark, sf0001):
    spark.sql("DROP TABLE IF EXISTS green_trips")
    spark.range(3).write.saveAsTable("green_trips")
    listed = layout.table_catalog_listing(spark, sf0001)
    assert spark.table("green_trips").count() == 3
    assert {r.column_name for r in listed.where("table_name = 'green_trips'").collect()} == {"id"}
    for name in ("yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips", "taxi_zones"):
        spark.sql(f"DROP TABLE {name}")


def test_a_replayed_batch_gives_the_same_snapshot(spark, tmp_path):
    root = f"file://{tmp_path}/snapshot"
    upsert = topics.upsert_snapshot(root, ["k"])
    first = spark.range(300_000).selectExpr("id AS k", "1L AS n")
    second = spark.range(150_000, 400_000).selectExpr("id AS k", "2L AS n")
    upsert(first, 0)
    for _ in range(2):
        upsert(second, 1)
        table = topics.read_snapshot(spark, root, first.schema)
        assert table.groupBy("n").count().orderBy("n").collect() == [(1, 150_000), (2, 250_000)]


def test_only_a_lone_json_object_is_valid(spark):
    values = ['{"a":1}', '{"a":1} xyz', '{"a":1},{"b":2}', "[1]", '{"a":', "", None, '{}']
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert [bool(r[0]) for r in rows.select(topics.is_json_object(rows.value)).collect()] == \
        [True, False, False, False, False, False, False, True]


def test_rank_of_a_column_with_one_dominant_value(spark):
    values = spark.range(60_000).selectExpr("CASE WHEN id % 10 < 7 THEN 5 ELSE id END AS v")
    ordered = sorted(5 if i % 10 < 7 else i for i in range(60_000))
    for k in (1, 30_000, 42_001, 55_555, 60_000):
        assert kth_smallest(values, "v", k) == ordered[k - 1]


def test_one_dominant_day_is_written_by_several_tasks(spark):
    rows = spark.range(20_000).selectExpr("id", "1 AS vendor", "if(id % 100 = 0, date'2021-01-02', date'2021-01-01') AS day")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = layout.write_date_partitioned(rows, "dominant_day", "day", cluster_by=["vendor"])
        assert len(table.where("day = date'2021-01-01'").inputFiles()) > 3 and table.count() == 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_failed_replacement_leaves_the_old_table(spark):
    rows = spark.range(6).withColumn("part", F.col("id") % 2)
    write_table(rows, "replaced_numbers", partition_by=["part"])
    with pytest.raises(Exception, match="made up"):
        write_table(rows.withColumn("bad", F.raise_error(F.lit("made up for the test"))), "replaced_numbers")
    assert spark.table("replaced_numbers").count() == 6
    write_table(rows.where("id < 3"), "replaced_numbers", partition_by=["part"])
    assert sorted(tuple(r) for r in spark.table("replaced_numbers").collect()) == [(0, 0), (1, 1), (2, 0)]
    assert spark.table("replaced_numbers").where("part = 1").count() == 1
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("replaced_numbers")] == ["replaced_numbers"]
