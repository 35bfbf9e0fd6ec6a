"""Spark CSV scans: typed, untyped and inferred reads, seeds with type overrides, period keys, round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from farebox.schemas import YELLOW
from farebox.sinks.tables import drop_table, write_parquet, write_single_file, write_table
from farebox.sources import csv
from farebox.sources.tables import read_table


def test_typed_csv_round_trip(spark, sf0001):
    yellow = read_table(spark, sf0001, "yellow_trips")
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "yellow_tripdata_2021-01.csv.gz")
    yellow.write.option("header", True).option("timestampFormat", csv.CSV_TIMESTAMP_FORMAT) \
        .option("compression", "gzip").csv(path)
    back = csv.read_typed_csv(spark, path, YELLOW)
    assert back.schema == YELLOW
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, yellow.collect()), key=repr)
    untyped = csv.read_untyped_csv(spark, path)
    assert all(f.dataType.simpleString() == "string" for f in untyped.schema.fields)
    inferred, ddl = csv.infer_csv(spark, path)
    assert "VendorID INT" in ddl and "tpep_pickup_datetime TIMESTAMP" in ddl and "trip_distance DOUBLE" in ddl
    periods = csv.with_source_period(back).select("service", "year", "month").distinct().collect()
    assert [tuple(r) for r in periods] == [("yellow", 2021, 1)]


def test_seed_load_keeps_text_codes(spark, sf0001):
    zones = read_table(spark, sf0001, "taxi_zones")
    path = os.path.join(tempfile.mkdtemp(prefix="seed-"), "taxi_zone_lookup.csv")
    zones.coalesce(1).write.option("header", True).csv(path)
    seed = csv.load_seed(spark, path, {"locationid": "int"}, rename={"LocationID": "locationid", "Borough": "borough",
                                                                       "Zone": "zone"})
    assert seed.schema["locationid"].dataType.simpleString() == "int"
    got = {r["locationid"]: r for r in seed.collect()}
    assert len(got) == 265 and got[264]["zone"] == "NV" and got[264]["service_zone"] == "N/A"
    assert got[265]["zone"] is None


def test_period_key_is_zero_padded(spark):
    row = spark.range(1).select(csv.period_key("green", 2021, 4).alias("k")).first()
    assert row["k"] == "green_tripdata_2021-04"


def test_sinks_modes_and_single_file(spark, sf0001):
    yellow = read_table(spark, sf0001, "yellow_trips")
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "p")
    write_parquet(yellow, out, mode="errorifexists", compression="gzip", files=4)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 4
    try:
        write_parquet(yellow, out, mode="errorifexists")
        raise AssertionError("expected the existing path to be refused")
    except Exception as exc:
        assert "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc)
    single = os.path.join(tempfile.mkdtemp(prefix="sink-"), "one")
    write_single_file(yellow.groupBy("VendorID").count(), single)
    assert len([f for f in os.listdir(single) if f.endswith(".parquet")]) == 1
    t = write_table(yellow.limit(5), "sink_check")
    assert t.count() == 5 and write_table(yellow.limit(3), "sink_check").count() == 3
    assert write_table(yellow.limit(2), "sink_check", mode="append").count() == 5
    drop_table(spark, "sink_check")
    assert not spark.catalog.tableExists("sink_check")
    assert yellow.where(F.col("VendorID").isNull()).count() >= 0
