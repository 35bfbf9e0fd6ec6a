"""CSV files in a folder, loads by date, and the freshness of loads.  All lines are made up, some on purpose broken."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from farebox.plans import downloads, quality
from farebox.plans.warehouse import DataCheckError
from farebox.schemas import FEED_SCHEMAS

HEADER = ",".join(FEED_SCHEMAS["green"].names)


def trip(distance, vendor="2"):
    values = {"VendorID": vendor, "lpep_pickup_datetime": "2021-01-05 10:00:00", "lpep_dropoff_datetime": "2021-01-05 10:09:00",
              "trip_distance": str(distance), "PULocationID": "74", "store_and_fwd_flag": '"N"'}
    return ",".join(values.get(c, "") for c in FEED_SCHEMAS["green"].names)


def put(folder, name, lines, newline="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if name.endswith(".gz") else open)(path, "wt", newline="") as out:
        out.write(newline.join(lines) + newline)


def test_plain_and_gzipped_files_land_alike_with_bad_lines_apart(spark, tmp_path):
    raw, lake = str(tmp_path / "raw"), str(tmp_path / "lake")
    put(raw, "green/2021/01/green_tripdata_2021-01-000.csv", [HEADER, trip(1), trip(1), "", HEADER, trip("abc"), "1,2", trip(2)])
    put(raw, "green/2021/01/green_tripdata_2021-01-001.csv.gz", [HEADER, trip(3), trip(4, '"1"')], "\r\n")
    put(raw, "green/2021/02/green_tripdata_2021-02.csv.gz", [HEADER, trip(5)])
    put(raw, "green/2021/03/green_tripdata_2021-03.csv", ["a,b", "1,2"])
    for _ in range(2):
        report = downloads.land_downloads(spark, raw, lake, ("green",))
    found = {(r["month"], r["files"], r["rows_loaded"], r["rows_rejected"], r["status"]) for r in report.collect()}
    assert found == {(1, 2, 5, 2, "loaded"), (2, 1, 1, 0, "loaded"), (3, 1, 0, 2, "loaded")}
    rows = downloads.shared_trips(spark, lake, ("green",)).collect()
    assert sorted((r["month"], r["trip_distance"], r["VendorID"], r["store_and_fwd_flag"]) for r in rows) == [
        (1, 1.0, 2, "N"), (1, 1.0, 2, "N"), (1, 2.0, 2, "N"), (1, 3.0, 2, "N"), (1, 4.0, 1, "N"), (2, 5.0, 2, "N")]
    rejected = spark.read.parquet(f"{lake}/_quarantine/service=green").collect()
    assert {(r["line"], r["reason"].split(" ")[0]) for r in rejected} == {
        (trip("abc"), "bad"), ("1,2", "expected"), ("1,2", "the"), ("a,b", "the")}


def test_each_load_stays_under_its_own_date(spark, tmp_path):
    table = str(tmp_path / "by_date")
    lines = spark.createDataFrame(
        [(f"raw/green/2021/0{m}/green_tripdata_2021-0{m}.csv", i + 1, line) for m in (1, 2)
         for i, line in enumerate([HEADER, trip(m), trip(m), "broken"])], "file_name string, line_no long, line string")
    assert downloads.load_by_date(lines, table, "green", 2021, 1, dt.datetime(2021, 2, 1))
    assert downloads.load_by_date(lines, table, "green", 2021, 2, dt.datetime(2021, 3, 1))
    assert not downloads.load_by_date(lines, table, "green", 2021, 1, dt.datetime(2021, 2, 1))
    rows = spark.read.parquet(table).where("ingestion_date = '2021-02-01'").collect()
    assert [r["trip_distance"] for r in rows] == [1.0, 1.0]
    loads = downloads.load_log(spark, table)
    assert sorted((r["loaded_at"].month, r["rows_loaded"], r["rows_rejected"]) for r in loads.collect()) == [(2, 2, 1), (3, 2, 1)]

    fresh = quality.freshness_of_loads(loads, dt.datetime(2021, 3, 1, 6))
    assert quality.enforce(fresh).first()["age_hours"] == 6.0
    with pytest.raises(DataCheckError, match="green"):
        quality.enforce(quality.freshness_of_loads(loads, dt.datetime(2021, 3, 1, 6, 1)))


def test_hourly_loads_get_hourly_partitions(spark, tmp_path):
    lines = spark.createDataFrame([("green_tripdata_2021-01.csv", 1, HEADER), ("green_tripdata_2021-01.csv", 2, trip(1))],
                                  "file_name string, line_no long, line string")
    for minute in (0, 30):
        downloads.load_by_date(lines, str(tmp_path), "green", 2021, 1, dt.datetime(2021, 2, 1, 7, minute), "hour")
    assert [d for d in os.listdir(tmp_path) if d[0] not in "._"] == ["ingestion_hour=2021-02-01-07"]
    assert spark.read.parquet(str(tmp_path)).count() == 2
