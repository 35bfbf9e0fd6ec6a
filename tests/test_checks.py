"""Data checks on small models with known failures, and the run that saves its results before it fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import quality
from farebox.plans.quality import Check
from farebox.plans.warehouse import DataCheckError


def test_every_kind_of_check_counts_its_failures(spark):
    trips = spark.createDataFrame([("a", 1, 5), ("a", 9, 1), ("b", None, 2), (None, 2, None), (None, 1, 7), ("c", 1, 1)], "id string, zone int, pay int")
    zones = spark.createDataFrame([(1,), (1,), (2,), (None,)], "zone_id int")
    checks = [Check("unique", "trips", "id", "warn"), Check("not_null", "trips", "id", "error"),
              Check("relationships", "trips", "zone", "warn", {"to": "zones", "field": "zone_id"}),
              Check("accepted_values", "trips", "pay", "warn", {"values": (1, 2, 5)}),
              Check("custom", "trips", None, "warn", name="high_pay", condition=F.col("pay") > 1),
              Check("custom", "trips", None, "error", name="own_query", failing=trips.where("pay = 99"))]
    found = {r["check_name"]: (r["failures"], r["status"]) for r in quality.run_checks(checks, {"trips": trips, "zones": zones}).collect()}
    assert found == {"unique_trips_id": (1, "warn"), "not_null_trips_id": (2, "error"), "relationships_trips_zone": (1, "warn"),
                     "accepted_values_trips_pay": (1, "warn"), "high_pay": (3, "warn"), "own_query": (0, "pass")}


def test_trip_checks_follow_refunds_and_nulls(spark):
    columns = "lpep_pickup_datetime string, lpep_dropoff_datetime string, total_amount double, payment_type int"
    trips = spark.createDataFrame([("2", "1", -1.0, 3), ("1", "1", -1.0, None), ("1", None, -2.0, 1), ("1", "2", 0.0, 1)], columns)
    checks = quality.trip_checks("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
    found = {r["check_name"]: r["failures"] for r in quality.run_checks(checks, {"green": trips}).collect()}
    assert found == {"dropoff_before_pickup_green": 1, "negative_total_outside_refunds_green": 2}


def test_a_submitted_run_saves_its_results_and_then_fails(spark, sf0001, tmp_path):
    with pytest.raises(DataCheckError, match="dropoff"):
        quality.main(["--data", sf0001, "--output", str(tmp_path / "results")])
    assert spark.read.parquet(str(tmp_path / "results")).count() == 15
