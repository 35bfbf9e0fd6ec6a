"""Boundary behaviour of the operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.codes import base_code, location_label, payment_type_description
from farebox.operators.intervals import band_join, band_left_join
from farebox.operators.ordered import gap_sessions
from farebox.operators.relational import keep_one_per_key
from farebox.plans import layout, quality, reports, warehouse
from farebox.plans.staging import stage_trips
from farebox.schemas import YELLOW
from farebox.streaming.rides import running_count, tumbling_counts_with_grace

T0 = dt.datetime(2021, 1, 15, 20, 0, 0)


def _yellow_row(**kw):
    base = {f.name: None for f in YELLOW.fields}
    base.update({"tpep_pickup_datetime": T0, "tpep_dropoff_datetime": T0 + dt.timedelta(minutes=30),
                 "trip_distance": 1.0, "PULocationID": 238, "DOLocationID": 75, "fare_amount": 10.0, "extra": 0.0,
                 "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3,
                 "total_amount": 11.8})
    base.update(kw)
    return tuple(base[f.name] for f in YELLOW.fields)


def _zones(spark, rows=None):
    rows = rows or [(1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Jamaica Bay", "Boro Zone"),
                    (3, "Queens", "Jamaica Bay", "Boro Zone"), (264, "Unknown", "NV", "N/A"),
                    (265, "Unknown", None, None)]
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")


def test_drop_empty_keeps_nulls(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "passenger_count int")
    assert sorted(r[0] or -1 for r in quality.drop_empty(df).collect()) == [-1, 1]
    assert sorted(r[0] for r in quality.fill_null(df).collect()) == [0, 0, 1]


def test_dedup_survivor_is_order_independent(spark):
    a = _yellow_row(VendorID=1, fare_amount=10.0)
    b = _yellow_row(VendorID=1, fare_amount=12.0)
    no_vendor = _yellow_row(VendorID=None)
    one = stage_trips(spark.createDataFrame([a, b, no_vendor], YELLOW), "yellow").collect()
    two = stage_trips(spark.createDataFrame([b, a], YELLOW).repartition(3), "yellow").collect()
    assert len(one) == 1 and one == two
    assert float(one[0]["fare_amount"]) == 10.0
    df = spark.createDataFrame([(1, 5), (1, 3), (2, None)], "k int, v int")
    assert sorted(keep_one_per_key(df, ["k"]).collect()) == sorted([(1, 3), (2, None)])


def test_tripid_is_md5_of_vendor_and_pickup_text(spark):
    import hashlib
    row = stage_trips(spark.createDataFrame([_yellow_row(VendorID=2)], YELLOW), "yellow").first()
    assert row["tripid"] == hashlib.md5(b"2-2021-01-15 20:00:00").hexdigest()
    assert row["trip_type"] == 1


def test_label_of_unmatched_zone_is_slash(spark):
    df = spark.createDataFrame([("Queens", None), (None, None), ("EWR", "Newark Airport")], "b string, z string")
    got = [r[0] for r in df.select(location_label(F.col("b"), F.col("z"))).collect()]
    assert got == ["Queens/", "/", "EWR/Newark Airport"]


def test_payment_descriptions_and_accepted_values(spark):
    df = spark.createDataFrame([(6,), (7,), (None,)], "payment_type int")
    assert [r[0] for r in df.select(payment_type_description(F.col("payment_type"))).collect()] == \
        ["Voided trip", None, None]
    bad = quality.accepted_values_failures(df, "m", "payment_type").collect()
    assert [(r["value"], r["failures"]) for r in bad] == [(7, 1)]


def test_base_code(spark):
    df = spark.createDataFrame([("B00987",), ("B00009",), ("B02279",), (None,), ("b00987 ",), ("BXYZ",)], "b string")
    got = [r[0] for r in df.select(base_code(F.col("b"))).collect()]
    assert got == ["s/3db", "a/009", "e/8e7", None, "s/3db", None]


def test_not_in_with_null_zone_id_returns_nothing(spark):
    trips = spark.createDataFrame([_yellow_row(DOLocationID=999), _yellow_row(DOLocationID=None)], YELLOW)
    assert reports.unknown_dropoffs(trips, _zones(spark)).count() == 1
    with_null = _zones(spark, [(1, "EWR", "Newark Airport", "EWR"), (None, "X", "Y", "Z")])
    assert reports.unknown_dropoffs(trips, with_null).count() == 0


def test_unknown_borough_leaves_fact_but_passes_relationship(spark):
    rows = [_yellow_row(VendorID=1, PULocationID=264, DOLocationID=1),
            _yellow_row(VendorID=2, PULocationID=1, DOLocationID=2)]
    stg = stage_trips(spark.createDataFrame(rows, YELLOW), "yellow")
    seed = warehouse.zone_seed(_zones(spark))
    empty_green = stage_trips(spark.createDataFrame([], YELLOW), "yellow").limit(0)
    facts = warehouse.fact_trips(empty_green, stg, warehouse.dim_zones(seed)).collect()
    assert [r["pickup_locationid"] for r in facts] == [1]
    assert quality.relationship_failures(stg, "m", "pickup_locationid", seed, "locationid").count() == 0


def test_mart_groups_by_name_and_lake_report_by_id(spark):
    rows = [_yellow_row(VendorID=1, PULocationID=2, DOLocationID=1),
            _yellow_row(VendorID=2, PULocationID=3, DOLocationID=1)]
    yellow = spark.createDataFrame(rows, YELLOW)
    stg = stage_trips(yellow, "yellow")
    empty = stg.limit(0)
    facts = warehouse.fact_trips(empty, stg, warehouse.dim_zones(warehouse.zone_seed(_zones(spark))))
    mart = warehouse.monthly_zone_revenue(facts).collect()
    assert len(mart) == 1 and mart[0]["total_monthly_trips"] == 2
    green = spark.createDataFrame([], "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
                                      "PULocationID int, total_amount double, passenger_count int, trip_distance double, "
                                      "fare_amount double, extra double, mta_tax double, tip_amount double, "
                                      "tolls_amount double, improvement_surcharge double, congestion_surcharge double")
    lake = reports.lake_revenue(reports.union_services(green, yellow)).collect()
    assert len(lake) == 2


def test_literal_timestamp_bound_stops_at_midnight(spark):
    rows = [("B1", dt.datetime(2019, 3, 31, 0, 0)), ("B1", dt.datetime(2019, 3, 31, 10, 0)), (None, T0)]
    fhv = spark.createDataFrame(rows, "dispatching_base_num string, dropoff_datetime timestamp")
    got = layout.base_trips_between(fhv, ["B1"], dt.date(2019, 1, 1), dt.date(2019, 3, 31)).first()["trips"]
    assert got == 1
    dated = spark.createDataFrame([(1, dt.date(2019, 6, 30)), (2, dt.date(2019, 7, 1))], "VendorID int, pickup_date date")
    assert [r[0] for r in layout.distinct_vendors(dated, dt.date(2019, 6, 1), dt.date(2019, 6, 30)).collect()] == [1]


def _rides(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset long, key string, timestamp timestamp")


def test_running_count_vectors(spark):
    one = running_count(_rides(spark, [(0, 0, "75", T0)])).collect()
    assert [(r["key"], r["count"]) for r in one] == [("75", 1)]
    two = running_count(_rides(spark, [(0, 0, "100", T0), (0, 1, "200", T0)])).orderBy("offset").collect()
    assert [(r["key"], r["count"]) for r in two] == [("100", 1), ("200", 1)]
    rep = running_count(_rides(spark, [(0, 0, "100", T0), (0, 1, "100", T0), (0, 2, None, T0)])).orderBy("offset")
    assert [(r["key"], r["count"]) for r in rep.collect()] == [("100", 1), ("100", 2)]


def test_window_grace_drops_late_record(spark):
    base = dt.datetime(2021, 1, 1)
    secs = [1, 14, 2, 15, 3]
    rows = [(0, i, "k", base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    counts, late = tumbling_counts_with_grace(_rides(spark, rows))
    got = sorted((r["window_start"].second, r["count"]) for r in counts.collect())
    assert got == [(0, 2), (10, 2)]
    assert [r["offset"] for r in late.collect()] == [4]


def test_sessions_split_only_on_gaps_over_sixty_seconds(spark):
    base = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([("1", base + dt.timedelta(seconds=s)) for s in (0, 60, 121)] + [(None, base)],
                               "payment_type string, timestamp timestamp")
    got = sorted(r["count"] for r in gap_sessions(df, "payment_type", "timestamp", 60).collect())
    assert got == [1, 2]


def test_band_join_bounds(spark):
    left = spark.createDataFrame([("75", T0, 1)], "key string, lt timestamp, id int")
    right = spark.createDataFrame([("75", T0 + dt.timedelta(minutes=20)), ("75", T0 + dt.timedelta(minutes=20, seconds=1)),
                                   ("75", T0 - dt.timedelta(minutes=20)), ("76", T0)], "rkey string, rt timestamp")
    got = band_join(left, right, "key", "rkey", "lt", "rt", 20 * 60).collect()
    assert sorted(r["rt"] for r in got) == [T0 - dt.timedelta(minutes=20), T0 + dt.timedelta(minutes=20)]
    lonely = band_left_join(left.withColumn("key", F.lit("80")), right, "key", "rkey", "lt", "rt", 1200, ["id"]).collect()
    assert len(lonely) == 1 and lonely[0]["rt"] is None


def test_payload_gap_truncates_to_whole_minutes(spark):
    from farebox.streaming import rides as r
    drop = T0 + dt.timedelta(minutes=30)
    picks = [drop + dt.timedelta(minutes=10, seconds=59), drop - dt.timedelta(minutes=10, seconds=59),
             drop + dt.timedelta(minutes=11), drop - dt.timedelta(minutes=11)]
    df = spark.createDataFrame([(p, drop) for p in picks], "pickupTime timestamp, tpep_dropoff_datetime timestamp")
    kept = df.where(r._payload_close()).collect()
    assert sorted(x["pickupTime"] for x in kept) == sorted(picks[:2])
