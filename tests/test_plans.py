"""Physical plans: pruning and pushdown reach the scan, zone joins broadcast, native paths run no Python."""

from __future__ import annotations

import datetime as dt

from farebox.plans import layout, warehouse
from farebox.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_mart_broadcasts_zones_and_runs_no_python(spark, sf0001):
    plan = _formatted(warehouse.monthly_zone_revenue_plan(spark, sf0001))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2 and tree.count("BroadcastExchange") == 2
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<LocationID:int,Borough:string,Zone:string>" in plan


def test_date_range_reads_only_its_partitions(spark, sf0001):
    dated = layout.with_pickup_date(read_table(spark, sf0001, "yellow_trips"))
    table = layout.write_date_partitioned(dated, "pruning_check", "pickup_date")
    q = layout.distinct_vendors(table, dt.date(2019, 6, 1), dt.date(2019, 6, 30))
    plan = _formatted(q)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2019-06-01" in plan
    files = q.inputFiles()
    assert files and all("pickup_date=2019-06" in f for f in files)


def test_vendor_filter_is_pushed_to_parquet(spark, sf0001):
    dated = layout.with_pickup_date(read_table(spark, sf0001, "yellow_trips"))
    table = layout.write_date_partitioned(dated, "cluster_check", "pickup_date", cluster_by=["VendorID"])
    plan = _formatted(layout.vendor_trip_count(table, dt.date(2019, 6, 1), dt.date(2020, 12, 31), 1))
    assert "PushedFilters: [IsNotNull(VendorID), EqualTo(VendorID,1)]" in plan


def test_timestamp_range_is_pushed_to_parquet(spark, sf0001):
    from farebox.plans.reports import trips_on_day
    plan = _formatted(trips_on_day(read_table(spark, sf0001, "hvfhv_trips"), dt.date(2021, 6, 15)))
    assert "GreaterThanOrEqual(pickup_datetime" in plan and "LessThan(pickup_datetime" in plan


def test_staging_dedup_combines_before_the_shuffle(spark, sf0001):
    from farebox.plans.staging import stage_trips
    plan = _plan(stage_trips(read_table(spark, sf0001, "yellow_trips"), "yellow"))
    assert "partial_min" in plan


def test_order_dependent_windows_are_bounded_by_chunk_or_bucket(spark, sf0001):
    from farebox.streaming import rides, topics
    msgs = read_table(spark, sf0001, "ride_messages")
    decoded = topics.decode_rides(msgs)
    for df in (rides.running_count(decoded), rides.sliding_counts(decoded)):
        windows = [line for line in _plan(df).splitlines() if line.strip().startswith("Window [") or " Window [" in line]
        assert windows
        for w in windows:
            spec = w.split("], [", 1)[1] if "], [" in w else w
            assert "_chunk" in spec or "_b" in spec, w
