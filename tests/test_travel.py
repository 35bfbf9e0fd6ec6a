"""Travel times and trips under way, on trips made up by the tests."""

from __future__ import annotations

import datetime as dt

from farebox.plans import travel

TRIPS = "service string, pickup timestamp, dropoff timestamp, PULocationID long, DOLocationID long"


def at(day, hour, minute=0):
    return dt.datetime(2021, 5, day, hour, minute)


def test_travel_times_are_exact_per_pair(spark):
    zones = spark.createDataFrame([(1, "Queens"), (2, "Bronx"), (264, "Unknown")], "LocationID int, Borough string")
    start = at(1, 8)
    trip = lambda seconds, a=1, b=2: ("yellow", start, start + dt.timedelta(seconds=seconds), a, b)
    rows = [trip(s) for s in (10, 20, 30, 40)] + [trip(7.9, 2, 1), trip(0.5), trip(-5), trip(9, 1, 264), trip(9, None, 1), ("fhv", start, None, 1, 2)]
    found = travel.travel_times(spark.createDataFrame(rows, TRIPS), zones).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 4, 20, 40), (2, 1, 1, 7, 7)]


def test_peaks_over_midnight_and_touching_trips(spark):
    rows = [("green", at(1, 10), at(1, 11), 1, 1), ("green", at(1, 11), at(1, 12), 1, 1), ("green", at(1, 23), at(3, 0), 1, 1),
            ("green", at(2, 5), at(2, 6), 1, 1), ("green", at(4, 5), at(4, 5), 1, 1), ("green", at(4, 5), None, 1, 1)]
    found = travel.peaks(spark.createDataFrame(rows, TRIPS)).collect()
    assert sorted(map(tuple, found)) == [("green", dt.date(2021, 5, 1), 1, at(1, 10)), ("green", dt.date(2021, 5, 2), 2, at(2, 5))]
