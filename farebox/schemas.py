"""Declared schemas of the trip feeds, the zone seed and the ride messages.

Column order matters: a declared CSV schema binds by position, so each list follows the feed's
published header order.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I, _L, _D, _S, _TS = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


YELLOW = _struct([
    ("VendorID", _I), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _I), ("trip_distance", _D), ("RatecodeID", _I), ("store_and_fwd_flag", _S),
    ("PULocationID", _I), ("DOLocationID", _I), ("payment_type", _I), ("fare_amount", _D),
    ("extra", _D), ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D),
    ("improvement_surcharge", _D), ("total_amount", _D), ("congestion_surcharge", _D),
])

GREEN = _struct([
    ("VendorID", _I), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("RatecodeID", _I), ("PULocationID", _I), ("DOLocationID", _I),
    ("passenger_count", _I), ("trip_distance", _D), ("fare_amount", _D), ("extra", _D),
    ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D), ("ehail_fee", _D),
    ("improvement_surcharge", _D), ("total_amount", _D), ("payment_type", _I), ("trip_type", _I),
    ("congestion_surcharge", _D),
])

FHV = _struct([
    ("dispatching_base_num", _S), ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
    ("PULocationID", _I), ("DOLocationID", _I), ("SR_Flag", _S), ("Affiliated_base_number", _S),
])

HVFHV = _struct([
    ("hvfhs_license_num", _S), ("dispatching_base_num", _S), ("originating_base_num", _S),
    ("request_datetime", _TS), ("on_scene_datetime", _TS), ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS), ("PULocationID", _L), ("DOLocationID", _L), ("trip_miles", _D),
    ("trip_time", _L), ("base_passenger_fare", _D), ("tolls", _D), ("bcf", _D), ("sales_tax", _D),
    ("congestion_surcharge", _D), ("airport_fee", _D), ("tips", _D), ("driver_pay", _D),
    ("shared_request_flag", _S), ("shared_match_flag", _S), ("access_a_ride_flag", _S),
    ("wav_request_flag", _S), ("wav_match_flag", _S),
])

ZONES = _struct([("LocationID", _I), ("Borough", _S), ("Zone", _S), ("service_zone", _S)])

# Seed table with the declared (lower-case) column names and types.
ZONE_SEED = _struct([("locationid", _I), ("borough", _S), ("zone", _S), ("service_zone", _S)])

FEED_SCHEMAS = {"yellow": YELLOW, "green": GREEN, "fhv": FHV, "hvfhv": HVFHV}

# Kafka-style record envelope of the ride topics.
MESSAGE_ENVELOPE = _struct([
    ("key", _S), ("value", _S), ("topic", _S), ("partition", _I), ("offset", _L),
    ("timestamp", _TS), ("timestampType", _I),
])

VERSIONED_ENVELOPE = T.StructType(MESSAGE_ENVELOPE.fields + [T.StructField("schema_id", _I, True)])

# Payload of a ride message: the yellow fields, vendor and payment as text, ids and rate code as longs.
RIDE = _struct([
    ("VendorID", _S), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _I), ("trip_distance", _D), ("RatecodeID", _L), ("store_and_fwd_flag", _S),
    ("PULocationID", _L), ("DOLocationID", _L), ("payment_type", _S), ("fare_amount", _D),
    ("extra", _D), ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D),
    ("improvement_surcharge", _D), ("total_amount", _D), ("congestion_surcharge", _D),
])

PICKUP_LOCATION = _struct([("PULocationID", _L), ("tpep_pickup_datetime", _TS)])


def pickup_column(feed: str) -> str:
    """Name of a feed's pickup-time column."""
    return {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}.get(feed, "pickup_datetime")


def dropoff_column(feed: str) -> str:
    """Name of a feed's dropoff-time column."""
    return {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}.get(feed, "dropoff_datetime")
