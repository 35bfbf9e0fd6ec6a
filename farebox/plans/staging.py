"""Staging models: typed, snake-case, keyed trip rows, one function per feed.

Green and yellow staging drop rows without a vendor, keep one row per (vendor, pickup time), add
the surrogate ``tripid`` and the payment description, and cast money and distance to
``decimal(18,2)`` so that every later sum is exact.  For-hire staging keeps every 2019 row with a
base; it is not deduplicated.

Deduplication is an aggregate (see ``keep_one_per_key``): each scan partition reduces its keys to
one row before the shuffle, so copies and hot keys do not move across the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.codes import payment_type_description, surrogate_key, timestamp_text
from farebox.operators.relational import keep_one_per_key
from farebox.sources.tables import read_table

MONEY = "decimal(18,2)"

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "payment_type", "payment_type_description", "congestion_surcharge",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge",
]

_PICKUP = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}
_DROPOFF = {"green": "lpep_dropoff_datetime", "yellow": "tpep_dropoff_datetime"}


def stage_trips(raw: DataFrame, feed: str) -> DataFrame:
    """Stage a green or yellow feed into the 21 staging columns."""
    pickup, dropoff = _PICKUP[feed], _DROPOFF[feed]
    if feed == "yellow":
        raw = raw.withColumn("trip_type", F.lit(1))
    if "ehail_fee" in raw.columns:
        raw = raw.drop("ehail_fee")
    keyed = raw.where(F.col("VendorID").isNotNull())
    survivors = keep_one_per_key(keyed, ["VendorID", pickup])
    staged = survivors.select(
        surrogate_key(F.col("VendorID"), timestamp_text(F.col(pickup))).alias("tripid"),
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("RatecodeID").cast("int").alias("ratecodeid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col(pickup).cast("timestamp").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        F.col("trip_type").cast("int").alias("trip_type"),
        *[F.col(c).cast(MONEY).alias(c) for c in MONEY_COLUMNS[:7]],
        F.col("payment_type").cast("int").alias("payment_type"),
        payment_type_description(F.col("payment_type").cast("int")).alias("payment_type_description"),
        F.col("congestion_surcharge").cast(MONEY).alias("congestion_surcharge"),
    )
    staged = staged.select(*STAGED_COLUMNS)
    return staged


FHV_STAGED_COLUMNS = [
    "tripid", "tlc_license", "pickup_locationid", "dropoff_locationid", "pickup_datetime",
    "dropoff_datetime", "shared_flag",
]


def stage_fhv(raw: DataFrame, start: dt.date = dt.date(2019, 1, 1), end: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Stage for-hire trips whose pickup date lies in [start, end] and that carry a base; no dedup."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    kept = raw.where(
        F.col("dispatching_base_num").isNotNull()
        & (F.col("pickup_datetime") >= F.lit(lo))
        & (F.col("pickup_datetime") < F.lit(hi))
    )
    staged = kept.select(
        surrogate_key(F.col("dispatching_base_num"), timestamp_text(F.col("pickup_datetime"))).alias("tripid"),
        F.col("dispatching_base_num").alias("tlc_license"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col("pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp").alias("dropoff_datetime"),
        F.col("SR_Flag").try_cast("int").alias("shared_flag"),
    )
    return staged


def expose_view(df: DataFrame, name: str) -> DataFrame:
    """Materialise a model as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stg_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging view over ``<data_dir>/green_trips.parquet``."""
    return expose_view(stage_trips(read_table(spark, data_dir, "green_trips"), "green"), "stg_green_tripdata")


def stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow staging view over ``<data_dir>/yellow_trips.parquet``."""
    return expose_view(stage_trips(read_table(spark, data_dir, "yellow_trips"), "yellow"), "stg_yellow_tripdata")


def stg_fhv_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire staging view (2019 pickups) over ``<data_dir>/fhv_trips.parquet``."""
    return expose_view(stage_fhv(read_table(spark, data_dir, "fhv_trips")), "stg_fhv_tripdata")
