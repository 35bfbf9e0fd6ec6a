"""Core models: zone seed and dimension, trip facts, and the monthly zone revenue mart.

The star is small on one side: the zone dimension has a few hundred rows, so both role-playing
zone joins are broadcast hash joins (behind a row-count check) and the only shuffles in the
mart's plan are staging deduplication and the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import sized_broadcast
from farebox.plans.staging import MONEY_COLUMNS, stage_fhv, stage_trips
from farebox.sinks.tables import write_table
from farebox.sources.tables import read_table


class DataCheckError(RuntimeError):
    """Raised when an error-severity data check fails."""


# ---------------------------------------------------------------------------------------------
# Seed and dimension
# ---------------------------------------------------------------------------------------------

def zone_seed(zones: DataFrame) -> DataFrame:
    """The zone lookup with declared names and types; text such as 'NV' or 'N/A' stays text."""
    return zones.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def dim_zones(seed: DataFrame) -> DataFrame:
    """Zone dimension: service zone text 'Boro' becomes 'Green'; Unknown zones stay."""
    return seed.select(
        "locationid", "borough", "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Dimension rows whose borough is known (not 'Unknown')."""
    return dim.where(F.col("borough") != "Unknown")


def with_zone_roles(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner-join a trip frame to the known zones twice: as pickup and as dropoff zone."""
    zones = sized_broadcast(known_zones(dim).select("locationid", "borough", "zone"))
    pu = zones.select(F.col("locationid").alias("_pu_id"), F.col("borough").alias("pickup_borough"),
                      F.col("zone").alias("pickup_zone"))
    do = zones.select(F.col("locationid").alias("_do_id"), F.col("borough").alias("dropoff_borough"),
                      F.col("zone").alias("dropoff_zone"))
    joined = trips.join(pu, trips["pickup_locationid"] == pu["_pu_id"], "inner")
    joined = joined.join(do, joined["dropoff_locationid"] == do["_do_id"], "inner")
    return joined.drop("_pu_id", "_do_id")


FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "payment_type", "payment_type_description", "congestion_surcharge",
]

FHV_FACT_COLUMNS = [
    "tripid", "tlc_license", "service_type", "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "shared_flag",
]


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Green and yellow staging rows, tagged and unioned (repeats kept), with both zones known."""
    tagged = stg_green.withColumn("service_type", F.lit("Green")).unionByName(
        stg_yellow.withColumn("service_type", F.lit("Yellow")))
    return with_zone_roles(tagged, dim).select(*FACT_COLUMNS)


def fact_fhv_trips(stg_fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """For-hire staging rows with both zones known, tagged 'FHV'."""
    return with_zone_roles(stg_fhv.withColumn("service_type", F.lit("FHV")), dim).select(*FHV_FACT_COLUMNS)


MART_COLUMNS = (
    ["revenue_zone", "revenue_month", "service_type"]
    + [f"revenue_monthly_{c if c != 'fare_amount' else 'fare'}" for c in MONEY_COLUMNS]
    + ["total_monthly_trips", "avg_montly_passenger_count", "avg_montly_trip_distance"]
)


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Sums are exact decimals; averages are decimal sums over counts, cast to double last.
    Zone names are grouped as stored, so ids sharing a name form one group.
    """
    sums = [F.sum(c).cast("decimal(38,2)").alias(f"revenue_monthly_{c if c != 'fare_amount' else 'fare'}")
            for c in MONEY_COLUMNS]
    out = facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *sums,
        F.count("tripid").alias("total_monthly_trips"),
        (F.sum("passenger_count").cast("double") / F.count("passenger_count")).alias("avg_montly_passenger_count"),
        (F.sum("trip_distance").cast("double") / F.count("trip_distance")).alias("avg_montly_trip_distance"),
    )
    return out.select(*MART_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_seed(read_table(spark, data_dir, "taxi_zones"))


def zone_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the ``taxi_zone_lookup`` seed table."""
    return write_table(_seed(spark, data_dir), "taxi_zone_lookup")


def dim_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``dim_zones`` table."""
    return write_table(dim_zones(_seed(spark, data_dir)), "dim_zones")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    green = stage_trips(read_table(spark, data_dir, "green_trips"), "green")
    yellow = stage_trips(read_table(spark, data_dir, "yellow_trips"), "yellow")
    return fact_trips(green, yellow, dim_zones(_seed(spark, data_dir)))


def fact_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``fact_trips`` table."""
    return write_table(_facts(spark, data_dir), "fact_trips")


def fact_fhv_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``fact_fhv_trips`` table."""
    facts = fact_fhv_trips(stage_fhv(read_table(spark, data_dir, "fhv_trips")), dim_zones(_seed(spark, data_dir)))
    return write_table(facts, "fact_fhv_trips")


def require_not_null(df: DataFrame, column: str, what: str) -> None:
    """Raise ``DataCheckError`` when ``column`` is null in any row of ``df``."""
    bad = df.where(F.col(column).isNull()).limit(1).count()
    if bad:
        raise DataCheckError(f"{what}: {column} is null in at least one row")


def dm_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``dm_monthly_zone_revenue`` mart table from freshly built facts and check it."""
    mart = write_table(monthly_zone_revenue(_facts(spark, data_dir)), "dm_monthly_zone_revenue")
    require_not_null(mart, "revenue_monthly_total_amount", "dm_monthly_zone_revenue")
    return mart


def monthly_zone_revenue_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart as one lazy plan (no table write), for inspection and timing."""
    return monthly_zone_revenue(_facts(spark, data_dir))


# DuckDB form of the mart over the raw tables, with duplicates resolved by the same survivor rule
# (smallest remaining column tuple).  Used to test the Spark plan.
MONTHLY_ZONE_REVENUE_SQL = """
WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY
      lpep_dropoff_datetime NULLS FIRST, store_and_fwd_flag NULLS FIRST, RatecodeID NULLS FIRST,
      PULocationID NULLS FIRST, DOLocationID NULLS FIRST, passenger_count NULLS FIRST,
      trip_distance NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
      tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
      total_amount NULLS FIRST, payment_type NULLS FIRST, trip_type NULLS FIRST,
      congestion_surcharge NULLS FIRST) AS rn
    FROM green_trips WHERE VendorID IS NOT NULL) WHERE rn = 1
), y AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime ORDER BY
      tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
      RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST,
      DOLocationID NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
      mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
      total_amount NULLS FIRST, congestion_surcharge NULLS FIRST) AS rn
    FROM yellow_trips WHERE VendorID IS NOT NULL) WHERE rn = 1
), t AS (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup_datetime, PULocationID, DOLocationID,
         passenger_count, CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
         CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
         CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount,
         CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         CAST(congestion_surcharge AS DECIMAL(18,2)) AS congestion_surcharge
  FROM g
  UNION ALL
  SELECT 'Yellow', tpep_pickup_datetime, PULocationID, DOLocationID, passenger_count,
         CAST(trip_distance AS DECIMAL(18,2)), CAST(fare_amount AS DECIMAL(18,2)), CAST(extra AS DECIMAL(18,2)),
         CAST(mta_tax AS DECIMAL(18,2)), CAST(tip_amount AS DECIMAL(18,2)), CAST(tolls_amount AS DECIMAL(18,2)),
         CAST(improvement_surcharge AS DECIMAL(18,2)), CAST(total_amount AS DECIMAL(18,2)),
         CAST(congestion_surcharge AS DECIMAL(18,2))
  FROM y
), z AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT pz.Zone AS revenue_zone, date_trunc('month', t.pickup_datetime) AS revenue_month, t.service_type,
       CAST(sum(fare_amount) AS DECIMAL(38,2)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(38,2)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(38,2)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(38,2)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(38,2)) AS revenue_monthly_tolls_amount,
       CAST(sum(improvement_surcharge) AS DECIMAL(38,2)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue_monthly_total_amount,
       CAST(sum(congestion_surcharge) AS DECIMAL(38,2)) AS revenue_monthly_congestion_surcharge,
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_montly_passenger_count,
       avg(trip_distance)::DOUBLE AS avg_montly_trip_distance
FROM t JOIN z pz ON t.PULocationID = pz.LocationID JOIN z dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2, 3
"""


# DuckDB statements of the seed, dimension, staging and fact models over the raw tables.

ZONE_SEED_SQL = """
SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

_PAYMENT_DESCRIPTION_SQL = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END"""

STG_GREEN_TRIPDATA_SQL = f"""
WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY
      lpep_dropoff_datetime NULLS FIRST, store_and_fwd_flag NULLS FIRST, RatecodeID NULLS FIRST,
      PULocationID NULLS FIRST, DOLocationID NULLS FIRST, passenger_count NULLS FIRST,
      trip_distance NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
      tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
      total_amount NULLS FIRST, payment_type NULLS FIRST, trip_type NULLS FIRST,
      congestion_surcharge NULLS FIRST) AS rn
    FROM green_trips WHERE VendorID IS NOT NULL) WHERE rn = 1
)
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid,
       DOLocationID AS dropoff_locationid, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance, trip_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount, payment_type,
       {_PAYMENT_DESCRIPTION_SQL} AS payment_type_description,
       CAST(congestion_surcharge AS DECIMAL(18,2)) AS congestion_surcharge
FROM g
"""

STG_YELLOW_TRIPDATA_SQL = f"""
WITH y AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime ORDER BY
      tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
      RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST,
      DOLocationID NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
      mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
      total_amount NULLS FIRST, congestion_surcharge NULLS FIRST) AS rn
    FROM yellow_trips WHERE VendorID IS NOT NULL) WHERE rn = 1
)
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid,
       DOLocationID AS dropoff_locationid, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance, 1 AS trip_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount, payment_type,
       {_PAYMENT_DESCRIPTION_SQL} AS payment_type_description,
       CAST(congestion_surcharge AS DECIMAL(18,2)) AS congestion_surcharge
FROM y
"""

STG_FHV_TRIPDATA_SQL = """
SELECT md5(dispatching_base_num || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       dispatching_base_num AS tlc_license, PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
       pickup_datetime, dropoff_datetime, TRY_CAST(SR_Flag AS INTEGER) AS shared_flag
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
  AND pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2020-01-01'
"""

FACT_TRIPS_SQL = f"""
WITH t AS (
  SELECT *, 'Green' AS service_type FROM ({STG_GREEN_TRIPDATA_SQL})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STG_YELLOW_TRIPDATA_SQL})
), z AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid, pz.Borough AS pickup_borough,
       pz.Zone AS pickup_zone, t.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
       t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge,
       t.total_amount, t.payment_type, t.payment_type_description, t.congestion_surcharge
FROM t JOIN z pz ON t.pickup_locationid = pz.LocationID JOIN z dz ON t.dropoff_locationid = dz.LocationID
"""

FACT_FHV_TRIPS_SQL = f"""
WITH z AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT t.tripid, t.tlc_license, 'FHV' AS service_type, t.pickup_locationid, pz.Borough AS pickup_borough,
       pz.Zone AS pickup_zone, t.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.shared_flag
FROM ({STG_FHV_TRIPDATA_SQL}) t JOIN z pz ON t.pickup_locationid = pz.LocationID
     JOIN z dz ON t.dropoff_locationid = dz.LocationID
"""

SERVICE_SHARE_SQL = f"""
SELECT service_type, count(*) AS trips, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM ({FACT_TRIPS_SQL}) GROUP BY 1
"""
