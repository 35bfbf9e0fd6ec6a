"""Reports over the trip feeds: revenue by zone and month or hour, service comparisons, daily
statistics, zone labels and the for-hire summaries.

Each report is a DataFrame transform (``*_report`` or a plain noun) plus a job taking a data
folder.  All are built-in aggregates and broadcast lookups; the zone table is fixed-size and is
broadcast only behind a row-count check.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.functions.codes import base_code, location_label
from farebox.operators.relational import common_columns, sized_broadcast
from farebox.plans.staging import stage_fhv
from farebox.plans.warehouse import dim_zones, fact_fhv_trips, zone_seed
from farebox.session import builder, configure, work_dir
from farebox.sinks.tables import write_parquet, write_single_file, write_table
from farebox.sources.tables import read_parquet, read_table

REVENUE_MEASURES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge",
]


def align_feed(df: DataFrame, feed: str) -> DataFrame:
    """Rename a feed's ``lpep_``/``tpep_`` pickup and dropoff columns to the shared names."""
    prefix = {"green": "lpep", "yellow": "tpep"}[feed]
    return df.withColumnsRenamed({f"{prefix}_pickup_datetime": "pickup_datetime",
                                  f"{prefix}_dropoff_datetime": "dropoff_datetime"})


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow rows on the columns they share (green's order), tagged with their service."""
    g, y = align_feed(green, "green"), align_feed(yellow, "yellow")
    shared = common_columns(g, y)
    return g.select(*shared, F.lit("green").alias("service_type")).unionByName(
        y.select(*shared, F.lit("yellow").alias("service_type")))


def trips_per_service(green: DataFrame, yellow: DataFrame) -> DataFrame:
    return union_services(green, yellow).groupBy("service_type").agg(F.count(F.lit(1)).alias("record_count"))


# ---------------------------------------------------------------------------------------------
# Monthly revenue per zone id over landed files
# ---------------------------------------------------------------------------------------------

LAKE_REVENUE_COLUMNS = (
    ["revenue_zone", "revenue_month", "service_type"]
    + [f"revenue_monthly_{c if c != 'fare_amount' else 'fare'}" for c in REVENUE_MEASURES]
    + ["avg_montly_passenger_count", "avg_montly_trip_distance"]
)


def lake_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone id and service over unioned, undeduplicated rows."""
    out = trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(c).cast("double").alias(f"revenue_monthly_{c if c != 'fare_amount' else 'fare'}")
          for c in REVENUE_MEASURES],
        F.avg("passenger_count").alias("avg_montly_passenger_count"),
        F.avg("trip_distance").alias("avg_montly_trip_distance"),
    )
    return out.select(*LAKE_REVENUE_COLUMNS)


def lake_revenue_from_paths(spark: SparkSession, input_green: str, input_yellow: str) -> DataFrame:
    green = read_parquet(spark, input_green)
    yellow = read_parquet(spark, input_yellow)
    return lake_revenue(union_services(green, yellow))


def run_lake_revenue_report(spark: SparkSession, input_green: str, input_yellow: str, output: str) -> DataFrame:
    """The submitted job: read both feeds, write the report as one Parquet file (overwrite)."""
    write_single_file(lake_revenue_from_paths(spark, input_green, input_yellow), output)
    return read_parquet(spark, output)


def run_lake_revenue_report_to_table(spark: SparkSession, input_green: str, input_yellow: str,
                                     table: str) -> DataFrame:
    """The same job saving its report as a catalog table, replacing it."""
    return write_table(lake_revenue_from_paths(spark, input_green, input_yellow).repartition(1), table)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``--input_green P --input_yellow P (--output P | --table T)``."""
    parser = argparse.ArgumentParser(description="Monthly revenue per pickup zone id and service")
    parser.add_argument("--input_green", required=True)
    parser.add_argument("--input_yellow", required=True)
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output")
    target.add_argument("--table")
    args = parser.parse_args(argv)
    spark = builder("lake_revenue_report").getOrCreate()
    if args.output:
        run_lake_revenue_report(spark, args.input_green, args.input_yellow, args.output)
    else:
        run_lake_revenue_report_to_table(spark, args.input_green, args.input_yellow, args.table)


def lake_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job over the feeds of a data folder into a fresh output folder."""
    out = work_dir(spark, "reports", "lake_revenue_report")
    return run_lake_revenue_report(spark, f"{data_dir}/green_trips.parquet", f"{data_dir}/yellow_trips.parquet", out)


def lake_revenue_report_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_lake_revenue_report_to_table(spark, f"{data_dir}/green_trips.parquet",
                                            f"{data_dir}/yellow_trips.parquet", "revenue_report")


# ---------------------------------------------------------------------------------------------
# Hourly revenue and the side-by-side comparison
# ---------------------------------------------------------------------------------------------

HOURLY_SINCE = dt.datetime(2020, 1, 1)


def hourly_revenue(trips: DataFrame, feed: str, since: dt.datetime = HOURLY_SINCE) -> DataFrame:
    """Revenue and row count per pickup hour and zone id for one feed, from ``since`` on."""
    pickup = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}[feed]
    return trips.where(F.col(pickup) >= F.lit(since)).groupBy(
        F.date_trunc("hour", F.col(pickup)).alias("hour"), F.col("PULocationID").alias("zone"),
    ).agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))


def hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' hourly reports, each written as 20 Parquet files, read back and tagged."""
    out = work_dir(spark, "reports", "hourly_zone_revenue")
    parts = []
    for feed in ("green", "yellow"):
        path = f"{out}/{feed}"
        write_parquet(hourly_revenue(read_table(spark, data_dir, f"{feed}_trips"), feed), path, files=20)
        parts.append(read_parquet(spark, path).select(F.lit(feed).alias("service_type"), "hour", "zone",
                                                      "amount", "number_records"))
    return parts[0].unionByName(parts[1])


def revenue_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow hourly rows side by side (full outer join), with the pickup zone's attributes.

    Rows whose zone id has no zone are dropped by the inner lookup join.
    """
    g = green_hourly.select("hour", "zone", F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", "zone", F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    both = g.join(y, ["hour", "zone"], "full")
    lookup = sized_broadcast(zones.select(F.col("LocationID").alias("zone"), F.col("Borough").alias("borough"),
                                          F.col("Zone").alias("zone_name"), "service_zone"))
    return both.join(lookup, "zone", "inner").select(
        "hour", "zone", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records",
        "borough", "zone_name", "service_zone")


def service_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "reports", "service_revenue_comparison")
    green = hourly_revenue(read_table(spark, data_dir, "green_trips"), "green")
    yellow = hourly_revenue(read_table(spark, data_dir, "yellow_trips"), "yellow")
    write_parquet(revenue_comparison(green, yellow, read_table(spark, data_dir, "taxi_zones")), out)
    return read_parquet(spark, out)


# ---------------------------------------------------------------------------------------------
# High-volume for-hire summaries
# ---------------------------------------------------------------------------------------------

def longest_trips(hvfhv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup dates whose longest trip (whole epoch seconds / 3600) lasted longest."""
    per_day = hvfhv.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        (F.max(F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")) / 3600.0)
        .alias("duration"))
    return per_day.orderBy(F.col("duration").desc(), F.col("pickup_date").asc()).limit(k)


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trips(read_table(spark, data_dir, "hvfhv_trips"))


def pickups_per_zone_name(hvfhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone name (left join, so unmatched ids join the null-name group), busiest first."""
    lookup = sized_broadcast(zones.select(F.col("LocationID").cast("long").alias("_id"), "Zone"))
    joined = hvfhv.select("PULocationID").join(lookup, F.col("PULocationID") == F.col("_id"), "left")
    return joined.groupBy("Zone").agg(F.count(F.lit(1)).alias("trips")).orderBy(F.col("trips").desc(),
                                                                              F.col("Zone").asc_nulls_last())


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickups_per_zone_name(read_table(spark, data_dir, "hvfhv_trips"), read_table(spark, data_dir, "taxi_zones"))


def trips_on_day(hvfhv: DataFrame, day: dt.date) -> DataFrame:
    """Trips whose pickup falls on ``day`` (a half-open timestamp range, so Parquet can skip row groups)."""
    lo = dt.datetime.combine(day, dt.time())
    hi = lo + dt.timedelta(days=1)
    n = hvfhv.where((F.col("pickup_datetime") >= F.lit(lo)) & (F.col("pickup_datetime") < F.lit(hi)))
    return n.agg(F.count(F.lit(1)).alias("trips")).select(F.lit(day).alias("pickup_date"), "trips")


def hvfhv_trips_on_day(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2021, 6, 15)) -> DataFrame:
    return trips_on_day(read_table(spark, data_dir, "hvfhv_trips"), day)


# ---------------------------------------------------------------------------------------------
# Fact-based summaries
# ---------------------------------------------------------------------------------------------

def monthly_volume(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")) \
        .agg(F.count(F.lit(1)).alias("num_records")).orderBy("year", "month")


def monthly_fhv_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_fhv_trips(stage_fhv(read_table(spark, data_dir, "fhv_trips")),
                           dim_zones(zone_seed(read_table(spark, data_dir, "taxi_zones"))))
    return monthly_volume(facts)


def share_by_service(facts: DataFrame) -> DataFrame:
    """Trips per service and their percentage of all rows (a window over the grouped rows)."""
    counts = facts.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("service_type", "trips",
                         (F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy())).alias("percent"))


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from farebox.plans.warehouse import _facts
    return share_by_service(_facts(spark, data_dir))


def trips_per_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_per_service(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips"))


# ---------------------------------------------------------------------------------------------
# Yellow trips with zone labels, unknown dropoffs, daily statistics
# ---------------------------------------------------------------------------------------------

def _label_lookup(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(F.col("LocationID").alias(f"_{role}_id"),
                        location_label(F.col("Borough"), F.col("Zone")).alias(f"{role}_loc"))


def zone_labels(yellow: DataFrame, zones: DataFrame, keep_unmatched: bool) -> DataFrame:
    """Yellow trips with 'Borough/Zone' labels; inner joins, or left joins that label misses '/'."""
    how = "left" if keep_unmatched else "inner"
    z = sized_broadcast(zones)
    t = yellow.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount", "PULocationID", "DOLocationID")
    t = t.join(_label_lookup(z, "pickup"), F.col("PULocationID") == F.col("_pickup_id"), how)
    t = t.join(_label_lookup(z, "dropoff"), F.col("DOLocationID") == F.col("_dropoff_id"), how)
    return t.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                    F.coalesce("pickup_loc", F.lit("/")).alias("pickup_loc"),
                    F.coalesce("dropoff_loc", F.lit("/")).alias("dropoff_loc"))


def trips_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_labels(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "taxi_zones"), False)


def trips_zone_labels_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_labels(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "taxi_zones"), True)


def unknown_dropoffs(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows whose dropoff id is NOT IN the zone ids, with SQL's null-aware semantics.

    Catalyst plans the subquery as a null-aware anti join: a null id on either side empties the match.
    """
    spark = yellow.sparkSession
    return spark.sql(
        "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, PULocationID, DOLocationID "
        "FROM {trips} WHERE DOLocationID NOT IN (SELECT LocationID FROM {zones})", trips=yellow, zones=zones)


def trips_unknown_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_dropoffs(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "taxi_zones"))


def daily_stats(yellow: DataFrame) -> DataFrame:
    return yellow.groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("count"), F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"),
    ).orderBy(F.col("count").desc(), F.col("day").asc())


def daily_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_stats(read_table(spark, data_dir, "yellow_trips"))


def daily_dropoff_stats(yellow: DataFrame) -> DataFrame:
    return yellow.groupBy(F.to_date("tpep_pickup_datetime").alias("day"), "DOLocationID").agg(
        F.count(F.lit(1)).alias("count"), F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"),
    ).orderBy(F.col("day").asc(), F.col("DOLocationID").asc_nulls_first())


def daily_dropoff_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_dropoff_stats(read_table(spark, data_dir, "yellow_trips"))


def coverage_per_zone(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone with its pickup count, through a right outer join (zones without pickups give 0).

    Pickups are counted per id before the join, so the join sees one row per id.
    """
    counts = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("_n"))
    z = zones.select("LocationID", "Zone")
    joined = counts.join(z, counts["PULocationID"] == z["LocationID"], "right")
    return joined.select("LocationID", "Zone", F.coalesce("_n", F.lit(0)).cast("long").alias("trips"))


def zone_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_per_zone(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "taxi_zones"))


# ---------------------------------------------------------------------------------------------
# For-hire counts and the base code
# ---------------------------------------------------------------------------------------------

def year_trip_and_base_counts(fhv: DataFrame, year: int = 2019) -> DataFrame:
    lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    rows = fhv.where((F.col("pickup_datetime") >= F.lit(lo)) & (F.col("pickup_datetime") < F.lit(hi)))
    return rows.agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("dispatching_base_num").alias("distinct_bases"))


def fhv_trip_and_base_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_trip_and_base_counts(read_table(spark, data_dir, "fhv_trips"))


def monthly_approx_bases(fhv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bases per pickup month (relative standard deviation ``rsd``)."""
    return fhv.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("month")).agg(
        F.approx_count_distinct("dispatching_base_num", rsd).alias("approx_bases"))


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_approx_bases(read_table(spark, data_dir, "fhv_trips"))


def with_base_code(fhv: DataFrame) -> DataFrame:
    return fhv.select(base_code(F.col("dispatching_base_num")).alias("base_id"),
                      F.to_date("pickup_datetime").alias("pickup_date"),
                      F.to_date("dropoff_datetime").alias("dropoff_date"),
                      "PULocationID", "DOLocationID")


def dispatch_base_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_base_code(read_table(spark, data_dir, "fhv_trips"))


if __name__ == "__main__":
    configure(builder().getOrCreate())
    main(sys.argv[1:])


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the reports above, over the raw tables registered as views by name.
# ---------------------------------------------------------------------------------------------

_SHARED_TRIPS_SQL = """
  SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
         congestion_surcharge, 'green' AS service_type
  FROM green_trips
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
         DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, payment_type, congestion_surcharge, 'yellow'
  FROM yellow_trips
"""

LAKE_REVENUE_SQL = f"""
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_montly_passenger_count, avg(trip_distance) AS avg_montly_trip_distance
FROM ({_SHARED_TRIPS_SQL}) t
GROUP BY 1, 2, 3
"""

TRIPS_PER_SERVICE_SQL = f"""
SELECT service_type, count(*) AS record_count FROM ({_SHARED_TRIPS_SQL}) t GROUP BY 1
"""

HOURLY_ZONE_REVENUE_SQL = """
SELECT 'green' AS service_type, date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
       sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
UNION ALL
SELECT 'yellow', date_trunc('hour', tpep_pickup_datetime), PULocationID, sum(total_amount), count(*)
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
"""

SERVICE_REVENUE_COMPARISON_SQL = """
WITH g AS (
  SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone, sum(total_amount) AS amount,
         count(*) AS n
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
), y AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone, sum(total_amount) AS amount,
         count(*) AS n
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
), b AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone, g.amount AS green_amount,
         g.n AS green_number_records, y.amount AS yellow_amount, y.n AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
)
SELECT b.*, z.Borough AS borough, z.Zone AS zone_name, z.service_zone
FROM b JOIN taxi_zones z ON b.zone = z.LocationID
"""

LONGEST_TRIP_PER_DAY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       max(floor(epoch_us(dropoff_datetime) / 1000000) - floor(epoch_us(pickup_datetime) / 1000000)) / 3600.0
         AS duration
FROM hvfhv_trips GROUP BY 1 ORDER BY duration DESC, pickup_date LIMIT 10
"""

BUSIEST_PICKUP_ZONES_SQL = """
SELECT z.Zone, count(*) AS trips
FROM hvfhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1 ORDER BY trips DESC
"""

MONTHLY_FHV_TRIP_VOLUME_SQL = """
WITH z AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT CAST(year(f.pickup_datetime) AS INTEGER) AS year, CAST(month(f.pickup_datetime) AS INTEGER) AS month,
       count(*) AS num_records
FROM fhv_trips f JOIN z pz ON f.PULocationID = pz.LocationID JOIN z dz ON f.DOLocationID = dz.LocationID
WHERE f.dispatching_base_num IS NOT NULL
  AND f.pickup_datetime >= TIMESTAMP '2019-01-01' AND f.pickup_datetime < TIMESTAMP '2020-01-01'
GROUP BY 1, 2 ORDER BY 1, 2
"""

HVFHV_TRIPS_ON_DAY_SQL = """
SELECT DATE '2021-06-15' AS pickup_date, count(*) AS trips
FROM hvfhv_trips WHERE CAST(pickup_datetime AS DATE) = DATE '2021-06-15'
"""

TRIPS_ZONE_LABELS_SQL = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       coalesce(pz.Borough, '') || '/' || coalesce(pz.Zone, '') AS pickup_loc,
       coalesce(dz.Borough, '') || '/' || coalesce(dz.Zone, '') AS dropoff_loc
FROM yellow_trips t, taxi_zones pz, taxi_zones dz
WHERE t.PULocationID = pz.LocationID AND t.DOLocationID = dz.LocationID
"""

TRIPS_ZONE_LABELS_LEFT_SQL = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       coalesce(pz.Borough, '') || '/' || coalesce(pz.Zone, '') AS pickup_loc,
       coalesce(dz.Borough, '') || '/' || coalesce(dz.Zone, '') AS dropoff_loc
FROM yellow_trips t LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
     LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

TRIPS_UNKNOWN_DROPOFF_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, PULocationID, DOLocationID
FROM yellow_trips WHERE DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)
"""

DAILY_TRIP_STATS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS count, max(total_amount) AS max_total_amount,
       max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1 ORDER BY count DESC, day
"""

DAILY_DROPOFF_ZONE_STATS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, DOLocationID, count(*) AS count,
       max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1, 2 ORDER BY day, DOLocationID NULLS FIRST
"""

ZONE_TRIP_COVERAGE_SQL = """
SELECT z.LocationID, z.Zone, count(t.PULocationID) AS trips
FROM yellow_trips t RIGHT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""

FHV_TRIP_AND_BASE_COUNTS_SQL = """
SELECT count(*) AS trips, count(DISTINCT dispatching_base_num) AS distinct_bases
FROM fhv_trips WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2020-01-01'
"""

DISPATCH_BASE_CODE_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(substr(dispatching_base_num, 2)), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) END AS n
  FROM fhv_trips
)
SELECT CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) ||
         (CASE WHEN n < 0 THEN '-' ELSE '' END) || lpad(lower(hex(abs(n))), CAST(greatest(3, length(hex(abs(n)))) AS INTEGER), '0')
       END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM t
"""

APPROX_DISTINCT_BASES_EXACT_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(DISTINCT dispatching_base_num) AS bases
FROM fhv_trips GROUP BY 1
"""
