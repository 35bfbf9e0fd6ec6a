"""All four trip feeds together: travel times between zones, and how many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.relational import sized_broadcast
from farebox.sources.tables import read_table

# Pickup and dropoff time of each feed's table.
FEED_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
    "hvfhv": ("pickup_datetime", "dropoff_datetime"),
}


def all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of all feeds: service, pickup, dropoff, PULocationID, DOLocationID."""
    found = None
    for service, (pickup, dropoff) in FEED_TIMES.items():
        rows = read_table(spark, data_dir, f"{service}_trips").select(
            F.lit(service).alias("service"), F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"),
            F.col("PULocationID").cast("long"), F.col("DOLocationID").cast("long"))
        found = rows if found is None else found.unionByName(rows)
    return found


def travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Number of trips, median and ninth decile of the seconds travelled, per ordered pair of known zones.

    Trips are first counted per pair and second, in every task.  What is then put in order are different travel times, so
    a pair with most of the trips has hardly more rows than another.
    """
    known = sized_broadcast(zones.where(F.col("Borough") != "Unknown").select(F.col("LocationID").cast("long").alias("zone")))
    seconds = F.floor((F.unix_micros("dropoff") - F.unix_micros("pickup")) / 1_000_000)
    pair = ["PULocationID", "DOLocationID"]
    counted = trips.select(*pair, seconds.alias("seconds")).where(F.col("seconds") > 0)
    for side in pair:
        counted = counted.join(known, F.col(side) == F.col("zone"), "left_semi")
    counted = counted.groupBy(*pair, "seconds").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*pair)
    placed = counted.withColumn("so_far", F.sum("n").over(whole.orderBy("seconds"))).withColumn("trips", F.sum("n").over(whole))
    first_from = lambda tenths: F.min(F.when(F.col("so_far") * 10 >= F.col("trips") * tenths, F.col("seconds")))
    return placed.groupBy(*pair).agg(F.max("trips").alias("trips"), first_from(5).alias("median_seconds"), first_from(9).alias("p90_seconds"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_times(all_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def peaks(trips: DataFrame) -> DataFrame:
    """Per service and day the largest number of trips under way at once, and when it was first reached.

    A trip is under way from its pickup up to its dropoff, on every day that it touches.  Starts and ends are summed up
    per moment in every task before they are put in order, so a busy day has one row per moment and not per trip.
    """
    going = trips.where(F.col("dropoff") > F.col("pickup"))
    last = F.to_date(F.timestamp_micros(F.unix_micros("dropoff") - 1))
    days = going.select("service", "pickup", "dropoff", F.explode(F.sequence(F.to_date("pickup"), last)).alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    changes = F.array(F.struct(F.greatest("pickup", midnight).alias("moment"), F.lit(1).alias("change")),
                      F.struct(F.least("dropoff", next_midnight).alias("moment"), F.lit(-1).alias("change")))
    moments = days.select("service", "day", F.inline(changes)).groupBy("service", "day", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("service", "day").orderBy("moment")
    under_way = moments.withColumn("trips", F.sum("change").over(so_far))
    best = F.max(F.struct(F.col("trips"), (-F.unix_micros("moment")).alias("earliest")))
    return under_way.groupBy("service", "day").agg(best.alias("best")) \
        .select("service", "day", F.col("best.trips").alias("peak_trips"), F.timestamp_micros(-F.col("best.earliest")).alias("peak_start"))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return peaks(all_trips(spark, data_dir))


_ALL_TRIPS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS service, {p} AS pickup, {d} AS dropoff, PULocationID::BIGINT AS PULocationID, DOLocationID::BIGINT AS DOLocationID FROM {s}_trips"
    for s, (p, d) in FEED_TIMES.items())

ZONE_TRAVEL_TIMES_SQL = f"""
WITH z AS (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown'),
t AS (SELECT *, floor((epoch_us(dropoff) - epoch_us(pickup)) / 1000000)::BIGINT AS seconds FROM ({_ALL_TRIPS_SQL}))
SELECT PULocationID, DOLocationID, count(*) AS trips, quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM t WHERE seconds > 0 AND PULocationID IN (FROM z) AND DOLocationID IN (FROM z) GROUP BY 1, 2
"""

TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT * FROM ({_ALL_TRIPS_SQL}) WHERE dropoff > pickup),
d AS (
  SELECT service, pickup, dropoff, unnest(generate_series(date_trunc('day', pickup)::TIMESTAMP,
         date_trunc('day', dropoff - INTERVAL 1 MICROSECOND)::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM t
), e AS (
  SELECT service, day, greatest(pickup, day) AS moment, 1 AS change FROM d
  UNION ALL SELECT service, day, least(dropoff, day + INTERVAL 1 DAY), -1 FROM d
), m AS (SELECT service, day, moment, sum(change) AS change FROM e GROUP BY ALL),
r AS (SELECT *, sum(change) OVER (PARTITION BY service, day ORDER BY moment) AS trips FROM m),
p AS (SELECT service, day, max(trips) AS peak FROM r GROUP BY ALL)
SELECT service, day::DATE AS day, peak::BIGINT AS peak_trips, min(moment) AS peak_start
FROM r JOIN p USING (service, day) WHERE trips = peak GROUP BY ALL
"""
