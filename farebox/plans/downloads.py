"""Downloaded CSV files in a folder, landed in the lake; and loads kept apart by the date they ran.

Files are read as text in splits, so a large plain file spreads over many tasks; only a gzipped one has to be read by
one.  The declared columns name the header, so no line has to be matched with its own file's first line.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.plans.ingest import RAW_LINES, _parsed_lines_sql, backfill, published_months, read_lake
from farebox.schemas import FEED_SCHEMAS
from farebox.session import file_system, work_dir
from farebox.sources import raw_csv
from farebox.sources.tables import read_table, with_session_timestamps

log = logging.getLogger(__name__)

# Columns that the yellow and green feeds share, pickup and dropoff times under one name.
SHARED = ["VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
          "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
          "improvement_surcharge", "total_amount", "payment_type", "congestion_surcharge"]


def land_downloads(spark: SparkSession, folder: str, lake: str, services: tuple[str, ...] = ("green", "yellow")) -> DataFrame:
    """Land all CSV files of the services below ``folder`` by service, year and month; return the report per month.

    Service, year and month come from the file's name.  Lines that don't fit the declared columns are kept below
    ``<lake>/_quarantine`` with their file and the reason; so are all lines of a file whose header has other columns.
    A month that fails doesn't stop the others.
    """
    lines = raw_csv.read_split_text(spark, folder, {s: FEED_SCHEMAS[s] for s in services})
    months = sorted({(p[1], p[2]) for p in map(raw_csv.file_period, lines.inputFiles()) if p and p[0] in services})
    return backfill(lines, lake, services, months)


def shared_trips(spark: SparkSession, lake: str, services: tuple[str, ...] = ("green", "yellow")) -> DataFrame:
    """The landed trips of several services in their shared columns, after service, year and month."""
    found = None
    for service in services:
        trips = read_lake(spark, lake, service)
        trips = trips.withColumnsRenamed({c: c[5:] for c in trips.columns if c[:5] in ("lpep_", "tpep_")})
        rows = trips.select(F.lit(service).alias("service"), "year", "month", *SHARED)
        found = rows if found is None else found.unionByName(rows)
    return found


# ---------------------------------------------------------------------------------------------
# Loads by the date they ran
# ---------------------------------------------------------------------------------------------

LOADS = "source string, loaded_at timestamp, rows_loaded bigint, rows_rejected bigint"
# Part of a load time that names a partition, by its unit.
UNIT_FORMATS = {"hour": "%Y-%m-%d-%H", "day": "%Y-%m-%d", "month": "%Y-%m", "year": "%Y"}


def load_log(spark: SparkSession, table: str) -> DataFrame:
    """What was loaded into a table and when: (source, loaded_at, rows_loaded, rows_rejected)."""
    fs, path = file_system(spark, f"{table}/_loads")
    return with_session_timestamps(spark.read.schema(LOADS).parquet(f"{table}/_loads")) if fs.exists(path) else spark.createDataFrame([], LOADS)


def load_by_date(lines: DataFrame, table: str, service: str, year: int, month: int, loaded_at: dt.datetime, unit: str = "day") -> bool:
    """Add one month's files to ``table`` under the time of the load, cut to ``unit``; earlier loads stay untouched.

    A load writes its rows first and its line in the load log last.  One that the log already holds is passed over, and one that
    broke off before its line replaces what it had written.  Returns whether anything was loaded.
    """
    spark, schema = lines.sparkSession, FEED_SCHEMAS[service]
    if not load_log(spark, table).where((F.col("source") == service) & (F.col("loaded_at") == F.lit(loaded_at))).isEmpty():
        return False
    parsed = raw_csv.parse_lines(raw_csv.select_files(lines, service, year, month), schema)
    part = f"ingestion_{'date' if unit == 'day' else unit}={loaded_at.strftime(UNIT_FORMATS[unit])}/load={loaded_at:%Y%m%d%H%M%S}"
    raw_csv.valid_rows(parsed, schema).write.mode("overwrite").parquet(f"{table}/{part}")
    raw_csv.rejected_rows(parsed).write.mode("overwrite").parquet(f"{table}/_quarantine/{part}")
    count = lambda path: spark.read.parquet(path).count()
    done = [(service, loaded_at, count(f"{table}/{part}"), count(f"{table}/_quarantine/{part}"))]
    spark.createDataFrame(done, LOADS).write.mode("append").parquet(f"{table}/_loads")
    return True


def trips_by_ingestion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow files month by month, each on the first day of the next month, and read the table back."""
    lines, table = read_table(spark, data_dir, RAW_LINES), f"{work_dir(spark, 'lake')}/yellow_by_ingestion"
    for year, month in published_months(lines, ("yellow",)):
        load_by_date(lines, table, "yellow", year, month, dt.datetime(year + month // 12, month % 12 + 1, 1))
    columns = T.StructType([*FEED_SCHEMAS["yellow"].fields, T.StructField("ingestion_date", T.DateType())])
    return with_session_timestamps(spark.read.schema(columns).parquet(table)).select(*columns.names)


TRIPS_BY_INGESTION_DATE_SQL = f"""
SELECT {', '.join(f'"{f.name}"' for f in FEED_SCHEMAS['yellow'].fields)},
       CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS DATE) AS ingestion_date
FROM ({_parsed_lines_sql('yellow')}) WHERE valid
"""
