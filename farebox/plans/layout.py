"""Table layouts: plain, date-partitioned and vendor-clustered trip tables, other partition
schemes, re-clustering, partition expiry, external tables, deletes and the catalog listing.

Partitioned tables are written with a range shuffle on (partition column, cluster column): a day
that holds a large share of all rows is split across several tasks and files instead of landing in
one task, and every file covers a narrow, sorted vendor range, so Parquet min/max statistics let a
vendor filter skip files and row groups.  Range filters on the partition column prune folders
(``PartitionFilters`` in the plan); the reader adds that predicate itself when it is given
timestamps.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sinks.tables import table_location, write_table
from farebox.sources.tables import read_parquet, read_table
from farebox.session import work_dir

PARTITIONED_TABLE = "yellow_tripdata_partitioned"
CLUSTERED_TABLE = "yellow_tripdata_partitioned_clustered"
PLAIN_TABLE = "yellow_tripdata_non_partitioned"


def with_pickup_date(yellow: DataFrame, column: str = "tpep_pickup_datetime") -> DataFrame:
    return yellow.withColumn("pickup_date", F.to_date(column))


def spread_by_range(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges of ``keys``; a hash of the row comes last, so that a very frequent key is split over several tasks."""
    return df.repartitionByRange(*keys, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))


def write_date_partitioned(df: DataFrame, name: str, date_col: str, cluster_by: list[str] | None = None,
                           location: str | None = None, mode: str = "overwrite") -> DataFrame:
    """One folder per ``date_col`` value; rows inside each date sorted by ``cluster_by`` when given."""
    order = [date_col] + (cluster_by or [])
    return write_table(spread_by_range(df, order).sortWithinPartitions(*order), name, location=location, mode=mode,
                       partition_by=[date_col])


def build_trip_tables(yellow: DataFrame) -> dict[str, DataFrame]:
    """Materialise the plain, the date-partitioned and the partitioned-and-clustered yellow tables."""
    dated = with_pickup_date(yellow)
    plain = write_table(yellow, PLAIN_TABLE)
    partitioned = write_date_partitioned(dated, PARTITIONED_TABLE, "pickup_date")
    clustered = write_date_partitioned(dated, CLUSTERED_TABLE, "pickup_date", cluster_by=["VendorID"])
    return {"plain": plain, "partitioned": partitioned, "clustered": clustered}


def partitioned_clustered_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = build_trip_tables(read_table(spark, data_dir, "yellow_trips"))
    return tables["clustered"]


def _date_range(start: dt.date, end: dt.date):
    return (F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") <= F.lit(end))


def distinct_vendors(partitioned: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct vendors with pickups in [start, end] whole days; reads only those date folders."""
    return partitioned.where(_date_range(start, end)).select("VendorID").distinct()


def distinct_vendors_in_range(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2019, 6, 1),
                              end: dt.date = dt.date(2019, 6, 30)) -> DataFrame:
    dated = with_pickup_date(read_table(spark, data_dir, "yellow_trips"))
    return distinct_vendors(write_date_partitioned(dated, PARTITIONED_TABLE, "pickup_date"), start, end)


def vendor_trip_count(clustered: DataFrame, start: dt.date, end: dt.date, vendor: int) -> DataFrame:
    """Trips of one vendor over whole days [start, end]; date folders pruned, vendor pushed to Parquet."""
    return clustered.where(_date_range(start, end) & (F.col("VendorID") == vendor)).agg(
        F.count(F.lit(1)).alias("trips"))


def vendor_trip_count_in_range(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2019, 6, 1),
                               end: dt.date = dt.date(2020, 12, 31), vendor: int = 1) -> DataFrame:
    dated = with_pickup_date(read_table(spark, data_dir, "yellow_trips"))
    clustered = write_date_partitioned(dated, CLUSTERED_TABLE, "pickup_date", cluster_by=["VendorID"])
    return vendor_trip_count(clustered, start, end, vendor)


def partition_counts(partitioned: DataFrame, table_name: str = PARTITIONED_TABLE) -> DataFrame:
    """Rows per date partition, largest first (only row counts are read, no data columns)."""
    return partitioned.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(table_name).alias("table_name"), F.date_format("pickup_date", "yyyyMMdd").alias("partition_id"),
        "total_rows").orderBy(F.col("total_rows").desc(), F.col("partition_id"))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = with_pickup_date(read_table(spark, data_dir, "yellow_trips"))
    return partition_counts(write_date_partitioned(dated, PARTITIONED_TABLE, "pickup_date"))


# ---------------------------------------------------------------------------------------------
# For-hire table partitioned by dropoff date and clustered by base
# ---------------------------------------------------------------------------------------------

def base_trips_between(fhv: DataFrame, bases: list[str], start: dt.date, end: dt.date,
                       date_col: str | None = None) -> DataFrame:
    """Trips from ``bases`` whose dropoff lies in [start 00:00:00, end 00:00:00] (literal bounds).

    With ``date_col`` (a partition column holding the dropoff date) the same range is also stated on
    that column, so only the folders of those dates are listed and read.
    """
    lo, hi = dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time())
    cond = F.col("dropoff_datetime").between(F.lit(lo), F.lit(hi)) & F.col("dispatching_base_num").isin(*bases)
    if date_col:
        cond = cond & F.col(date_col).between(F.lit(start), F.lit(end))
    return fhv.where(cond).agg(F.count(F.lit(1)).alias("trips"))


def fhv_base_trips_in_range(spark: SparkSession, data_dir: str, bases: tuple[str, ...] = ("B93127",),
                            start: dt.date = dt.date(2019, 1, 1), end: dt.date = dt.date(2019, 3, 31)) -> DataFrame:
    fhv = read_table(spark, data_dir, "fhv_trips")
    plain = write_table(fhv, "fhv_tripdata_non_partitioned")
    part = write_date_partitioned(fhv.withColumn("dropoff_date", F.to_date("dropoff_datetime")),
                                  "fhv_tripdata_partitioned_clustered", "dropoff_date",
                                  cluster_by=["dispatching_base_num"])
    a = base_trips_between(plain, list(bases), start, end).first()["trips"]
    b = base_trips_between(part, list(bases), start, end, date_col="dropoff_date")
    if b.first()["trips"] != a:
        raise RuntimeError("plain and partitioned for-hire tables disagree")
    return b


# ---------------------------------------------------------------------------------------------
# Other partition schemes
# ---------------------------------------------------------------------------------------------

UNPARTITIONED = "__UNPARTITIONED__"
NULL_PARTITION = "__NULL__"


def partition_value(scheme: str, ts_col: str = "tpep_pickup_datetime", id_col: str = "PULocationID",
                    start: int = 1, end: int = 266, interval: int = 10):
    """Partition value of a row under a scheme: 'hour', 'day', 'month', 'year' or 'zone_range'.

    'zone_range' is integer-range partitioning: ranges of ``interval`` ids from ``start`` with the last
    range closed at ``end`` (exclusive); ids outside fall in '__UNPARTITIONED__', null in '__NULL__'.
    """
    fmt = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy"}
    if scheme in fmt:
        return F.coalesce(F.date_format(F.col(ts_col), fmt[scheme]), F.lit(NULL_PARTITION))
    if scheme == "zone_range":
        i = F.col(id_col)
        last_start = start + ((end - 1 - start) // interval) * interval
        bucket = F.least(F.lit(start) + F.floor((i - start) / interval).cast("int") * interval, F.lit(last_start))
        return (F.when(i.isNull(), F.lit(NULL_PARTITION))
                .when((i < start) | (i >= end), F.lit(UNPARTITIONED))
                .otherwise(bucket.cast("string")))
    raise ValueError(f"unknown partition scheme {scheme!r}")


def write_layout(df: DataFrame, scheme: str, location: str) -> DataFrame:
    """Write ``df`` with one folder per partition value of ``scheme`` and read it back."""
    laid = df.withColumn("partition_value", partition_value(scheme))
    spread_by_range(laid, ["partition_value"]).write.mode("overwrite").partitionBy("partition_value") \
        .parquet(location)
    return read_parquet(df.sparkSession, location).withColumn("partition_value", F.col("partition_value").cast("string"))


def layout_counts(spark: SparkSession, yellow: DataFrame, schemes: tuple[str, ...] = ("month", "zone_range")) -> DataFrame:
    root = work_dir(spark, "layouts")
    parts = []
    for scheme in schemes:
        laid = write_layout(yellow, scheme, f"{root}/{scheme}")
        parts.append(laid.groupBy("partition_value").agg(F.count(F.lit(1)).alias("total_rows"))
                     .select(F.lit(scheme).alias("scheme"), "partition_value", "total_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alternative_partition_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_counts(spark, read_table(spark, data_dir, "yellow_trips"))


# ---------------------------------------------------------------------------------------------
# Re-clustering after appends, and partition expiry
# ---------------------------------------------------------------------------------------------

def _partition_values(spark: SparkSession, table: str) -> list[str]:
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def append_unsorted(table: DataFrame | None, rows: DataFrame, name: str) -> list[str]:
    """Append ``rows`` to a date-partitioned table as they come; return the date partitions touched."""
    touched = [str(r[0]) for r in rows.select("pickup_date").distinct().collect()]
    write_table(rows, name, mode="append", partition_by=["pickup_date"])
    return touched


def recluster(spark: SparkSession, name: str, partitions: list[str], cluster_by: list[str],
              staging_root: str | None = None) -> None:
    """Rewrite the given date partitions with rows sorted by ``cluster_by`` (nulls first).

    Each partition's sorted copy is written to a new folder first; then the catalog entry of that
    partition is pointed at the new folder in one metadata update, so readers see either the old or
    the new files and never a partition with missing rows.
    """
    if not partitions:
        return
    staging_root = staging_root or work_dir(spark, "recluster", name)
    table = spark.table(name)
    chosen = table.where(F.col("pickup_date").isin(*partitions))
    run = uuid.uuid4().hex[:8]
    target = f"{staging_root}/{run}"
    spread_by_range(chosen, ["pickup_date", *cluster_by]).sortWithinPartitions("pickup_date", *cluster_by) \
        .write.mode("errorifexists").partitionBy("pickup_date").parquet(target)
    for value in partitions:
        spark.sql(f"ALTER TABLE {name} PARTITION (pickup_date = '{value}') "
                  f"SET LOCATION '{target}/pickup_date={value}'")
    spark.catalog.refreshTable(name)


def recluster_partitions(spark: SparkSession, data_dir: str, split: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    name = "yellow_tripdata_reclustered"
    dated = with_pickup_date(read_table(spark, data_dir, "yellow_trips"))
    older = dated.where(F.col("tpep_pickup_datetime") < F.lit(split))
    newer = dated.where(~(F.col("tpep_pickup_datetime") < F.lit(split)))
    table = write_date_partitioned(older, name, "pickup_date", cluster_by=["VendorID"])
    touched = append_unsorted(table, newer, name)
    recluster(spark, name, touched, ["VendorID"])
    return spark.table(name)


def expire_partitions(spark: SparkSession, name: str, as_of: dt.date, retention_days: int) -> list[str]:
    """Drop whole date partitions older than ``as_of - retention_days``; return the dropped values."""
    floor = as_of - dt.timedelta(days=retention_days)
    old = []
    for value in _partition_values(spark, name):
        if value == "__HIVE_DEFAULT_PARTITION__":
            continue
        if dt.date.fromisoformat(value) < floor:
            old.append(value)
    for i in range(0, len(old), 500):
        specs = ", ".join(f"PARTITION (pickup_date = '{v}')" for v in old[i:i + 500])
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    return old


def partition_expiry(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2021, 6, 30),
                     retention_days: int = 30) -> DataFrame:
    name = "yellow_tripdata_expiring"
    dated = with_pickup_date(read_table(spark, data_dir, "yellow_trips"))
    write_date_partitioned(dated, name, "pickup_date")
    expire_partitions(spark, name, as_of, retention_days)
    return spark.table(name)


# ---------------------------------------------------------------------------------------------
# External tables, deletes and the catalog listing
# ---------------------------------------------------------------------------------------------

def define_external_table(spark: SparkSession, name: str, locations: list[str], fmt: str = "parquet",
                          partitioned: bool = False) -> DataFrame:
    """Name files as a table without copying them.

    One location becomes a catalog table (``CREATE TABLE ... LOCATION``); partitioned folders get their
    partitions registered at once.  Several locations or globs become a view over one scan of them.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    if len(locations) == 1 and not any(ch in locations[0] for ch in "*?[{"):
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{locations[0]}'")
        if partitioned:
            spark.catalog.recoverPartitions(name)
        return spark.table(name)
    from farebox.sources.tables import with_session_timestamps
    with_session_timestamps(spark.read.format(fmt).load(locations)).createOrReplaceTempView(name)
    return spark.table(name)


def external_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from farebox.sources.tables import table_path, with_session_timestamps
    return with_session_timestamps(define_external_table(spark, "external_yellow_tripdata",
                                                         [table_path(data_dir, "yellow_trips")]))


def delete_rows(spark: SparkSession, name: str, predicate: str) -> DataFrame:
    """Delete rows matching ``predicate``: keep rows where it is false or unknown, write them to a new
    location and repoint the table there (the rewrite replaces the table's files as a whole)."""
    kept = spark.table(name).where(f"NOT coalesce(({predicate}), false)")
    new_location = f"{table_location(spark, name)}/data"
    kept.write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def zone_delete(spark: SparkSession, data_dir: str, location_id: int = 142) -> DataFrame:
    zones = write_table(read_table(spark, data_dir, "taxi_zones"), "zones")
    del zones
    return delete_rows(spark, "zones", f"LocationID = {int(location_id)}")


def catalog_listing(spark: SparkSession, exclude: tuple[str, ...] = ("information_schema", "sys"),
                    with_row_counts: bool = True) -> DataFrame:
    """User tables and their columns: one row per (database, table, column) with its type, and each
    table's row count (a count over the table, which Parquet answers from file footers).

    Names and types come from the catalog's metadata; temporary views are left out.
    """
    rows = []
    for db in spark.catalog.listDatabases():
        if db.name.lower() in exclude:
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary:
                continue
            n = spark.table(f"`{db.name}`.`{t.name}`").count() if with_row_counts else None
            for i, c in enumerate(spark.catalog.listColumns(t.name, db.name)):
                rows.append((db.name, t.name, t.tableType, i + 1, c.name, c.dataType, bool(c.isPartition), n))
    schema = ("database string, table_name string, table_type string, ordinal int, column_name string, "
              "data_type string, is_partition boolean, table_rows bigint")
    return spark.createDataFrame(rows, schema)


def table_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and describe the user's tables, after registering those trip and zone tables of a data folder
    whose names are still free as external tables.  Tables that exist stay as they are."""
    from farebox.sources.tables import table_path
    for name in ("yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips", "taxi_zones"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{table_path(data_dir, name)}'")
    return catalog_listing(spark)


# DuckDB statements of the layout jobs over the raw tables.

DATED_YELLOW_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"

PARTITION_ROW_COUNTS_SQL = """
SELECT 'yellow_tripdata_partitioned' AS table_name, strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC, partition_id
"""

DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""

VENDOR_TRIP_COUNT_IN_RANGE_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31' AND VendorID = 1
"""

FHV_BASE_TRIPS_IN_RANGE_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE dropoff_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
  AND dispatching_base_num IN ('B93127')
"""

ALTERNATIVE_LAYOUTS_SQL = """
SELECT 'month' AS scheme, coalesce(strftime(tpep_pickup_datetime, '%Y%m'), '__NULL__') AS partition_value,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'zone_range', CASE WHEN PULocationID IS NULL THEN '__NULL__'
                          WHEN PULocationID < 1 OR PULocationID >= 266 THEN '__UNPARTITIONED__'
                          ELSE CAST(least(1 + ((PULocationID - 1) // 10) * 10, 261) AS VARCHAR) END,
       count(*)
FROM yellow_trips GROUP BY 2
"""

PARTITION_EXPIRY_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) >= DATE '2021-06-30' - INTERVAL 30 DAY
"""

ZONE_DELETE_SQL = "SELECT * FROM taxi_zones WHERE NOT coalesce(LocationID = 142, false)"


# ---------------------------------------------------------------------------------------------
# Scan footprint of the layouts
# ---------------------------------------------------------------------------------------------

def _file_bytes(spark: SparkSession, files: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def scan_footprint(queries: dict[str, DataFrame]) -> DataFrame:
    """Files and bytes each query's scans select after partition pruning (from the planned file lists)."""
    spark = next(iter(queries.values())).sparkSession
    rows = []
    for name, q in queries.items():
        files = q.inputFiles()
        rows.append((name, len(files), _file_bytes(spark, files)))
    return spark.createDataFrame(rows, "layout string, files bigint, bytes bigint")


def partition_scan_footprint(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2019, 6, 1),
                             end: dt.date = dt.date(2019, 6, 30)) -> DataFrame:
    """Files and bytes read by 'distinct vendors in June 2019' from the plain, the date-partitioned and the
    clustered table, and by the one-vendor count from the clustered table."""
    tables = build_trip_tables(read_table(spark, data_dir, "yellow_trips"))
    lo, hi = dt.datetime.combine(start, dt.time()), dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    plain = tables["plain"].where((F.col("tpep_pickup_datetime") >= F.lit(lo)) & (F.col("tpep_pickup_datetime") < F.lit(hi))) \
        .select("VendorID").distinct()
    return scan_footprint({
        "plain": plain,
        "partitioned": distinct_vendors(tables["partitioned"], start, end),
        "partitioned_clustered": distinct_vendors(tables["clustered"], start, end),
    })
