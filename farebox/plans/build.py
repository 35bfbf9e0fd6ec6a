"""Warehouse build in dependency order, and the incremental fact table.

The build materialises the seed, three staging views, the dimension, both facts and the mart,
each only after what it reads, then runs the declared checks.  Tables written earlier are read
back by later steps, so each table is computed once.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import quality
from farebox.plans.staging import expose_view, stage_fhv, stage_trips
from farebox.plans.warehouse import (dim_zones, fact_fhv_trips, fact_trips, monthly_zone_revenue,
                                     zone_seed)
from farebox.sinks.tables import write_table
from farebox.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class BuildResult:
    models: DataFrame
    checks: DataFrame
    failed: bool


def build_warehouse(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> BuildResult:
    """Build every relation in order and run the declared checks after the relation they test."""
    built: list[tuple[str, str, int]] = []

    def record(name: str, kind: str, df: DataFrame) -> DataFrame:
        built.append((name, kind, df.count()))
        return df

    seed = record("taxi_zone_lookup", "table",
                  write_table(zone_seed(read_table(spark, data_dir, "taxi_zones")), "taxi_zone_lookup"))
    green = record("stg_green_tripdata", "view",
                   expose_view(stage_trips(read_table(spark, data_dir, "green_trips"), "green"), "stg_green_tripdata"))
    yellow = record("stg_yellow_tripdata", "view",
                    expose_view(stage_trips(read_table(spark, data_dir, "yellow_trips"), "yellow"),
                                "stg_yellow_tripdata"))
    fhv = record("stg_fhv_tripdata", "view",
                 expose_view(stage_fhv(read_table(spark, data_dir, "fhv_trips")), "stg_fhv_tripdata"))
    dim = record("dim_zones", "table", write_table(dim_zones(seed), "dim_zones"))
    facts = record("fact_trips", "table", write_table(fact_trips(green, yellow, dim), "fact_trips"))
    record("fact_fhv_trips", "table", write_table(fact_fhv_trips(fhv, dim), "fact_fhv_trips"))
    mart = record("dm_monthly_zone_revenue", "table",
                  write_table(monthly_zone_revenue(facts), "dm_monthly_zone_revenue"))

    models = {"taxi_zone_lookup": seed, "stg_green_tripdata": green, "stg_yellow_tripdata": yellow,
              "dm_monthly_zone_revenue": mart}
    checks = write_table(quality.run_checks(quality.declared_checks(), models), "warehouse_check_results")
    failed = checks.where(F.col("status") == "error").limit(1).count() > 0
    if failed:
        log.error("warehouse build failed: an error-severity check failed")
        if fail_on_error:
            quality.enforce(checks)
    models_df = spark.createDataFrame(built, "model string, materialization string, rows bigint")
    return BuildResult(models_df, checks, failed)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per built relation with its materialisation and row count."""
    return build_warehouse(spark, data_dir).models


# ---------------------------------------------------------------------------------------------
# Incremental fact table
# ---------------------------------------------------------------------------------------------

def high_water_mark(table: DataFrame, column: str = "pickup_datetime"):
    return table.agg(F.max(column)).first()[0]


def append_new_facts(spark: SparkSession, name: str, candidates: DataFrame, column: str = "pickup_datetime") -> int:
    """Append the candidate rows later than the table's high-water mark; existing rows never change.

    Returns the number of appended rows (0 when nothing is newer).
    """
    mark = high_water_mark(spark.table(name), column)
    new = candidates if mark is None else candidates.where(F.col(column) > F.lit(mark))
    new = new.persist()
    n = new.count()
    if n:
        write_table(new, name, mode="append")
    new.unpersist()
    return n


def _facts_from(spark: SparkSession, data_dir: str, before: dt.datetime | None) -> DataFrame:
    def raw(name: str, col: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return df.where(F.col(col) < F.lit(before)) if before else df
    green = stage_trips(raw("green_trips", "lpep_pickup_datetime"), "green")
    yellow = stage_trips(raw("yellow_trips", "tpep_pickup_datetime"), "yellow")
    return fact_trips(green, yellow, dim_zones(zone_seed(read_table(spark, data_dir, "taxi_zones"))))


def incremental_fact_trips(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2021, 1, 1),
                           name: str = "fact_trips_incremental") -> DataFrame:
    """First run builds the facts before ``cutoff``; later runs append only newer trips."""
    write_table(_facts_from(spark, data_dir, cutoff), name)
    append_new_facts(spark, name, _facts_from(spark, data_dir, None))
    append_new_facts(spark, name, _facts_from(spark, data_dir, None))
    return spark.table(name)


def _incremental_sql() -> str:
    from farebox.plans.warehouse import FACT_TRIPS_SQL
    return f"""
WITH f AS ({FACT_TRIPS_SQL}),
first_run AS (SELECT * FROM ({FACT_TRIPS_SQL.replace("FROM green_trips WHERE", "FROM green_trips WHERE lpep_pickup_datetime < TIMESTAMP '2021-01-01' AND").replace("FROM yellow_trips WHERE", "FROM yellow_trips WHERE tpep_pickup_datetime < TIMESTAMP '2021-01-01' AND")}))
SELECT * FROM first_run
UNION ALL
SELECT * FROM f WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM first_run)
"""


# DuckDB statement of the table after the first (before the cutoff) and later incremental runs.
INCREMENTAL_FACT_TRIPS_SQL = _incremental_sql()
