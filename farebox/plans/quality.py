"""Data checks: a check is a query that yields the failing records.

Declared checks (``unique``, ``not_null``, ``accepted_values``, ``relationships``) and user-written
checks share one result shape: failure count, severity and status.  All row checks of a model are
counted in one pass over it; uniqueness needs a grouping of its own.

A submitted run saves its results and then fails if an error-severity check failed:

    python -m farebox.plans.quality --data DIR --output DIR
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import sized_broadcast
from farebox.plans.staging import stage_trips
from farebox.plans.warehouse import (DataCheckError, dim_zones, fact_trips, monthly_zone_revenue, zone_seed)
from farebox.session import builder, work_dir
from farebox.sinks.tables import materialize
from farebox.sources.tables import read_table

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


# ---------------------------------------------------------------------------------------------
# Failing records of each check type
# ---------------------------------------------------------------------------------------------

def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-null values occurring more than once, with how often."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") > 1) \
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"), "occurrences")


def not_null_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row: the number of rows whose column is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures")


def accepted_values_failures(df: DataFrame, model: str, column: str, values=ACCEPTED_PAYMENT_TYPES) -> DataFrame:
    """Non-null values outside the accepted list, with their row counts.  Nulls pass."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit(model).alias("model"), "value", "failures")


def relationship_failures(df: DataFrame, model: str, column: str, parent: DataFrame, parent_field: str) -> DataFrame:
    """Non-null values with no equal ``parent_field`` in ``parent`` (a left anti join), with row counts."""
    ids = sized_broadcast(parent.select(F.col(parent_field).alias("_parent_id")).distinct())
    orphans = df.where(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("_parent_id"), "left_anti")
    return orphans.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "failures")


# ---------------------------------------------------------------------------------------------
# Suites
# ---------------------------------------------------------------------------------------------

@dataclass
class Check:
    """A declared or user-written check over a model.

    A user-written check is a ``condition`` that holds for failing rows of the model, or a query ``failing`` that yields
    the failing records.
    """
    test: str
    model: str
    column: str | None
    severity: str = "warn"
    params: dict = field(default_factory=dict)
    failing: DataFrame | None = None
    name: str | None = None
    condition: Column | None = None

    @property
    def check_name(self) -> str:
        return self.name or "_".join(p for p in (self.test, self.model, self.column) if p)


def _with_row_failures(df: DataFrame, checks: list[Check], models: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    """The model with what its row checks need, and per check the condition that a failing row meets."""
    failed = []
    for i, c in enumerate(checks):
        value = F.col(c.column) if c.column else None
        if c.test == "not_null":
            failed.append(value.isNull())
        elif c.test == "accepted_values":
            failed.append(~value.isin(*c.params.get("values", ACCEPTED_PAYMENT_TYPES)))
        elif c.test == "relationships":
            parent = models[c.params["to"]].select(F.col(c.params["field"]).alias(f"_parent_{i}")).distinct()
            df = df.join(sized_broadcast(parent), value == F.col(f"_parent_{i}"), "left")
            failed.append(value.isNotNull() & F.col(f"_parent_{i}").isNull())
        elif c.condition is not None:
            failed.append(c.condition)
        else:
            raise ValueError(f"unknown check type {c.test!r}")
    return df, failed


def failure_counts(checks: list[Check], models: dict[str, DataFrame]) -> DataFrame:
    """(position, failures) of every check, by its place in ``checks``."""
    parts, by_model = [], {}
    for i, c in enumerate(checks):
        if c.failing is not None:
            parts.append(c.failing.agg(F.count("*").alias("failures")).select(F.lit(i).alias("position"), "failures"))
        elif c.test == "unique":
            parts.append(unique_failures(models[c.model], c.model, c.column).agg(F.count("*").alias("failures"))
                         .select(F.lit(i).alias("position"), "failures"))
        else:
            by_model.setdefault(c.model, []).append(i)
    for model, places in by_model.items():
        rows, failed = _with_row_failures(models[model], [checks[i] for i in places], models)
        counts = rows.agg(*[F.count_if(f).alias(f"_{i}") for i, f in zip(places, failed, strict=True)])
        listed = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"_{i}").alias("failures")) for i in places])
        parts.append(counts.select(F.inline(listed)))
    return _union(parts)


def run_checks(checks: list[Check], models: dict[str, DataFrame]) -> DataFrame:
    """Failure count, severity and status ('pass' or the severity) per check, as one DataFrame."""
    about = [F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.model).alias("model"), F.lit(c.column).cast("string").alias("column_name"),
                      F.lit(c.severity).alias("severity")) for c in checks]
    return failure_counts(checks, models).select(F.get(F.array(*about), "position").alias("c"), "failures") \
        .select("c.*", F.col("failures").cast("long").alias("failures")) \
        .withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def enforce(results: DataFrame) -> DataFrame:
    """Raise ``DataCheckError`` when an error-severity check failed or a source is stale; otherwise return the results."""
    name = "check_name" if "check_name" in results.columns else "source"
    bad = [r[name] for r in results.where(F.col("status") == "error").select(name).collect()]
    if bad:
        raise DataCheckError(f"error-severity checks failed: {', '.join(bad)}")
    return results


def declared_checks() -> list[Check]:
    """The eleven checks declared on the staging models and the mart."""
    checks = []
    for model in ("stg_green_tripdata", "stg_yellow_tripdata"):
        dropoff_severity = "error" if model == "stg_green_tripdata" else "warn"
        checks += [
            Check("unique", model, "tripid", "warn"),
            Check("not_null", model, "tripid", "warn"),
            Check("relationships", model, "pickup_locationid", "warn", {"to": "taxi_zone_lookup", "field": "locationid"}),
            Check("relationships", model, "dropoff_locationid", dropoff_severity,
                  {"to": "taxi_zone_lookup", "field": "locationid"}),
            Check("accepted_values", model, "payment_type", "warn", {"values": ACCEPTED_PAYMENT_TYPES}),
        ]
    checks.append(Check("not_null", "dm_monthly_zone_revenue", "revenue_monthly_total_amount", "error"))
    return checks


def warehouse_models(spark: SparkSession, data_dir: str, materialized: bool = True) -> dict[str, DataFrame]:
    """The staging models, the raw seed and the mart over a data folder.

    With ``materialized`` the staged models are written once to the shared work folder, so the
    checks that read them share one deduplication instead of repeating it per check.
    """
    seed = zone_seed(read_table(spark, data_dir, "taxi_zones"))
    green = stage_trips(read_table(spark, data_dir, "green_trips"), "green")
    yellow = stage_trips(read_table(spark, data_dir, "yellow_trips"), "yellow")
    if materialized:
        green, yellow = materialize(green, "stg_green_tripdata"), materialize(yellow, "stg_yellow_tripdata")
    mart = monthly_zone_revenue(fact_trips(green, yellow, dim_zones(seed)))
    return {"taxi_zone_lookup": seed, "stg_green_tripdata": green, "stg_yellow_tripdata": yellow,
            "dm_monthly_zone_revenue": mart}


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------

def _staging(spark: SparkSession, data_dir: str, materialized: bool = False) -> dict[str, DataFrame]:
    staged = {"stg_green_tripdata": stage_trips(read_table(spark, data_dir, "green_trips"), "green"),
              "stg_yellow_tripdata": stage_trips(read_table(spark, data_dir, "yellow_trips"), "yellow")}
    return {m: materialize(df, m) for m, df in staged.items()} if materialized else staged


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, data_dir: str, column: str = "tripid") -> DataFrame:
    return _union([unique_failures(df, m, column) for m, df in _staging(spark, data_dir).items()])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    models = warehouse_models(spark, data_dir)
    return _union([
        not_null_failures(models["stg_green_tripdata"], "stg_green_tripdata", "tripid"),
        not_null_failures(models["stg_yellow_tripdata"], "stg_yellow_tripdata", "tripid"),
        not_null_failures(models["dm_monthly_zone_revenue"], "dm_monthly_zone_revenue", "revenue_monthly_total_amount"),
    ])


def check_accepted_values(spark: SparkSession, data_dir: str, values=ACCEPTED_PAYMENT_TYPES) -> DataFrame:
    return _union([accepted_values_failures(df, m, "payment_type", values) for m, df in _staging(spark, data_dir).items()])


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    seed = zone_seed(read_table(spark, data_dir, "taxi_zones"))
    return _union([relationship_failures(df, m, c, seed, "locationid")
                   for m, df in _staging(spark, data_dir, materialized=True).items()
                   for c in ("pickup_locationid", "dropoff_locationid")])


def save_results(results: DataFrame, output: str) -> DataFrame:
    """Write the results to ``output`` and return them as written, so the checks run once."""
    results.coalesce(1).write.mode("overwrite").parquet(output)
    return results.sparkSession.read.schema(results.schema).parquet(output)


def check_suite(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All eleven declared checks with failure counts and statuses, saved before they are returned (see ``enforce`` to
    fail a run)."""
    return save_results(run_checks(declared_checks(), warehouse_models(spark, data_dir)),
                        output or f"{work_dir(spark, 'checks')}/results")


def trip_checks(model: str, pickup: str, dropoff: str) -> list[Check]:
    """User-written checks of a raw feed: trips that end before they start, and negative totals that are no refund."""
    refund = F.coalesce(F.col("payment_type").isin(3, 4), F.lit(False))
    rules = {"dropoff_before_pickup": F.col(dropoff) < F.col(pickup), "negative_total_outside_refunds": (F.col("total_amount") < 0) & ~refund}
    return [Check("custom", model, None, "error", name=f"{rule}_{model}", condition=failing) for rule, failing in rules.items()]


def check_suite_with_custom_checks(spark: SparkSession, data_dir: str, output: str | None = None, further: tuple[Check, ...] = ()) -> DataFrame:
    """The declared checks, the user-written ones on both raw feeds, and ``further`` ones, in one table that is saved first."""
    models = warehouse_models(spark, data_dir) | {m: read_table(spark, data_dir, m) for m in ("green_trips", "yellow_trips")}
    checks = [*declared_checks(), *trip_checks("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
              *trip_checks("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"), *further]
    return save_results(run_checks(checks, models), output or f"{work_dir(spark, 'checks')}/results")


def dropoff_before_pickup(stg: DataFrame) -> DataFrame:
    """A user-written check: staged trips that end before they start."""
    return stg.where(F.col("dropoff_datetime") < F.col("pickup_datetime"))


def custom_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared checks plus a user-written one (trips ending before they start, severity warn)."""
    models = warehouse_models(spark, data_dir)
    custom = Check("custom", "stg_yellow_tripdata", None, "warn", name="dropoff_before_pickup_stg_yellow_tripdata",
                   failing=dropoff_before_pickup(models["stg_yellow_tripdata"]))
    return run_checks(declared_checks() + [custom], models)


# ---------------------------------------------------------------------------------------------
# Cleaning rules and their audit
# ---------------------------------------------------------------------------------------------

def drop_empty(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Remove rows with passenger count 0; rows with a null count stay (null-safe comparison)."""
    return df.where(~F.col(column).eqNullSafe(0))


def fill_null(df: DataFrame, column: str = "passenger_count", value: int = 0) -> DataFrame:
    """Replace a null passenger count by 0."""
    return df.fillna({column: value})


def _profile(df: DataFrame, cleaning: str, stage: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(column) == 0).alias("zero_passengers"),
                  F.count_if(F.col(column).isNull()).alias("null_passengers")) \
        .select(F.lit(cleaning).alias("cleaning"), F.lit(stage).alias("stage"), "rows", "zero_passengers",
                "null_passengers")


def cleaning_profile(raw: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Rows, zero and null counts before and after each cleaning rule.

    The 'before' profile is shared, and each rule is applied to the same scan, so Spark reads the
    column once per branch and aggregates without a shuffle of rows.
    """
    only = raw.select(column)
    before = _profile(only, "_", "before", column)
    parts = []
    for name, rule in (("drop_empty", drop_empty), ("fill_null", fill_null)):
        parts.append(before.withColumn("cleaning", F.lit(name)))
        parts.append(_profile(rule(only, column), name, "after", column))
    return _union(parts)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_profile(read_table(spark, data_dir, "yellow_trips"))


# ---------------------------------------------------------------------------------------------
# Source freshness
# ---------------------------------------------------------------------------------------------

def freshness(sources: dict[str, tuple[DataFrame, str]], as_of: dt.datetime | None = None,
              error_after_hours: float = 6.0) -> DataFrame:
    """Newest load time per source against a check time; status 'error' when older than the limit.

    ``sources`` maps a name to (frame, loaded-at column).  ``as_of`` defaults to the current time.
    """
    checked = F.lit(as_of) if as_of else F.current_timestamp()
    parts = []
    for name, (df, col) in sources.items():
        parts.append(df.agg(F.max(col).alias("max_loaded_at")).select(
            F.lit(name).alias("source"), F.lit(col).alias("loaded_at_field"), "max_loaded_at",
            checked.cast("timestamp").alias("checked_at")))
    out = _union(parts).withColumn(
        "age_hours", (F.unix_timestamp("checked_at") - F.unix_timestamp("max_loaded_at")) / 3600.0)
    return out.withColumn("status", F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > error_after_hours),
                                           F.lit("error")).otherwise(F.lit("pass")))


def freshness_of_loads(loads: DataFrame, as_of: dt.datetime | None = None, error_after_hours: float = 6.0) -> DataFrame:
    """Freshness of every source in a load log (source, loaded_at, ...), as ``plans.downloads`` keeps one."""
    checked = F.lit(as_of) if as_of else F.current_timestamp()
    age = (F.unix_timestamp("checked_at") - F.unix_timestamp("max_loaded_at")) / 3600.0
    return loads.groupBy("source").agg(F.max("loaded_at").alias("max_loaded_at")) \
        .select("source", F.lit("loaded_at").alias("loaded_at_field"), "max_loaded_at", checked.cast("timestamp").alias("checked_at")) \
        .withColumn("age_hours", age).withColumn("status", F.when(F.col("age_hours") > error_after_hours, "error").otherwise("pass"))


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness of the green and yellow sources by the newest pickup time they hold."""
    return freshness({
        "green_tripdata": (read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime"),
        "yellow_tripdata": (read_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime"),
    }, as_of)


# DuckDB statements of the check jobs over the raw tables (staging as in the warehouse statements).

def _staged_sql():
    from farebox.plans.warehouse import MONTHLY_ZONE_REVENUE_SQL, STG_GREEN_TRIPDATA_SQL, STG_YELLOW_TRIPDATA_SQL
    return STG_GREEN_TRIPDATA_SQL, STG_YELLOW_TRIPDATA_SQL, MONTHLY_ZONE_REVENUE_SQL


_G, _Y, _MART = _staged_sql()

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT 'stg_green_tripdata' AS model, payment_type AS value, count(*) AS failures FROM ({_G})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2
UNION ALL
SELECT 'stg_yellow_tripdata', payment_type, count(*) FROM ({_Y})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2
"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH s AS (SELECT 'stg_green_tripdata' AS model, * FROM ({_G}) UNION ALL SELECT 'stg_yellow_tripdata', * FROM ({_Y})),
c AS (
  SELECT model, 'pickup_locationid' AS column_name, pickup_locationid AS value FROM s
  UNION ALL SELECT model, 'dropoff_locationid', dropoff_locationid FROM s
)
SELECT model, column_name, value, count(*) AS failures FROM c
WHERE value IS NOT NULL AND value NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
"""

CHECK_UNIQUE_SQL = f"""
SELECT 'stg_green_tripdata' AS model, 'tripid' AS column_name, tripid AS value, count(*) AS occurrences
FROM ({_G}) WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1
UNION ALL
SELECT 'stg_yellow_tripdata', 'tripid', tripid, count(*) FROM ({_Y}) WHERE tripid IS NOT NULL
GROUP BY tripid HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"""
SELECT 'stg_green_tripdata' AS model, 'tripid' AS column_name, count(*) FILTER (WHERE tripid IS NULL) AS failures
FROM ({_G})
UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', count(*) FILTER (WHERE tripid IS NULL) FROM ({_Y})
UNION ALL SELECT 'dm_monthly_zone_revenue', 'revenue_monthly_total_amount',
                 count(*) FILTER (WHERE revenue_monthly_total_amount IS NULL) FROM ({_MART})
"""

CLEANING_AUDIT_SQL = """
WITH b AS (SELECT count(*) AS r, count(*) FILTER (WHERE passenger_count = 0) AS z,
                  count(*) FILTER (WHERE passenger_count IS NULL) AS n FROM yellow_trips)
SELECT 'drop_empty' AS cleaning, 'before' AS stage, r AS rows, z AS zero_passengers, n AS null_passengers FROM b
UNION ALL SELECT 'drop_empty', 'after', r - z, 0, n FROM b
UNION ALL SELECT 'fill_null', 'before', r, z, n FROM b
UNION ALL SELECT 'fill_null', 'after', r, z + n, 0 FROM b
"""


_DECLARED_SQL = " UNION ALL ".join(f"""
SELECT 'unique_{m}_tripid' AS check_name, '{m}' AS model, 'tripid' AS column_name, 'warn' AS severity,
       (SELECT count(*) FROM (SELECT tripid FROM ({sql}) WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null_{m}_tripid', '{m}', 'tripid', 'warn', (SELECT count(*) FROM ({sql}) WHERE tripid IS NULL)
UNION ALL SELECT 'relationships_{m}_pickup_locationid', '{m}', 'pickup_locationid', 'warn',
       (SELECT count(*) FROM ({sql}) WHERE pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones))
UNION ALL SELECT 'relationships_{m}_dropoff_locationid', '{m}', 'dropoff_locationid', '{severity}',
       (SELECT count(*) FROM ({sql}) WHERE dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones))
UNION ALL SELECT 'accepted_values_{m}_payment_type', '{m}', 'payment_type', 'warn',
       (SELECT count(*) FROM ({sql}) WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6))
""" for m, sql, severity in (("stg_green_tripdata", _G, "error"), ("stg_yellow_tripdata", _Y, "warn"))) + f"""
UNION ALL SELECT 'not_null_dm_monthly_zone_revenue_revenue_monthly_total_amount', 'dm_monthly_zone_revenue',
       'revenue_monthly_total_amount', 'error', (SELECT count(*) FROM ({_MART}) WHERE revenue_monthly_total_amount IS NULL)
"""

_CUSTOM_SQL = " UNION ALL ".join(f"""
SELECT 'dropoff_before_pickup_{t}', '{t}', NULL, 'error', (SELECT count(*) FROM {t} WHERE {p}_dropoff_datetime < {p}_pickup_datetime)
UNION ALL SELECT 'negative_total_outside_refunds_{t}', '{t}', NULL, 'error',
       (SELECT count(*) FROM {t} WHERE total_amount < 0 AND (payment_type IS NULL OR payment_type NOT IN (3, 4)))
""" for t, p in (("green_trips", "lpep"), ("yellow_trips", "tpep")))

CHECK_SUITE_SQL = f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM ({_DECLARED_SQL})"
CHECK_SUITE_WITH_CUSTOM_CHECKS_SQL = f"""
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM ({_DECLARED_SQL} UNION ALL {_CUSTOM_SQL})
"""


def main(args: list[str] | None = None) -> None:
    """Run the checks as a submitted job: save the results, then fail if an error-severity check failed."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder with the raw tables")
    parser.add_argument("--output", required=True, help="folder for the table of results")
    chosen = parser.parse_args(args)
    enforce(check_suite_with_custom_checks(builder("data checks").getOrCreate(), chosen.data, chosen.output))


if __name__ == "__main__":
    main()
