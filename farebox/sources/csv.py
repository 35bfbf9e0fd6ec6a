"""CSV downloads read with Spark's CSV source: typed, untyped, inferred, and seed files.

These are the direct file scans (one task per file split, gzip files read whole); the strict
line-by-line validation with quarantine lives in ``farebox.sources.raw_csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import configure
from farebox.sources.tables import with_session_timestamps

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_typed_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """Header CSV (plain or ``.csv.gz``) bound by position to a declared schema; bad values become null."""
    configure(spark)
    return spark.read.schema(schema).option("header", True).option("timestampFormat", timestamp_format) \
        .option("mode", "PERMISSIVE").csv(paths)


def read_untyped_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Header CSV with every column read as text."""
    return spark.read.option("header", True).csv(paths)


def infer_csv(spark: SparkSession, paths: str | list[str], sampling_ratio: float = 1.0) -> tuple[DataFrame, str]:
    """Header CSV with types inferred from the data (or a sampled fraction of it); returns the frame and
    its column definitions as DDL text."""
    df = spark.read.option("header", True).option("inferSchema", True).option("samplingRatio", sampling_ratio) \
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(paths)
    df = with_session_timestamps(df)
    return df, ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in df.schema.fields)


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None,
              rename: dict[str, str] | None = None) -> DataFrame:
    """A small seed file read as text, renamed and cast by explicit column types.

    Text such as 'NV' or 'N/A' stays text unless a type says otherwise; an empty field is null.
    """
    df = read_untyped_csv(spark, path)
    if rename:
        df = df.withColumnsRenamed(rename)
    types = column_types or {}
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns])


def period_key(service: Column | str, year: Column | int, month: Column | int) -> Column:
    """'{service}_tripdata_{yyyy}-{mm}' with a zero-padded month."""
    as_col = lambda v: v if isinstance(v, Column) else F.lit(v)
    return F.format_string("%s_tripdata_%04d-%02d", as_col(service), as_col(year), as_col(month))


def period_of_file(file_col: Column) -> Column:
    """(service, year, month) parsed back from a file name carrying a period key."""
    pattern = r"([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})"
    return F.struct(F.regexp_extract(file_col, pattern, 1).alias("service"),
                    F.regexp_extract(file_col, pattern, 2).try_cast("int").alias("year"),
                    F.regexp_extract(file_col, pattern, 3).try_cast("int").alias("month"))


def with_source_period(df: DataFrame) -> DataFrame:
    """Add the period of the file each row was read from (the scan's file path; null when it has none)."""
    return df.withColumn("_period", period_of_file(F.col("_metadata.file_path"))).select("*", "_period.*").drop("_period")
