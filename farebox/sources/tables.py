"""Readers for the trip, zone and message tables stored as Parquet.

``read_table`` is the one entry point: it resolves ``<data_dir>/<name>.parquet`` (or any folder or
glob), and turns zone-less ``TIMESTAMP_NTZ`` columns into session ``TIMESTAMP`` so that the rest of
the library can truncate, watermark and take epoch seconds.  The cast sits above the scan, so
Catalyst still prunes columns and pushes filters on the other columns into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import configure


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table below a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def with_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``TIMESTAMP_NTZ`` column to ``TIMESTAMP`` (same wall clock under a UTC session)."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[
        F.col(f"`{f.name}`").cast(T.TimestampType()).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def read_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan over one or more paths or globs, optionally with an imposed schema."""
    configure(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return with_session_timestamps(reader.parquet(*paths))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table of a data folder."""
    return read_parquet(spark, table_path(data_dir, name))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")
