"""Writers: catalog tables, Parquet folders and single-file reports.

Tables are registered in the session catalog with an explicit location, so the data lives in a
shared folder of the caller's choosing rather than in a machine-local warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.session import work_dir


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh shared location for a table's files."""
    return work_dir(spark, "tables", name)


def write_table(df: DataFrame, name: str, location: str | None = None, mode: str = "overwrite",
                partition_by: list[str] | None = None, sort_within: list[str] | None = None,
                repartition_by: list[str] | None = None, max_records_per_file: int | None = None) -> DataFrame:
    """Save ``df`` as catalog table ``name`` at ``location`` and return the table.

    ``overwrite`` replaces the table's content (full refresh); ``append`` adds to it.  The old table stays
    until the new one is written whole, so a failed write leaves it as it was.
    ``partition_by`` gives one folder per value; ``sort_within`` clusters rows inside each file.
    """
    spark = df.sparkSession
    appending = mode == "append" and spark.catalog.tableExists(name)
    if not appending:
        location = location or table_location(spark, name)
    out = df
    if repartition_by:
        out = out.repartition(*repartition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode).format("parquet")
    if not appending:
        writer = writer.option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if mode == "overwrite" and spark.catalog.tableExists(name):
        written = f"{name}_{uuid.uuid4().hex[:12]}"
        writer.saveAsTable(written)
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {written} RENAME TO {name}")
    else:
        writer.saveAsTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table (or view) from the catalog if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the shared work folder and read it back.

    Later steps then read column-pruned Parquet instead of recomputing the plan, the lineage is cut,
    and a lost executor costs a re-read rather than a recomputation.
    """
    path = f"{work_dir(df.sparkSession, 'intermediate', name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None,
                  files: int | None = None, partition_by: list[str] | None = None) -> None:
    """Parquet sink.  ``mode`` is 'overwrite', 'append' or 'errorifexists'; ``files`` evens the output
    into that many files with a round-robin shuffle (the aggregate before it stays parallel)."""
    out = df.repartition(files) if files else df
    writer = out.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_file(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a small report as exactly one Parquet file."""
    write_parquet(df, path, mode=mode, files=1)
