"""Database loads and extracts over JDBC.

``load_table`` recreates the target empty and then appends, in insert batches of ``batch_size`` rows
per task, the way a chunked loader replaces a table.  ``read_query`` runs a query on the database
and returns its result as a DataFrame, optionally split into parallel range reads.
The JDBC driver for the target database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` with the rows of ``df``: create it empty from the schema, then append."""
    props = dict(properties or {})
    df.limit(0).write.mode("overwrite").options(**props).jdbc(url, table)
    df.write.mode("append").option("batchsize", batch_size).options(**props).jdbc(url, table)


def read_query(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of ``query`` (or the whole ``table``) as a DataFrame.

    With ``partition_column`` and bounds, the table is read as ``num_partitions`` parallel range scans.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
        if partition_column:
            reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound) \
                .option("upperBound", upper_bound).option("numPartitions", num_partitions)
    return reader.load()


def list_user_tables(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """User tables of a database from its standard information schema, without system schemas."""
    q = ("SELECT table_schema, table_name FROM information_schema.tables "
         "WHERE table_schema NOT IN ('pg_catalog', 'information_schema')")
    return read_query(spark, url, query=q, properties=properties)
