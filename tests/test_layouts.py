"""Layout jobs: external tables see partitions at once, re-clustered files are sorted, expiry is idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.plans import layout
from farebox.sources.tables import read_table


def test_external_table_over_partitioned_folder(spark, sf0001):
    yellow = read_table(spark, sf0001, "yellow_trips")
    folder = os.path.join(tempfile.mkdtemp(prefix="ext-"), "by_vendor")
    yellow.where(F.col("VendorID").isNotNull()).write.partitionBy("VendorID").parquet(folder)
    table = layout.define_external_table(spark, "external_by_vendor", [folder], partitioned=True)
    assert table.count() == yellow.where(F.col("VendorID").isNotNull()).count()
    assert "VendorID" in table.columns
    globbed = layout.define_external_table(spark, "external_glob", [f"{folder}/VendorID=*"])
    assert globbed.count() == table.count()


def test_reclustered_partitions_hold_sorted_files(spark, sf0001):
    name = "recluster_check"
    dated = layout.with_pickup_date(read_table(spark, sf0001, "yellow_trips"))
    split = dt.datetime(2020, 1, 1)
    layout.write_date_partitioned(dated.where(F.col("tpep_pickup_datetime") < F.lit(split)), name, "pickup_date",
                                  cluster_by=["VendorID"])
    touched = layout.append_unsorted(None, dated.where(~(F.col("tpep_pickup_datetime") < F.lit(split))), name)
    layout.recluster(spark, name, touched, ["VendorID"])
    table = spark.table(name)
    assert table.count() == dated.count()
    for f in table.where(F.col("pickup_date").isin(*touched[:20])).inputFiles():
        vendors = pq.read_table(f.replace("file:", ""), columns=["VendorID"]).column("VendorID").to_pylist()
        keyed = [(v is not None, v or 0) for v in vendors]
        assert keyed == sorted(keyed), f


def test_expiry_drops_whole_partitions_and_reruns_change_nothing(spark, sf0001):
    name = "expiry_check"
    dated = layout.with_pickup_date(read_table(spark, sf0001, "yellow_trips"))
    layout.write_date_partitioned(dated, name, "pickup_date")
    as_of = dt.date(2021, 6, 30)
    layout.expire_partitions(spark, name, as_of, 30)
    first = spark.table(name).count()
    assert layout.expire_partitions(spark, name, as_of, 30) == []
    assert spark.table(name).count() == first == dated.where(F.col("pickup_date") >= F.lit(dt.date(2021, 5, 31))).count()
