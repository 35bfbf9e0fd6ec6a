"""Session settings and shared work locations.

All trip times are zone-less wall-clock values.  The jobs read them as Spark ``TIMESTAMP`` under a
UTC session zone, so the stored wall clock is what every expression, window and watermark sees.

Jobs that materialise tables or lakes write below one shared root: the folder that the cluster
names in ``spark.checkpoint.dir``.  A session without that setting (a test or a laptop) gets a
fresh folder of its own, made once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to a session, including one created elsewhere."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def builder(app_name: str = "farebox", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings above and the web UI off."""
    b = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if master:
        b = b.master(master)
    for key, value in _RUNTIME_SETTINGS.items():
        b = b.config(key, value)
    return b


def ship_by_value(module_name: str) -> None:
    """Serialise the Python functions of a module by value, so executors run them without having
    this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as that system's object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset is a private folder
    created and recorded in the session, so that later calls in the same session reuse it; that is for
    local sessions only, since executors on other machines could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="farebox-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the shared root.  ``fresh`` adds a unique suffix so concurrent runs never collide."""
    root = shared_root(spark)
    name = "/".join(p.strip("/") for p in parts if p)
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}" if name else uuid.uuid4().hex[:12]
    path = f"{root}/farebox/{name}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
