"""Result tables that streams keep current.

A micro-batch adds only its own changes, as a delta in a folder named after the batch, so a repeated batch
replaces its delta and counts once.  ``fold`` says how rows of the same key become one: sums are added up, last counts
replace earlier ones.  Every so many batches the deltas are folded into a snapshot; readers take the newest complete
snapshot and the deltas after it, so what they read doesn't grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.session import file_system


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batches whose folder below ``folder`` was written to the end, in ascending order."""
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return []
    found = (s.getPath() for s in fs.listStatus(path))
    return sorted(int(p.getName()) for p in found if p.getName().isdigit() and fs.exists(p.suffix("/_SUCCESS")))


@dataclass
class ResultTable:
    """A result table below ``root`` with columns ``schema``; ``fold`` maps all rows to one per key."""

    spark: SparkSession
    root: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 20

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/{batch_id:012d}"

    def sources(self, before: int | None = None) -> list[str]:
        """The folders that make up the table, as it was before a batch or as it is now."""
        within = lambda n: before is None or n < before
        snapshots = [n for n in complete_batches(self.spark, f"{self.root}/snapshots") if within(n)]
        start = snapshots[-1] if snapshots else -1
        deltas = [n for n in complete_batches(self.spark, f"{self.root}/deltas") if n > start and within(n)]
        return [self._path("snapshots", start)] * bool(snapshots) + [self._path("deltas", n) for n in deltas]

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, one per key."""
        paths = self.sources(before)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.fold(self.spark.read.schema(self.schema).parquet(*paths))

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's changes and return them as written."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self._path("deltas", batch_id))
        if (batch_id + 1) % self.snapshot_every == 0:
            self.read(before=batch_id + 1).write.mode("overwrite").parquet(self._path("snapshots", batch_id))
        return self.spark.read.schema(self.schema).parquet(self._path("deltas", batch_id))


@dataclass
class CarriedState:
    """A small table that each micro-batch takes over from the one before it, such as the newest time per partition."""

    spark: SparkSession
    root: str
    schema: T.StructType

    def before(self, batch_id: int) -> DataFrame:
        """The state as the batches before ``batch_id`` left it, also when that batch is repeated."""
        earlier = [n for n in complete_batches(self.spark, self.root) if n < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{earlier[-1]:012d}")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/{batch_id:012d}")
