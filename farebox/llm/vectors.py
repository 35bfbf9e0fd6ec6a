"""Vectors as whole numbers, in DataFrames and in the Arrow batches that workers get."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Every component times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def with_equal_length(rows: DataFrame, column: str, parts: int = 1) -> tuple[DataFrame, int, int]:
    """Pad the vectors of ``column`` with zeros to the longest one, or on to a multiple of ``parts``; also returns the
    rows' number and that length."""
    shape = rows.agg(F.count("*").alias("n"), F.max(F.size(column)).alias("length")).first()
    length = -(-(shape["length"] or 0) // parts) * parts
    missing = F.greatest(F.lit(length) - F.size(column), F.lit(0))
    return rows.withColumn(column, F.concat(column, F.array_repeat(F.lit(0).cast("long"), missing))), shape["n"], length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A list column of equally long vectors as rows of whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), length)
