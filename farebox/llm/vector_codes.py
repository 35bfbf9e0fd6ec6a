"""Compressed vectors: every vector is cut into parts, and each part is replaced by its nearest codebook entry.

The codebooks are learned from all vectors by alternating assignment and averaging, in whole numbers, so the result
doesn't depend on how the rows lie.  Workers build a metric tree over each part of a few thousand vectors once and
write the trees to the shared folder; every round reads them and sends back only sums per entry.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import write_and_read
from farebox.llm.metric_tree import MetricTree
from farebox.llm.vectors import is_finite, matrix, scaled, with_equal_length
from farebox.operators.relational import sized_broadcast
from farebox.sources.tables import read_table

# Vectors per set of trees.
AT_ONCE = 4_096


def pack_trees(trees: list[MetricTree]) -> bytes:
    """The arrays of several trees in numpy's file format, whole numbers in as few bytes as they need."""
    arrays = {}
    for i, tree in enumerate(trees):
        for name, values in vars(tree).items():
            if values.dtype.kind == "i" and values.size:
                values = values.astype(np.promote_types(np.min_scalar_type(min(int(values.min()), -1)), np.min_scalar_type(int(values.max()))))
            arrays[f"{i}.{name}"] = values
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack_trees(packed: bytes, parts: int) -> list[MetricTree]:
    arrays = np.load(io.BytesIO(packed))
    wide = lambda a: a.astype(np.int64) if a.dtype.kind == "i" else a
    return [MetricTree(**{name: wide(arrays[f"{i}.{name}"]) for name in MetricTree.__dataclass_fields__}) for i in range(parts)]


def plant(vectors: DataFrame, parts: int, length: int) -> DataFrame:
    """Trees over rows (row, vector): one row per few thousand vectors, with the rows they belong to."""
    def build(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for start in range(0, batch.num_rows, AT_ONCE):
                piece = batch.slice(start, AT_ONCE)
                points = matrix(piece.column("vector"), length).reshape(piece.num_rows, parts, -1)
                rows = pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column("row"))
                trees = pack_trees([MetricTree.of(points[:, part]) for part in range(parts)])
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.binary())], ["rows", "trees"])

    schema = T.StructType([T.StructField("rows", T.ArrayType(vectors.schema["row"].dataType)), T.StructField("trees", T.BinaryType())])
    return vectors.mapInArrow(build, schema)


def entry_sums(forest: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Sums and numbers of the parts nearest to each entry: [part, entry, position], the number last."""
    parts, entries, width = codebooks.shape

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, width + 1), np.int64)
        for batch in source:
            for packed in batch.column("trees"):
                for part, tree in enumerate(unpack_trees(packed.as_py(), parts)):
                    found[part] += tree.sums(codebooks[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["slot", "total"])

    rows = forest.select("trees").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(parts * entries * (width + 1), np.int64)
    for row in rows:
        found[row["slot"]] = row["total"]
    return found.reshape(parts, entries, width + 1)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
             scale: int = 4_096, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    Components count as ``floor(scale * x)``.  The codebook of a part starts with that part of the ``entries`` rows with
    the smallest ids.  Each round moves every entry to the mean, rounded down, of the parts nearest to it (squared
    distance, ties to the lower index); an entry without parts stays.

    Returns rows (``id_col``, ``keep``..., code, error) and codebooks[part, entry, position].  ``code`` lists one index per
    part, ``error`` is the squared distance to what the code stands for.  Rows whose vector is null or not finite are
    dropped; repeated rows each get their code, and null ids come last among the ids.  Shorter vectors are filled up with
    zeros, and so are those that don't cut into equal parts.  With fewer rows than entries, the codebooks are smaller.
    """
    row = F.struct(F.col(f"`{id_col}`").alias(id_col), *[F.col(f"`{c}`").alias(c) for c in keep]).alias("row")
    rows = vectors.select(row, F.col(f"`{vector_col}`").alias("vector")).where(is_finite(F.col("vector")))
    rows, _, length = with_equal_length(rows.withColumn("vector", scaled(F.col("vector"), scale)), "vector", parts)
    first = rows.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    forest = write_and_read(plant(rows, parts, length), "part-trees")
    for _ in range(rounds if first else 0):
        found = entry_sums(forest, codebooks)
        used = found[:, :, -1:] > 0
        codebooks = np.where(used, found[:, :, :-1] // np.maximum(found[:, :, -1:], 1), codebooks)

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i, packed in enumerate(batch.column("trees")):
                found = [t.assign(codebooks[p]) for p, t in enumerate(unpack_trees(packed.as_py(), parts))]
                codes = np.stack([f[0] for f in found], 1).astype(np.int32)
                offsets = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows").slice(i, 1).flatten(), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())),
                     pa.array(sum(f[1] for f in found))], ["row", "code", "error"])

    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("code", T.ArrayType(T.IntegerType())),
                           T.StructField("error", T.LongType())])
    return forest.mapInArrow(encode, schema).select("row.*", "code", "error"), codebooks


def restored(code: Column, codebooks: np.ndarray, scale: int = 4_096) -> Column:
    """The vector that a code stands for."""
    books = F.array(*[F.array(*[F.array(*[F.lit((int(x) + 0.5) / scale) for x in entry]) for entry in book]) for book in codebooks])
    return F.flatten(F.transform(code, lambda c, i: F.get(F.get(books, i), c)))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, with its error, that of its label in total, and a digest of the codebooks."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"), keep=("label",))
    codes = write_and_read(codes, "vector-codes")
    total = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(sized_broadcast(total), F.col("label").eqNullSafe(F.col("of_label")), "left") \
        .select("vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
