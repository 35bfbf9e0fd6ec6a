"""Removal of repeated lines, judged by windows of three consecutive lines.

Single lines repeat by chance; three in a row hardly do.  Every window of three lines with visible text is
hashed, windows that occur more than once in the corpus are found by one aggregation, and the lines of
every later occurrence are removed.  Overlapping windows merge, so a long repeated passage goes whole.
Everything runs as DataFrame expressions.

Only the hashes of windows are shuffled to find repeats.  The repeated ones are written to a table first,
so that the join back to the windows has plain inputs, which Spark splits where a window is very common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import read_documents, row_key, write_and_read


def _settled(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a computed column behind an ``explode`` of one element.  Spark would otherwise copy the
    expression into every use, and evaluate it again for each element of a lambda."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def line_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every window of three lines with visible text: (key, at, h, g), ``at`` being the lines' indexes."""
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.split(F.col(f"`{text_col}`"), "\n").alias("lines"))
    visible = F.filter(F.transform("lines", lambda line, i: F.struct(
        i.alias("i"), F.when(line.rlike(r"\S"), F.xxhash64(line)).alias("h"), F.hash(line).alias("g"))),
        lambda line: line["h"].isNotNull())
    rows = _settled(rows, "seen", visible).select("key", "seen").where(F.size("seen") >= 3)
    three = F.transform(F.sequence(F.lit(0), F.size("seen") - 3), lambda k: F.struct(
        F.array(*[F.get("seen", k + j)["i"] for j in range(3)]).alias("at"),
        F.xxhash64(*[F.get("seen", k + j)["h"] for j in range(3)]).alias("h"),
        F.hash(*[F.get("seen", k + j)["g"] for j in range(3)]).alias("g")))
    return rows.select("key", F.inline(three))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row as the struct ``row``, with ``clean_text`` and ``n_removed`` lines.

    The first occurrence of a window, by document id, text hash and place, stays; later ones lose their
    lines, within one document too.  Blank lines are not counted and stay.  Rows with equal id and text
    are one document and are treated alike; a null id sorts first; null texts and texts of fewer than
    three visible lines stay as they are.
    """
    place = F.struct("key", "at")
    repeated = line_windows(docs, id_col, text_col).groupBy("h", "g") \
        .agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    repeated = write_and_read(repeated, "repeated-windows")
    later = line_windows(docs, id_col, text_col).join(repeated, ["h", "g"]).where(place != F.col("first"))
    covered = later.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("gone"))
    covered = covered.select(F.col("key.id").alias("gone_id"), F.col("key.text_hash").alias("gone_hash"), "gone")
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    joined = rows.join(covered, F.col("key.id").eqNullSafe(F.col("gone_id")) & (F.col("key.text_hash") == F.col("gone_hash")), "left")
    text = F.col(f"row.`{text_col}`")
    joined = _settled(joined, "lines", F.when(F.col("gone").isNotNull(), F.split(text, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    joined = _settled(joined, "left", F.when(F.col("gone").isNotNull(), left))
    clean = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    return joined.select("row", F.when(F.col("gone").isNull(), text).otherwise(clean).alias("clean_text"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the text, and ``n_chars``, where there is one, renewed.

    Rows that lose all visible text go; all columns stay.
    """
    cleaned = without_repeats(docs, id_col, text_col).where((F.col("n_removed") == 0) | F.col("clean_text").rlike(r"\S"))
    changed = {text_col: F.col("clean_text")}
    if "n_chars" in docs.columns and text_col != "n_chars":
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("clean_text").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(F.col("row.n_chars"))
    return cleaned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after removal of repeated lines and the number of lines removed."""
    return without_repeats(read_documents(spark, data_dir).select("doc_id", "text")) \
        .select("row.doc_id", "n_removed", F.col("clean_text").alias("text"))
