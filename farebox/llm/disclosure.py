"""Personal data in texts, and the words that give it away.

Email addresses, IP addresses, payment cards and phone numbers are found by pattern and check.  They
are the protected entities.  A word can reveal one without naming it: if it keeps appearing on the same
line as one entity and hardly anywhere else, whoever reads the word can tell the entity.  Corpus counts
measure that.  With p over the distinct lines of the corpus,

    disclosure(word, entity) = log(p(word, entity) / (p(word) p(entity))) / -log p(entity)

is the share of the entity's information that the word carries, 1 meaning all of it.  Words at or above a
threshold are removed too, wherever they stand.

Everything runs as DataFrame expressions.  Positions come from the text between matches: ``split``
and ``regexp_extract_all`` cut a text into gaps and matches, whose lengths add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import read_documents, row_key, write_and_read
from farebox.operators.relational import sized_broadcast

# Patterns by kind.  Quantifiers don't give back what they took and a match starts where a run of its
# characters does (or where the last match ended), which finds the same places in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that any match of the kind holds; texts without it aren't searched.
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}
KINDS = [*PATTERNS, "term"]


def passes_luhn(digits: Column) -> Column:
    """The checksum of payment card numbers: from the right, every second digit counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its pattern suggests."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(kind == "ip", value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")) \
        .when(kind == "card", F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)) \
        .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(True)


def places(texts: DataFrame) -> DataFrame:
    """All matches in rows (key, text, kind, pattern): (key, kind, start, end, value, before, after).

    ``before`` and ``after`` are the rest of the line up to the neighbouring matches of the kind.
    """
    cut = texts.select("key", "kind", "pattern", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("values"),
                       F.split("text", F.col("pattern"), -1).alias("gaps")).where(F.size("values") > 0)
    pieces = cut.select("key", "kind", "pattern", F.posexplode(F.arrays_zip(
        F.col("values").alias("value"), F.slice("gaps", F.lit(1), F.size("values")).alias("gap"),
        F.slice("gaps", F.lit(2), F.size("values")).alias("next"))).alias("i", "m"))
    # Rows that repeat id and text give the same pieces once.
    pieces = pieces.select("key", "kind", "pattern", "i", "m.value", F.length("m.gap").alias("gap"),
                           F.substring_index("m.gap", "\n", -1).alias("before"),
                           F.substring_index("m.next", "\n", 1).alias("after")).distinct()
    so_far = Window.partitionBy("key", "kind", "pattern").orderBy("i")
    return pieces.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far)) \
        .select("key", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "before", "after")


def find_entities(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Valid personal data of every text, as ``places`` gives them."""
    text = F.col(f"`{text_col}`")
    searched = F.array(*[F.when(text.rlike(NEEDS[kind]), F.struct(F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern")))
                         for kind, pattern in PATTERNS.items()])
    rows = docs.select(row_key(id_col, text_col).alias("key"), text.alias("text"), F.explode(searched).alias("s")) \
        .where("s is not null").select("key", "text", "s.*")
    return places(rows).where(is_valid(F.col("kind"), F.col("value")))


def words_of(text: Column) -> Column:
    """The distinct words of a text, in lower case, without punctuation at their ends."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2))


def revealing_words(docs: DataFrame, entities: DataFrame, text_col: str, threshold: float, support: int) -> DataFrame:
    """Words (word, disclosure) that reveal an entity they share at least ``support`` distinct lines with."""
    near = entities.select("value", F.xxhash64("before", "after").alias("line"),
                           F.explode(words_of(F.concat_ws(" ", "before", "after"))).alias("word")).distinct()
    pairs = near.groupBy("word", "value").agg(F.count("*").alias("together")).where(F.col("together") >= support)
    pairs = write_and_read(pairs, "word-entity-pairs")
    # Every line counts once.  Word counts are summed up in each task, so frequent words cost no more than others.
    lines = docs.select(F.explode(F.split(F.col(f"`{text_col}`"), "\n")).alias("line")).where(F.col("line").rlike(r"\S"))
    total = lines.agg(F.count_distinct(F.xxhash64("line"))).first()[0]
    used = lines.distinct().select(F.explode(words_of(F.col("line"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    named = entities.select("value", F.xxhash64("before", "after").alias("line")).distinct() \
        .groupBy("value").agg(F.count("*").alias("n_entity"))
    n = F.lit(float(max(total, 1)))
    carried = F.log(F.col("together") * n / (F.col("n_word") * F.col("n_entity"))) / F.log(n / F.col("n_entity"))
    return pairs.join(used, "word").join(named, "value").where(F.col("n_entity") < n) \
        .groupBy("word").agg(F.max(carried).alias("disclosure")).where(F.col("disclosure") >= threshold)


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                     support: int = 5) -> DataFrame:
    """Everything to hide: (key, kind, start, end, value), in code points, ``end`` exclusive.

    ``key`` holds the row's id and the hash of its text; rows that repeat both are listed once.  Finds
    of one kind don't overlap; those of different kinds may.  Null and empty texts have none.  Other
    columns are not read.
    """
    entities = write_and_read(find_entities(docs, id_col, text_col), "entities")
    words = write_and_read(revealing_words(docs, entities, text_col, threshold, support), "revealing-words")
    found = entities.select("key", "kind", "start", "end", "value")
    if words.isEmpty():
        return found
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(f"`{text_col}`").alias("text"))
    holding = texts.select("key", "text", F.explode(words_of(F.col("text"))).alias("word")) \
        .join(sized_broadcast(words.select("word"), 500_000), "word")
    # Written first, so that the search below runs for the revealing words only, not for every word of every text.
    holding = write_and_read(holding, "texts-with-revealing-words")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])\Q"), F.col("word"), F.lit(r"\E(?![\p{L}\p{N}])"))
    terms = places(holding.select("key", "text", F.lit("term").alias("kind"), pattern.alias("pattern")))
    return found.union(terms.select("key", "kind", "start", "end", "value"))


def with_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float) -> DataFrame:
    """Every row as the struct ``row`` with its finds: ``found``, an array of (rank, start, end, kind) sorted by
    the order of ``KINDS`` and place; empty where there are none."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = find_disclosures(docs, id_col, text_col, **options).groupBy("key") \
        .agg(F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("spans")) \
        .select(F.col("key.id").alias("own_id"), F.col("key.text_hash").alias("own_hash"), "spans")
    spans = write_and_read(spans, "disclosures")
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    same = F.col("key.id").eqNullSafe(F.col("own_id")) & (F.col("key.text_hash") == F.col("own_hash"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.join(sized_broadcast(spans, 500_000), same, "left").select("row", F.coalesce("spans", none).alias("found"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float) -> DataFrame:
    """``docs`` with every find replaced by its kind in brackets, such as ``[EMAIL]``; revealing words are
    removed.  Where finds overlap, the first one counts.  All other columns stay."""
    text = F.col(f"row.`{text_col}`")
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    by_place = F.array_sort(F.transform("found", lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind"))))

    def replace(state: Column, f: Column) -> Column:
        name = F.when(f["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(f["kind"]), F.lit("]")))
        between = F.substring(text, (state["at"] + 1).cast("int"), (f["start"] - state["at"]).cast("int"))
        return F.when(f["start"] < state["at"], state).otherwise(
            F.struct(F.concat(state["done"], between, name).alias("done"), f["end"].alias("at")))

    clean = F.aggregate(by_place, start, replace, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    changed = with_disclosures(docs, id_col, text_col, **options) \
        .select("row", F.when(F.size("found") > 0, clean).otherwise(text).alias("clean"))
    return changed.select(*[F.col("clean").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: finds by kind, a digest of the finds by pattern, and all spans as text."""
    found = with_disclosures(read_documents(spark, data_dir).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "term")
    return found.select("row.doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
