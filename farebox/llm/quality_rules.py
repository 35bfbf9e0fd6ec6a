"""Quality rules learned from labelled documents and applied as Spark conditions.

Every text is reduced to a row of statistics.  Sequential covering then learns an ordered list of
rules that recognise low quality: a rule grows threshold by threshold until it covers no good document
of the growing part, is cut back on a separate pruning part, and the documents it covers are set
aside before the next rule is sought.  The list is readable, and becomes one ``CASE WHEN`` expression
that Spark evaluates without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import read_documents
from farebox.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_marks")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text, the first copy included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
    _, window, copies = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    found = copies[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= found
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.  Words are runs without ASCII white space; null counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(BLANKS)]
    upper = sum(map(str.isupper, text)) if text != text.lower() else 0
    return (len(words), len(text) - (len(raw) - len(raw.translate(None, BLANKS))),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(set(words)), upper, len(raw) - len(raw.translate(None, b"0123456789")),
            len(raw) - len(raw.translate(None, b"!?;:\"'()[]{}=/\\_~^`@+")))


def counts_column(text_col: str = "text") -> Column:
    """The ``COUNTS`` of a text column as a struct, computed in Arrow batches over whole texts."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(text_counts, texts)), columns=list(COUNTS), dtype="int64")

    # Marked non-deterministic so that a filter on the counts doesn't compute them a second time.
    return counts.asNondeterministic()(F.col(f"`{text_col}`"))


def features() -> dict[str, Column]:
    """The shares that rules put thresholds on; each lies between 0 and 1, or is a mean length."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {"mean_word_length": F.col("word_chars") / words, "symbol_share": F.col("n_symbols") / chars,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / words,
            "distinct_word_share": F.col("n_distinct_words") / words, "upper_share": F.col("n_upper") / chars,
            "digit_share": F.col("n_digits") / chars, "mark_share": F.col("n_marks") / chars}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, bool)
    for condition in rule:
        found &= condition.holds(table)
    return found


def best_condition(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Condition | None:
    """The threshold with the largest information gain for low quality among ``rows``."""
    p0, n0 = int(bad[rows].sum()), int((~bad[rows]).sum())
    base, best, top = np.log2(p0 / (p0 + n0)), None, 1e-9
    for name, values in table.items():
        order = np.argsort(values[rows], kind="stable")
        v, b = values[rows][order], bad[rows][order]
        cuts = np.flatnonzero(v[1:] > v[:-1])
        if not len(cuts):
            continue
        p, n = np.cumsum(b)[cuts], np.cumsum(~b)[cuts]
        for above, pos, neg in ((False, p, n), (True, p0 - p, n0 - n)):
            gain = np.where(pos > 0, pos * (np.log2(np.maximum(pos, 1) / np.maximum(pos + neg, 1)) - base), 0)
            k = int(np.argmax(gain))
            if gain[k] > top:
                top, best = gain[k], Condition(name, above, float((v[cuts[k]] + v[cuts[k] + 1]) / 2))
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 3,
                most_rules: int = 20, most_conditions: int = 5) -> list[Rule]:
    """An ordered list of rules for the rows where ``bad`` is true; none if there is nothing to learn.

    Rows must come in random order: two of three grow a rule, the third prunes it.  A rule is kept if,
    over all rows left, it covers ``min_covered`` bad ones with ``min_precision``.
    """
    left, rules = np.ones(len(bad), bool), []
    prune_part = np.arange(len(bad)) % 3 == 2
    while len(rules) < most_rules and (bad & left).sum() >= min_covered:
        rule: Rule = ()
        rows = left & ~prune_part
        while len(rule) < most_conditions and (bad & rows).any() and (~bad & rows).any():
            condition = best_condition(table, bad, rows)
            if condition is None:
                break
            rule += (condition,)
            rows &= condition.holds(table)

        def worth(candidate: Rule) -> float:
            found = covers(candidate, table, len(bad)) & left & prune_part
            p, n = int((found & bad).sum()), int((found & ~bad).sum())
            return (p - n) / (p + n) if p + n else -1.0

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        found = covers(rule, table, len(bad)) & left
        hits = int((found & bad).sum())
        if not rule or hits < min_covered or hits < min_precision * found.sum():
            break
        rules.append(rule)
        left &= ~found
    return rules


def rule_expression(rules: list[Rule]) -> Column:
    """The number of the first rule that holds for a row of statistics, or null."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        chosen = F.when(holds, F.lit(number)).otherwise(chosen)
    return chosen


def learn_from(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most_labelled: int) -> list[Rule]:
    """Rules from the labelled rows of ``docs``; see ``judge``."""
    marks = labels.where(F.col("quality").isNotNull()).select(F.col(f"`{id_col}`").alias("id"), "quality") \
        .orderBy(F.xxhash64("id"), "id", "quality").limit(most_labelled)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    known = texts.join(F.broadcast(marks), "id").select("id", "quality", counts_column().alias("c")).select("id", "quality", "c.*")
    sample = known.select("id", (F.col("quality") == 0).alias("bad"), *[c.alias(n) for n, c in features().items()]).toPandas()
    sample = sample.sample(frac=1, random_state=0) if sample["id"].isna().any() else \
        sample.sort_values(["id", *features()]).sample(frac=1, random_state=0)
    return learn_rules({n: sample[n].to_numpy(float) for n in features()}, sample["bad"].to_numpy(bool))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          most_labelled: int = 20_000) -> DataFrame:
    """Every document row as the struct ``row``, with its ``COUNTS``, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` holds for fewer than 50 words, or when more than half of the words lie in repeated
    three-word windows.  ``rule`` is the number of the learned rule that rejects the row, else null.
    Rules are learned from ``labels`` (the id column and ``quality``, 0 for bad), from at most
    ``most_labelled`` labels in the order of a hash of their id; labels without a value or a document
    are skipped, and without both kinds of label no rule is learned.  A null text has no words and
    fails.  Rows map one to one, repeated ones included, and no text is shuffled.
    """
    rules = learn_from(docs, labels, id_col, text_col, most_labelled)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = docs.select(F.struct("*").alias("row"), counts_column(text_col).alias("counts"))
    return counted.select("row", "counts.*").withColumn("base_failed", base).withColumn("rule", rule_expression(rules)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, with the counts it rests on."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return judge(docs, read_table(spark, data_dir, "labels")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return judge(docs, labels, id_col, text_col).where("kept").select("row.*")
