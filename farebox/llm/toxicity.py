"""Toxicity of texts: a linear classifier over character n-grams, scaled by naive Bayes.

A text is the set of its character n-grams, hashed into a fixed number of features.  With p and q the
smoothed shares of a feature among toxic and other texts, r = log(p / q) says how much the feature alone
speaks for toxicity.  A logistic regression learns one weight per feature on values scaled by r, so it starts
from the evidence of naive Bayes and corrects it where n-grams overlap or stand together by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import map_texts, read_documents, write_and_read
from farebox.sources.tables import read_table

SIZES = (3, 4, 5)
FEATURE_BITS = 20
# Characters of one text that are hashed at a time.
PIECE = 1_000_000


def features_of(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text, in lower case, sorted; none for a null or empty one."""
    if not text:
        return np.empty(0, np.int32)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    longest, found = max(SIZES), []
    for start in range(0, len(codes), PIECE):
        piece = codes[start:start + PIECE + longest - 1].astype(np.uint64)
        rolled = np.zeros(len(piece), np.uint64)
        for size in range(1, longest + 1):
            n = len(piece) - size + 1
            if n < 1:
                break
            rolled = rolled[:n] * np.uint64(0x9E3779B97F4A7C15) + piece[size - 1:]
            if size in SIZES:
                mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                found.append((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    ordered = np.sort(np.concatenate(found))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def train(texts: list[str], toxic: list[int], share: float | None = None, fewest: int = 3, least_ratio: float = 0.3, epochs: int = 5,
          batch: int = 128, rate: float = 0.02, penalty: float = 1e-6, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights per feature and the offset, fitted with Adam.

    ``share`` is the share of toxic texts where the classifier will be used; the offset is moved there when the
    given texts were drawn with another one.  When one of the classes is missing, every text gets the share of
    the other: 0 or 1, or 0.5 without any texts.
    """
    everything = np.zeros(1 << FEATURE_BITS, np.float32)
    y = np.array(toxic, np.float32)
    if not 0 < y.sum() < len(y):
        return everything, 0.0 if not len(y) else 30.0 * (2 * float(y[0]) - 1)
    counts = np.zeros((2, len(everything)), np.int64)
    for text, side in zip(texts, toxic, strict=True):
        counts[side, features_of(text)] += 1
    # Features of a few texts only say nothing that would hold for other texts.
    known = np.flatnonzero(counts.sum(0) >= fewest)
    shares = (1 + counts[:, known]) / (2 + np.array([[len(y) - y.sum()], [y.sum()]]))
    ratio = np.log(shares[1] / shares[0]).astype(np.float32)
    telling = np.abs(ratio) >= least_ratio
    known, ratio = known[telling], ratio[telling]
    size, place = len(known), np.full(len(everything), -1, np.int32)
    place[known] = np.arange(size)
    # Features are found again rather than kept, since most of them have dropped out.
    rows = [p[p >= 0] for p in (place[features_of(t)] for t in texts)]
    weight, offset = np.full(size, 0.01, np.float32), np.log(y.mean() / (1 - y.mean()))
    first, second, rng, step = np.zeros(size, np.float32), np.zeros(size, np.float32), np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            index = np.concatenate([rows[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            margin = np.bincount(owner, (weight * ratio)[index], minlength=len(chosen)) + offset
            error = (sigmoid(margin) - y[chosen]) / len(chosen)
            gradient = np.bincount(index, error[owner], minlength=size).astype(np.float32) * ratio + penalty * weight
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient * gradient - second)
            weight -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            offset -= rate * error.sum()
    if share is not None and 0 < share < 1:
        offset += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    everything[known] = weight * ratio
    return everything, float(offset)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def sample_of(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most_texts: dict[int, int],
              most_chars: int, longest: int) -> tuple[list[str], list[int], float | None]:
    """Different labelled texts in the order of a hash, their labels, and the share of toxic ones among all labels.

    Ids are chosen by a hash before any text is read, so texts are never shuffled to meet their labels.
    """
    label = F.col(f"`{label_col}`").cast("int")
    known = labels.where(F.col(f"`{id_col}`").isNotNull() & label.isin(0, 1)) \
        .select(F.col(f"`{id_col}`").alias("own_id"), label.alias("label"), F.xxhash64(F.col(f"`{id_col}`"), F.lit(13)).alias("order"))
    sizes = {r["label"]: r for r in known.groupBy("label").agg(
        F.approx_count_distinct("order").alias("ids"), F.count("*").alias("n")).collect()}
    if not sizes:
        return [], [], None
    chosen = F.lit(False)
    for c, r in sizes.items():
        chosen = chosen | ((F.col("label") == c) & (F.col("order") <= highest(1.1 * most_texts[c] / max(r["ids"], 1))))
    ids = known.where(chosen).groupBy("own_id").agg(F.min("label").alias("label"))
    text = F.col(f"`{text_col}`")
    sample = docs.where(F.length(text).between(1, longest)).join(F.broadcast(ids), F.col(f"`{id_col}`") == F.col("own_id")) \
        .groupBy(F.xxhash64(text, F.lit(17)).alias("order")).agg(F.min("label").alias("label"), F.min(text).alias("text"))
    sample = write_and_read(sample, "labelled-texts")
    chars = sample.agg(F.sum(F.length("text"))).first()[0] or 1
    rows = sample.where(F.col("order") <= highest(most_chars / chars)).orderBy("order").limit(sum(most_texts.values())).collect()
    return [r["text"] for r in rows], [r["label"] for r in rows], sizes[1]["n"] / sum(r["n"] for r in sizes.values()) if 1 in sizes else 0.0


def highest(share: float) -> int:
    """The hash up to which about ``share`` of all hashes lie."""
    return int(min(1.0, share) * 2**64) - 2**63 - 1 if share > 0 else -2**63


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          most_toxic: int = 2_500, most_other: int = 5_000, most_chars: int = 40_000_000,
          longest: int = 1_000_000) -> DataFrame:
    """Every row's id and the probability that its whole text is toxic: (id, score).

    ``labels`` holds ids and labels, 1 or 0.  The classifier learns from different texts of about ``most_toxic`` and
    ``most_other`` of these ids, chosen by a hash, with about ``most_chars`` characters in all and no text longer than
    ``longest``.  Other labels, null ids and null or empty texts are passed over; a text or id with both labels counts as
    not toxic.  Rows of ``docs`` map one to one, repeated ones included.  Null and empty texts get the score of a text
    without any evidence; without labelled texts every score is 0.5.  Ids and other columns play no part in a score.
    """
    texts, known, share = sample_of(docs, labels, id_col, text_col, label_col, {1: most_toxic, 0: most_other}, most_chars, longest)
    weights, offset = train(texts, known, share)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        found = shared.value
        margins = np.array([found[features_of(t)].sum(dtype=np.float64) + offset for t in texts])
        return {"score": pa.array(sigmoid(margins), pa.float64())}

    return map_texts(docs, id_col, text_col, run, "score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document.  A fifth of the documents, by a checksum of the id, is held out of the
    learning; ``held_out`` marks it, so that accuracy can be measured there."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score(read_documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
