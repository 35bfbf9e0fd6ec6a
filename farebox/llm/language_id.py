"""Language identification with a small byte convolutional network.

Filters of several widths slide over the bytes of a fixed-length window; the largest response of each
filter over the window feeds a softmax.  A filter over bytes is a sum of one table row per position,
so no embedding or matrix product is needed.  The network is trained with numpy on windows from
labelled documents, and applied to all windows of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import map_texts, per_worker, read_documents

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


def windows_of(raw: bytes) -> np.ndarray:
    """The bytes of a text as rows of ``WINDOW``, the last one filled with zeros."""
    padded = np.zeros(max(1, -(-len(raw) // WINDOW)) * WINDOW, np.uint8)
    padded[:len(raw)] = np.frombuffer(raw, np.uint8)
    return padded.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``tables[w][j]`` holds the response of every filter of width w to each byte at offset j."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int) -> ByteNetwork:
        rng, n = np.random.default_rng(seed), FILTERS * len(WIDTHS)
        return cls(languages, {w: rng.normal(0, 0.5 / w ** 0.5, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                   np.zeros(n, np.float32), rng.normal(0, 0.1, (n, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities, pooled responses and where each filter responded most."""
        pooled, places = [], []
        for w in WIDTHS:
            span = windows.shape[1] - w + 1
            response = sum(self.tables[w][j][windows[:, j:j + span]] for j in range(w))
            place = response.argmax(axis=1)
            places.append(place)
            pooled.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
        hidden = np.tanh(np.concatenate(pooled, 1) + self.bias)
        return softmax(hidden @ self.weights + self.offset), hidden, np.concatenate(places, 1)

    def pair_tables(self) -> dict[int, tuple[np.ndarray, np.ndarray | None]]:
        """Responses to two bytes at once: one row per byte pair, for offsets 0-1 and the rest."""
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, FILTERS)
        return {2: (pair(*self.tables[2]), None), 3: (pair(*self.tables[3][:2]), self.tables[3][2]),
                4: (pair(*self.tables[4][:2]), pair(*self.tables[4][2:]))}


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> ByteNetwork | None:
    """Fit the network to labelled windows with Adam.  Without any rows there is none.

    In each epoch windows are cut to random lengths, so that short texts are learned too.
    """
    if not texts:
        return None
    names = sorted(set(languages))
    net, rng = ByteNetwork.fresh(names, seed), np.random.default_rng(seed)
    target = np.array([names.index(x) for x in languages])
    windows = np.concatenate([windows_of(t[:WINDOW]) for t in texts])
    sizes = np.array([min(len(t), WINDOW) for t in texts])
    params = [*net.tables.values(), net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x = windows[rows].copy()
            cut = np.maximum(24, sizes[rows] * rng.uniform(0.05, 1.5, len(rows)))
            x[np.arange(WINDOW)[None] >= cut[:, None]] = 0
            probability, hidden, places = net.forward(x)
            error = probability
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (1 - hidden ** 2)
            grads = []
            for k, w in enumerate(WIDTHS):
                own, filters = slice(k * FILTERS, (k + 1) * FILTERS), np.arange(FILTERS)[None]
                grad = np.zeros_like(net.tables[w])
                for j in range(w):
                    seen = np.take_along_axis(x, places[:, own] + j, 1)
                    np.add.at(grad[j], (seen, np.broadcast_to(filters, seen.shape)), back[:, own])
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


class Predictor:
    """Applies the network to all windows of whole texts, a bounded number at a time."""

    def __init__(self, net: ByteNetwork, at_once: int = 128):
        self.net, self.pairs, self.at_once = net, net.pair_tables(), at_once
        self.letter = regex.compile(r"\p{L}")

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        both = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        out = []
        for w in WIDTHS:
            head, tail = self.pairs[w]
            span = WINDOW - w + 1
            response = head.take(both[:, :span], axis=0)
            if tail is not None:
                response += tail.take(both[:, 2:2 + span] if w == 4 else windows[:, 2:2 + span], axis=0)
            out.append(response.max(axis=1))
        return np.concatenate(out, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most likely language and its mean probability over the text's windows, weighted by length."""
        raws = [t.encode() if t and self.letter.search(t) else b"" for t in texts]
        cuts = [windows_of(r) for r in raws if r]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not cuts:
            return names, scores
        windows = np.concatenate(cuts)
        hidden = np.concatenate([self.pooled(windows[i:i + self.at_once]) for i in range(0, len(windows), self.at_once)])
        probability = softmax(np.tanh(hidden + self.net.bias) @ self.net.weights + self.net.offset)
        at = 0
        for i, raw in enumerate(raws):
            if raw:
                n = -(-len(raw) // WINDOW)
                size = np.full(n, WINDOW)
                size[-1] = len(raw) - (n - 1) * WINDOW
                mean = (probability[at:at + n] * size[:, None]).sum(0) / len(raw)
                at += n
                best = int(mean.argmax())
                names[i], scores[i] = self.net.languages[best], min(1.0, float(mean[best]))
        return names, scores


def identify(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "lang", most_windows: int = 6_000) -> DataFrame:
    """Language and score of every row's whole text: (id, lang_pred, score).

    The network learns from one window, at a hashed place, of each of at most ``most_windows`` different texts
    of ``labelled`` that have a label, taken in the order of a hash of the text.  A text that is null or
    has no letter gives ``und`` with score 0, and so does every text when nothing is labelled.  Rows
    map one to one; ids, labels and other columns play no part in a prediction.
    """
    text = F.col(f"`{text_col}`")
    place = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - WINDOW + 1, F.lit(1))).cast("int") + 1
    known = labelled.where(text.isNotNull() & F.col(f"`{label_col}`").isNotNull()) \
        .select(F.xxhash64(text, F.lit(1)).alias("order"), F.substring(text, place, F.lit(WINDOW)).alias("window"),
                F.col(f"`{label_col}`").alias("label"))
    # Texts with the lowest hashes, each counted once: copies cannot fill the sample, and every task sends only its share.
    n_texts = known.agg(F.approx_count_distinct("order")).first()[0]
    highest = int(min(1.0, 1.2 * most_windows / max(n_texts, 1)) * 2**64) - 2**63 - 1
    sample = known.where(F.col("order") <= highest).distinct().orderBy("order", "label").limit(most_windows).collect()
    net = train([r["window"].encode() for r in sample], [r["label"] for r in sample])
    # Plain arrays: a broadcast object of this package's class could not be read where it isn't installed.
    shared = docs.sparkSession.sparkContext.broadcast(
        net and (net.languages, net.tables, net.bias, net.weights, net.offset))

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        if shared.value is None:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        else:
            names, scores = per_worker(
                ("language", shared.value[3].tobytes()), lambda: Predictor(ByteNetwork(*shared.value))).predict(texts)
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_texts(docs, id_col, text_col, run, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document.  A quarter of the documents, by a checksum of the id, is held out
    of the learning; ``held_out`` marks it, so that accuracy can be measured there."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify(docs, docs.where(~held_out & F.col("doc_id").isNotNull())) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
