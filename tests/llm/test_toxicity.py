"""Toxicity scores on texts made up by the test: syllables, with invented insults in the toxic ones."""

from __future__ import annotations

import numpy as np
from corpus_samples import make_docs  # fixture

from farebox.llm import toxicity

SYLLABLES = "ba ce di fo gu ha ki lo mu ne po ra si tu ve".split()
INSULTS = ["grimsnort", "drabwick", "slugbort"]


def invented(rng, toxic, words):
    out = ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(words)]
    if toxic:
        out[rng.integers(0, words)] = rng.choice(INSULTS) + rng.choice(["", "en", "er"])
    return " ".join(out)


def test_held_out_texts_of_any_length_are_told_apart(spark, make_docs):
    rng = np.random.default_rng(4)
    toxic = [i % 4 == 0 for i in range(1_200)]
    rows = [(i, invented(rng, t, int(rng.integers(5, 400)))) for i, t in enumerate(toxic)]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:900])], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity.score(make_docs(rows), labels).collect()}
    assert len(found) == 1_200 and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.5) == toxic[i] for i in range(900, 1_200)]
    assert np.mean(right) >= 0.98


def test_odd_texts_and_labels_have_scores(spark, make_docs):
    odd = make_docs([(1, None), (2, ""), (3, "a"), (3, "a"), (None, "x" * 2_500_000), (5, "퟿ \U0001f600 İ")])
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (3, 0), (None, 1), (5, None), (5, 7), (5, 1), (99, 1)], "doc_id long, toxic int")
    scores = toxicity.score(odd, labels).collect()
    assert len(scores) == 6 and all(0 <= r["score"] <= 1 for r in scores)
    assert [r["score"] for r in toxicity.score(odd, labels.limit(0)).collect()] == [0.5] * 6
    assert toxicity.score(odd.limit(0), labels).count() == 0


def test_a_long_text_has_the_features_of_its_pieces(monkeypatch):
    text = invented(np.random.default_rng(1), True, 900)
    whole = toxicity.features_of(text)
    monkeypatch.setattr(toxicity, "PIECE", 100)
    assert (toxicity.features_of(text) == whole).all()
