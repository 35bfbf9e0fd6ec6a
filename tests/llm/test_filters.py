"""Quality rules, languages, line and document duplicates, passages, benchmark leaks and personal data.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from corpus_samples import make_docs  # fixture

from farebox.llm import decontamination, disclosure, jaccard_join, language_id, line_dedup, quality_rules


def words(n: int, seed: int, stem: str = "w") -> list[str]:
    rng = random.Random(seed)
    return [f"{stem}{rng.randrange(10**6)}" for _ in range(n)]


def test_text_counts_of_a_small_text():
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts("a b c d\nx#\na b c d\n \na b c"), strict=True))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (12, 13, 1, 1)
    assert counts["n_repeat_words"] == 11
    assert quality_rules.text_counts(None) == (0,) * len(quality_rules.COUNTS)


def test_quality_rules_learn_to_reject_symbols(spark, make_docs):
    good = [(i, " ".join(words(80, i))) for i in range(60)]
    bad = [(100 + i, " ".join(w + "#$" for w in words(80, 100 + i))) for i in range(60)]
    odd = [(900, None), (901, ""), (902, "too short"), (903, "same three words " * 40), (1, good[1][1])]
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:40]] + [(i, 0) for i, _ in bad[:40]] + [(5, None), (None, 1)],
                                   "doc_id long, quality int")
    docs = make_docs(good + bad + odd)
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(60), 1])
    unlabelled = quality_rules.keep_good(docs, labels.limit(0))
    assert unlabelled.count() == 121 and quality_rules.keep_good(make_docs([]), labels).count() == 0


def test_languages_are_learned_from_labels(spark, make_docs):
    vowels = {"aa": "a", "oo": "o"}
    text = lambda lang, seed: " ".join(w.replace("1", vowels[lang]).replace("2", vowels[lang]) for w in words(60, seed, vowels[lang]))
    labelled = make_docs([(i, text("aa", i)) for i in range(60)], "aa").union(make_docs([(i, text("oo", i)) for i in range(60)], "oo"))
    docs = make_docs([(1, text("aa", 500)), (2, text("oo", 501)), (3, None), (4, ""), (5, "12 34 !"), (None, text("oo", 7) * 50)])
    got = {r.doc_id: r for r in language_id.identify(docs, labelled).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, None)] == ["aa", "oo", "und", "und", "und", "oo"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.identify(docs, labelled.limit(0)).collect()} == {"und"}


def test_later_windows_of_three_lines_go(make_docs):
    shared = "one line\ntwo line\nthree line"
    docs = make_docs([(2, f"start\n{shared}\nend of two"), (1, f"{shared}\nend"), (3, "one line\ntwo line"), (4, shared), (5, None),
                      (6, ""), (6, ""), (7, "x\n\ny\nz\nx\ny\nz"), (None, "alone")])
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    texts = sorted(((r.doc_id, r.text, r.n_chars) for r in got.collect()), key=str)
    assert texts == sorted([(1, f"{shared}\nend", 32), (2, "start\nend of two", 16), (3, "one line\ntwo line", 17), (5, None, None),
                            (6, "", None), (6, "", None), (7, "x\n\ny\nz", 6), (None, "alone", 5)], key=str)
    assert line_dedup.remove_repeated_lines(make_docs([])).count() == 0


def test_near_duplicates_equal_brute_force(make_docs):
    base, texts = words(120, 1), {}
    for i in range(90):  # near copies that drift apart, more than a small bucket holds
        copy = list(base)
        for k in random.Random(i).sample(range(120), i % 4):
            copy[k] = f"other{i}"
        texts[i] = " ".join(copy)
    texts |= {100 + i: " ".join(words(40, 50 + i)) for i in range(20)}
    texts |= {200: "short text", 201: "short text", 202: "short words", 203: None, 204: "", 205: texts[100]}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else {()} for i, t in texts.items()}
    linked = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    got = {r.key.id: r for r in jaccard_join.near_duplicates(make_docs(texts.items())).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in linked.items()}
    for i, others in linked.items():
        assert all(got[i].class_id == got[j].class_id for j in others)
    kept = jaccard_join.keep_first(make_docs(texts.items()))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in got.values()})


def test_benchmark_items_are_found_with_few_edits(spark, make_docs):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a boxful of jugs."
    edited = item.replace("seven", "sevn").replace("lazy", "lazzy")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, "x" * 60)], "item_id long, text string")
    docs = make_docs([(1, f"é before {item} after"), (2, f"before {edited} after"), (3, item.upper().replace(" ", "\n")), (4, item[:40]),
                      (5, None), (6, ""), (7, "nothing of the kind " * 500), (7, item)])
    got = {(r.doc_id, r.start, r.end, r.edits) for r in decontamination.find_items(docs, bench).collect()}
    assert got == {(1, 9, 9 + len(item), 0), (2, 7, 7 + len(edited), 2), (3, 0, len(item), 0), (7, 0, len(item), 0)}
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7]
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 8


def test_the_search_for_benchmark_items_holds_few_texts_at_a_time():
    """Six million characters of made-up words, with an item in the last text."""
    words = np.random.default_rng(1).integers(10**5, 10**6, 5_000).astype(str).tolist()
    texts = [" ".join(words[i:i + 200]) for i in range(4_300)]
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
    item = "an item that stands in one of the texts only"
    search = decontamination._search_with(SimpleNamespace(value=([7], [item])), kind)
    column = pa.array([*texts, f"before {item} after"])
    tracemalloc.start()
    found = search(column).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [[]] * len(texts) + [[{"item_id": 7, "start": 7, "end": 7 + len(item), "edits": 0}]]
    assert peak < 60_000_000


def test_personal_data_and_revealing_words(make_docs):
    rows = [(1, "é mail a@b@c.de, ip 10.0.0.1 and 300.1.1.1; card 4111 1111 1111 1111, call +49 (30) 1234567."), (2, None), (3, ""),
            (4, "no data"), (4, "no data")]
    # "zanzibar" stands only with one address, in several lines.
    rows += [(10 + i, f"line {i} about zanzibar by owner@example.org today\n" + " ".join(words(30, i))) for i in range(6)]
    rows += [(30, "a trip to Zanzibar")] + [(50 + i, " ".join(["line about by owner today", *words(20, 90 + i)])) for i in range(40)]
    found = disclosure.find_disclosures(make_docs(rows)).collect()
    assert sorted((r.kind, r.value) for r in found if r.key.id == 1) == [
        ("card", "4111 1111 1111 1111"), ("email", "b@c.de"), ("ip", "10.0.0.1"), ("phone", "+49 (30) 1234567")]
    assert {(r.key.id, r.value.lower()) for r in found if r.kind == "term"} >= {(30, "zanzibar"), (10, "zanzibar")}
    clean = {r.doc_id: r.text for r in disclosure.sanitise(make_docs(rows)).collect()}
    assert clean[1] == "é mail a@[EMAIL], ip [IP] and 300.1.1.1; card [CARD], call [PHONE]."
    assert clean[30] == "a trip to " and clean[2] is None and clean[3] == ""
    assert disclosure.find_disclosures(make_docs([])).count() == 0
