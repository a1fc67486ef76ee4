"""Held-out accuracy of the classifiers and whole packing, on small made-up documents."""

from __future__ import annotations

import random

from marketlens.llm import language_id, packing, toxicity
from tests.llm.helpers import ODD, documents, words

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["eau", "oix", "ille", "que"]}


def prose(language: str, seed: int) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(25))


def test_language_of_unseen_texts_and_rejection(spark):
    languages = sorted(SYLLABLES)
    labelled = spark.createDataFrame([(i, prose(languages[i % 3], i), languages[i % 3]) for i in range(150)], "doc_id long, text string, lang string")
    model = language_id.fit(labelled)
    rows = [(i, prose(languages[i % 3], i)) for i in range(300, 360)]
    found = {r["doc_id"]: r for r in language_id.identify(documents(spark, rows + [(1, None), (2, "12 34"), (3, "")]), model).collect()}
    assert sum(found[i]["language"] == languages[i % 3] for i, _ in rows) >= 57
    assert all(found[i]["language"] == "und" and found[i]["rejected"] and found[i]["score"] == 0 for i in (1, 2, 3))
    untrained = language_id.fit(labelled.limit(0))
    assert {r["language"] for r in language_id.identify(labelled, untrained).collect()} == {"und"}


def test_rejected_texts_are_dropped_whatever_their_id(spark):
    labelled = spark.createDataFrame([(i, prose(lang, i), lang) for i, lang in enumerate(sorted(SYLLABLES) * 50)], "doc_id long, text string, lang string")
    good = prose("aa", 500)
    docs = documents(spark, [(1, good), (1, "12 34"), (None, good), (None, "12 34"), (None, None)])
    kept = language_id.keep_identified(docs, language_id.fit(labelled)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, good), (1, good)]


def test_toxicity_of_unseen_texts(spark):
    def text(i: int) -> str:  # the insults are made up
        own = words(60, i).split()
        if i % 2:
            own[i % 50:i % 50] = ["you", "filthy", random.Random(i).choice(["grobnik", "snarfle"])]
        return " ".join(own)

    docs = documents(spark, [(i, text(i)) for i in range(600)])
    weights = toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int"))
    unseen = documents(spark, [(i, text(i)) for i in range(1000, 1100)])
    found = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(unseen, weights).collect()}
    assert sum((s >= 0.5) == bool(i % 2) for i, s in found.items()) >= 95
    odd = toxicity.toxicity_scores(documents(spark, ODD), weights).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_models_also_learn_from_long_texts_alone(spark):
    long = spark.createDataFrame([(i, " ".join(prose(lang, 50 * i + k) for k in range(50)), lang) for i, lang in enumerate(["aa", "bb"] * 150)],
                                 "doc_id long, text string, lang string")
    assert long.where("octet_length(text) <= 6000").isEmpty()
    model = language_id.fit(long)
    found = language_id.identify(documents(spark, [(1, prose("aa", 99_000)), (2, prose("bb", 99_001))]), model).collect()
    assert {r["doc_id"]: r["language"] for r in found} == {1: "aa", 2: "bb"}
    weights = toxicity.fit(long, long.selectExpr("doc_id", "if(lang = 'aa', 1, 0) AS toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(documents(spark, [(1, prose("aa", 99_000)), (2, prose("bb", 99_001))]), weights).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_packed_sequences_hold_every_token_once(spark):
    rows = [(i, "é" * (i * 97 % 3000)) for i in range(1, 200)] + [(300, "x" * 50_000), (301, None), (302, ""), (302, "")]
    packed = packing.packed_sequences(documents(spark, rows)).collect()
    pieces = sorted((d, s, n) for r in packed for d, s, n in zip(r["doc_ids"], r["starts"], r["sizes"]))
    covered: dict[int, int] = {}
    for d, start, size in pieces:
        assert start in (0, covered.get(d, 0))
        covered[d] = start + size
    assert covered == {i: len((t or "").encode()) + 1 for i, t in rows}
    assert sum(d == 302 for d, _, _ in pieces) == 2
    for r in packed:
        assert r["used"] == sum(r["sizes"]) <= r["length"] and r["length"] == min(c for c in packing.LENGTHS if c >= r["used"])
    assert sum(r["used"] for r in packed) > 0.9 * sum(r["length"] for r in packed)
    assert packing.packed_sequences(documents(spark, rows).limit(0)).count() == 0
