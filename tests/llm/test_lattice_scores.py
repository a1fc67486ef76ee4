"""The lattice language model against sums over all segmentations, over small made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.lattice_scores import Lattice, Tokens, lattice_scores
from tests.llm.helpers import ODD, documents, words

PIECES = {b" ": 3, b" ba": 5, b"da": 2, b"dan": 4, b"a": 3, b"an": 2, b"n": 1, b" bad": 1, "é".encode(): 1}


@pytest.fixture(scope="module")
def lattice() -> Lattice:
    return Lattice.of(PIECES, rarest=0.01)


def segmentations(text: bytes, pieces: dict[bytes, float]):
    if not text:
        yield (), 1.0
    for size in range(1, len(text) + 1):
        if text[:size] in pieces:
            for rest, p in segmentations(text[size:], pieces):
                yield (text[:size], *rest), p * pieces[text[:size]]


def test_words_sum_over_all_segmentations(lattice):
    pieces = dict(zip(lattice.pieces, np.exp(lattice.logs)))
    texts = [b"badan", b"ba", b"dan", "dané".encode(), b"x", b"nananan"]
    ways = [list(segmentations(b" " + t, pieces)) for t in texts]
    assert np.allclose(np.exp(lattice.log_probabilities(texts)), [sum(p for _, p in w) for w in ways])
    expected = Counter()
    for found in ways:
        for parts, p in found:
            for part in parts:
                expected[part] += p / sum(q for _, q in found)
    assert np.allclose(lattice.expected_counts(texts), [expected[p] for p in lattice.pieces])


def test_very_long_words_are_taken_whole(lattice):
    one, two = lattice.log_probabilities([b"dan" * 5000, b"dan" * 10000])
    assert two == pytest.approx(2 * one, rel=1e-3) and lattice.expected_counts([b"dan" * 5000])[lattice.pieces.index(b"dan")] > 1000


def test_token_probabilities_add_up_to_at_most_one(lattice):
    tokens = Tokens(words=10, distinct=4, once=2, twice=1, ends=3)
    seen = {b"a": 5, b"an": 3, b"n": 1, b"dan": 1}
    letters = [b"a", b"n", b"d", b"b"]
    texts = {x + y + z for x in letters for y in [b"", *letters] for z in [b"", *letters]} | set(seen)
    counts = np.array([seen.get(t, 0) for t in texts])
    shares = 10 ** tokens.mixed(counts, lattice.log_probabilities(list(texts)))
    assert 0.7 < shares.sum() + tokens.end <= 1


@pytest.mark.parametrize("common", [3, 1000])
def test_documents_match_counting_by_hand(spark, lattice, common):
    rows = [(i, words(30, i).title() if i % 2 else words(3, i)) for i in range(30)] + ODD
    learns = lambda i: i is not None and i % 3 != 0
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    found = lattice_scores(documents(spark, rows), F.col("doc_id") % 3 != 0, lattice=lattice, common=common).collect()
    counts = Counter(w for i, t in rows if learns(i) for w in cut(t))
    ends = sum(learns(i) for i, _ in rows)
    n, v = counts.total() + ends, len(counts) + 1
    share = lambda c: math.log10((c + 0.5) / (n + 0.5 * (v + 1)))
    expected = Counter()
    for i, t in rows:
        own = cut(t)
        expected[i, len(own) + 1, sum(w in counts for w in own) + 1, n, round(sum(share(counts[w]) for w in own) + share(ends), 6)] += 1
    assert Counter((*tuple(r)[:4], round(r["base_score"], 6)) for r in found) == expected
    assert all(-1e5 < r["score"] < 0 for r in found)


def test_known_words_are_likelier_and_nothing_to_learn_is_no_error(spark, lattice):
    rows = [(1, "dan dan nana"), (2, "dan dan nana"), (3, "dan nana dan"), (4, "bbb ddd nnn")]
    scores = {r["doc_id"]: r["score"] for r in lattice_scores(documents(spark, rows), F.col("doc_id") < 3, lattice=lattice).collect()}
    assert scores[1] == scores[2] == pytest.approx(scores[3]) and scores[3] > scores[4] + 3
    untaught = lattice_scores(documents(spark, rows), F.lit(False), lattice=lattice).collect()
    assert len(untaught) == 4 and all(r["n_known"] == 0 and r["train_tokens"] == 0 and r["score"] < 0 for r in untaught)
    assert lattice_scores(documents(spark, rows).limit(0), lattice=lattice).count() == 0
