"""Periodic runs against a scan of every lag, over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marketlens.llm.periodic_runs import find_runs, first_periods, periodic_runs, run_report, segments
from tests.llm.helpers import ODD, documents, words


def every_lag(text: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(text) // repeats + 1):
        at = 0
        while at + lag < len(text):
            end = at
            while end + lag < len(text) and text[end] == text[end + lag]:
                end += 1
            if end > at and end + lag - at >= max(least, repeats * lag):
                found.setdefault((at, end + lag), lag)
            at = end + 1
    return sorted(((b, e - b, lag) for (b, e), lag in found.items()), key=lambda r: (r[0], r[2]))


def looping(draw: random.Random) -> list[str]:
    text = [f"w{draw.randrange(draw.choice([1, 2, 4, 30]))}" for _ in range(draw.randrange(90))]
    for _ in range(draw.randrange(4)):
        begin, period = draw.randrange(len(text) + 1), draw.randrange(1, 12)
        for i in range(begin + period, draw.randrange(begin, len(text) + 1)):
            text[i] = text[i - period]
    return text


@pytest.mark.parametrize("least, repeats", [(12, 2), (5, 2), (1, 2), (8, 3), (20, 4)])
def test_runs_match_a_scan_of_every_lag(least, repeats):
    draw = random.Random(least)
    for _ in range(1500):
        text = looping(draw)
        runs = find_runs(text, least, repeats)
        assert runs == every_lag(text, least, repeats)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert first_periods(text, runs) == [w for i, w in enumerate(text) if i not in repeated]


def test_rare_words_split_until_every_word_repeats():
    loop = ["a", "b", "c"] * 5
    # "x" stands once, and so does each "y" once "x" has split the text.
    assert segments([*loop, "y", "x", "y", *loop]) == [(0, 15), (18, 33)]


def test_long_texts_that_repeat_everywhere_or_nowhere_end_soon():
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs(["a", "b", "c"] * 50_000) == [(0, 150_000, 3)]
    assert find_runs(words(60_000, 1).split()) == every_lag(words(60_000, 1).split()[:10], 12, 2) == []


def test_documents_report_their_longest_run_and_collapse(spark):
    rows = [(1, "So it goes\n" + "on and on " * 5 + "End"), (2, "ha " * 12 + "ho " * 12), (3, "ha " * 11), *ODD]
    found = periodic_runs(documents(spark, rows))
    texts = {r["doc_id"]: r["collapsed"] for r in found.collect()}
    assert texts[1] == "So it goes on and on End" and texts[2] == "ha ho" and texts[3] == " ".join(["ha"] * 11) and texts[90] == ""
    report = {r["doc_id"]: tuple(r)[1:] for r in run_report(found).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert report[1] == (1, 3, 15, 3, 5000, digest("3,15,3\n"), digest(texts[1]))
    assert report[2] == (2, 0, 12, 1, 12000, digest("0,12,1\n12,12,1\n"), digest("ha ho"))
    assert report[90] == (0, None, None, None, None, digest(""), digest(""))
    assert report[94][-1] == digest(" ".join(re.findall(r"[^\x20\x09-\x0D]+", dict(ODD)[94])))
    assert found.count() == len(rows) and periodic_runs(documents(spark, rows).limit(0)).count() == 0
