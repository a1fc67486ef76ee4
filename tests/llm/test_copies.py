"""Exact and near copies, and shared lines, against brute-force versions over small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketlens.llm.components import components
from marketlens.llm.exact_dedup import copy_groups, drop_copies
from marketlens.llm.line_index import CuckooFilter, LineIndex
from marketlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.helpers import ODD, documents, words


def test_copy_groups_match_grouping_by_text(spark):
    rows = [(i, words(4, i % 7) + " " * (i % 3 + 1) + "end") for i in range(60, 0, -1)] + [r for r in ODD if r[0]]
    groups = defaultdict(list)
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for i, t in rows:
        groups[normal(t)].append(i)
    expected = Counter((i, min(groups[normal(t)]), len(groups[normal(t)]), i == min(groups[normal(t)]),
                        hashlib.sha256(normal(t).encode()).hexdigest()) for i, t in rows)
    assert Counter(tuple(r) for r in copy_groups(documents(spark, rows)).collect()) == expected


def test_dropping_copies_keeps_columns_other_texts_and_rows_without_id(spark):
    rows = [(1, "a  b"), (2, "a b"), (3, "c"), (3, "c"), (3, "d"), (None, "c"), (None, "e"), (None, "f")]
    docs = documents(spark, rows)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(1, "a  b"), (3, "c"), (3, "d"), (None, "e"), (None, "f")])


def shingles(text: str | None) -> set:
    found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def linked_components(rows) -> dict[int, int]:
    sets, smallest = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}
    pairs = [(a, b) for a, x in sets for b, y in sets if a < b and x and 100 * len(x & y) >= 80 * len(x | y)]
    while any(smallest[a] != smallest[b] for a, b in pairs):
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_near_duplicates_match_all_pairs(spark):
    draw, rows = random.Random(5), []
    for group in range(6):
        original = words(90, group).split()
        for copy in range(25):
            text = list(original)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 4, 6])):
                text[draw.randrange(90)] = f"new{draw.randrange(40)}"
            rows.append((len(rows) + 1, " ".join(text).upper() if copy % 5 == 0 else "  ".join(text)))
    rows += [(r[0] + 1000, r[1]) for r in ODD if r[0]] + [(2001, "one two three"), (2002, "ONE two\nthree"), (2003, "three two one")]
    found = near_duplicate_groups(documents(spark, rows)).collect()
    expected = linked_components(rows)
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(shingles(t)) for i, t in rows}


def test_near_duplicates_keep_one_document_of_each_group(spark):
    text = words(200, 1)
    docs = documents(spark, [(5, text), (7, text + " more"), (8, words(200, 2)), (9, None), (None, "x")])
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == {5, 8, 9, None}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_without_an_id_are_dropped_too(spark):
    text, other = words(200, 1), words(200, 2)
    docs = documents(spark, [(5, text), (None, text + " more"), (None, other), (None, other + " more"), (None, words(200, 3)), (None, None)])
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and (5, text) in kept and (None, words(200, 3)) in kept and (None, None) in kept
    assert sum((None, t) in kept for t in (other, other + " more")) == 1


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 130)} | {201: 200}


def cleaned(rows, counted, least=3):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).lower()
    counts = Counter(k for _, t in counted for k in {key(line) for line in (t or "").split("\n")} if k)
    lines = {i: (t or "").split("\n") for i, t in rows}
    return {i: ("\n".join(x for x in own if counts[key(x)] < least), len(own), sum(counts[key(x)] >= least for x in own)) for i, own in lines.items()}


def test_line_index_follows_added_and_deleted_documents(spark):
    draw = random.Random(2)
    rows = [(i, "\n".join(draw.choice(["", " "]) + words(2, draw.randrange(25)) for _ in range(5))) for i in range(40)] + [(90, None), (91, ""), (92, "\n \n")]
    docs, later = documents(spark, rows[:25] + rows[40:]), documents(spark, rows[25:40])
    found = lambda index, of: {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in index.cleaned(of).collect()}
    index = LineIndex.of(docs, least=3)
    assert found(index, docs) == cleaned(rows[:25] + rows[40:], rows[:25] + rows[40:])
    more = index.added(later)
    assert found(more, docs.union(later)) == cleaned(rows, rows)
    assert found(more.deleted(later), docs) == found(index, docs)


def test_cuckoo_filter_holds_what_was_inserted_until_deleted():
    a, b = np.random.default_rng(1).integers(0, 2**64, (2, 5000), dtype=np.uint64)
    index = CuckooFilter([CuckooFilter.empty_table(1000)])
    index.insert(a, b)
    assert index.contains(a, b).all()
    index.delete(a[:2500], b[:2500])
    assert index.contains(a[2500:], b[2500:]).all()
    assert index.contains(a[:2500], b[:2500]).mean() < 0.01
