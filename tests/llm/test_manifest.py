"""The dataset manifest against a tree built in one list per group, over small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm import manifest as trees
from marketlens.llm.manifest import Tree, climb, manifest, proof_report

FIELDS = ["doc_id", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def rows_of(*sizes: int) -> list[tuple]:
    groups = [None, "", "de", "é", "zz"]
    return [(100 * g + i, groups[g], i if i % 3 else None, "ab" * i) for g, n in enumerate(sizes) for i in range(n)]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, lang string, n_chars long, text string").withColumn("node", F.lit("x")).withColumn("grp", F.lit(1))


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_roots_and_proofs_match_one_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(trees, "LEVELS", levels)
    monkeypatch.setattr(trees, "BLOCK", 1 << levels)
    rows = rows_of(1, 2, 7, 9, 5)
    roots = [top([leaf(r) for r in rows if r[1] == g]) for g in [None, "", "de", "zz", "é"]]
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = {r["doc_id"]: r for r in manifest(table(spark, rows[::-1]), FIELDS, changed={"n_chars": changed}).collect()}
    assert len(found) == len(rows)
    for row in rows:
        r = found[row[0]]
        assert r["leaf"] == leaf(row) and r["root"] == top(roots)
        assert r["subroot"] == top([leaf(x) for x in rows if x[1] == row[1]])
        assert [r["leaf"], *climb(r["leaf"], r["proof"])][-1] == r["root"]
        if row[2] is None or row[0] % 2:
            assert r["version_root"] is None
        else:
            other = leaf((row[0], row[1], row[2] + 1, row[3]))
            assert r["version_root"] == list(climb(other, r["proof"]))[-1] != r["root"]


def test_a_version_copies_only_the_ancestors_of_its_leaf():
    nodes = [digest(str(i)) for i in range(11)]
    tree = Tree(list(nodes), 4)
    before = [list(level) for level in tree.levels]
    copied = tree.version(6, "new")
    assert tree.levels == before
    nodes[6] = "new"
    anew = Tree(nodes, 4).levels
    assert len(copied) == 5 and copied == [level[6 >> k] for k, level in enumerate(anew)]
    assert sum(a != b for old, new in zip(before, anew) for a, b in zip(old, new)) == 5


def test_repeated_rows_missing_ids_one_row_and_no_rows(spark):
    rows = [(5, "de", 1, "a"), (5, "de", 1, "a"), (5, "de", 1, "b"), (None, "de", None, None)]
    order = [leaf(rows[3]), *sorted(leaf(r) for r in rows[:3])]
    found = proof_report(manifest(table(spark, rows), FIELDS)).collect()
    assert len(found) == 4 and {r["root"] for r in found} == {top(order)} and all(r["verified"] for r in found)
    one = proof_report(manifest(table(spark, rows[:1]), FIELDS)).collect()
    assert [tuple(r) for r in one] == [(5, *[leaf(rows[0])] * 3, digest(""), leaf(rows[0]), True)]
    assert manifest(table(spark, rows).limit(0), FIELDS).count() == 0
