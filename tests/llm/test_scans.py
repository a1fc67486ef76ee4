"""Benchmark passages, licences, page texts and url rules on small made-up inputs."""

from __future__ import annotations

import re

from marketlens.llm import decontaminate
from marketlens.llm.licence_texts import TEXTS
from marketlens.llm.licences import known_texts, licence_matches
from marketlens.llm.main_text import main_text, page_articles
from marketlens.llm.url_filters import rule_table, url_verdicts
from tests.llm.helpers import ODD, documents, words

ITEMS = [("q1", words(14, 70)), ("q2", "only Three words"), ("q3", words(30, 71)), ("q4", None), ("q5", "?!"), ("q1", words(14, 70))]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text):
    own, hit, items = split(text), set(), set()
    for item, passage in ITEMS:
        target = split(passage)
        size = min(10, len(target))
        for k in range(len(target) - size + 1) if target else ():
            for at in range(len(own) - size + 1):
                if own[at:at + size] == target[k:k + size]:
                    hit |= set(range(at, at + size))
                    items.add(item)
    return len(own), len(hit), sorted(items)


def test_benchmark_hits_match_brute_force_in_one_block_and_in_many(spark, monkeypatch):
    q1, q3 = ITEMS[0][1].split(), ITEMS[2][1].split()
    rows = [(1, words(50, 1)), (2, " ".join([words(9, 2), *q1, words(5, 3)]).upper()), (3, ", ".join(q3[5:16]) + " only three WORDS!"),
            (4, " ".join(q3[:9])), (5, " ".join(q1 + q3)), *[r for r in ODD if r[0]]]
    docs, items = documents(spark, rows), spark.createDataFrame(ITEMS, "item_id string, text string")
    expected = {i: brute_force(t) for i, t in rows}
    for size in (decontaminate.BLOCK_BYTES, 50):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = decontaminate.benchmark_hits(docs, items).collect()
        assert {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) for r in found} == expected
    clean = {i for i, (_, n, _) in expected.items() if not n}
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()} == clean
    cut = decontaminate.cut_spans(docs, items)
    assert all(not brute_force(r["text"])[1] for r in cut.collect())


def test_spans_are_cut_from_the_row_that_holds_them(spark):
    q1 = ITEMS[0][1]
    docs = documents(spark, [(1, "before " + q1 + " after"), (1, "another text"), (None, q1), (None, "kept"), (1, "before " + q1 + " after")])
    cut = decontaminate.cut_spans(docs, spark.createDataFrame(ITEMS, "item_id string, text string")).collect()
    assert sorted((r["doc_id"] or 0, " ".join(r["text"].split())) for r in cut) == [(0, ""), (0, "kept"), (1, "another text"), (1, "before after"), (1, "before after")]


def test_licences_belong_to_the_row_that_states_them(spark):
    mit, story = TEXTS["MIT"], "Once upon a time there was a story."
    docs = documents(spark, [(1, mit), (1, story), (None, story), (None, mit), (None, None)])
    found = sorted((r["doc_id"] or 0, r["text_licence"] or "") for r in licence_matches(docs, known_texts(spark)).collect())
    assert found == [(0, ""), (0, ""), (0, "MIT"), (1, ""), (1, "MIT")]


def test_an_article_in_two_parts_keeps_both(spark):
    part = lambda word: f"<article><h2>{word}</h2><p>{f'The {word} part of the story goes on and on. ' * 6}</p></article>"
    page = f"<body><nav><a>Home</a></nav><main>{part('first')}<aside>advert</aside>{part('second')}</main><footer>end</footer></body>"
    text = main_text(page)
    assert text.startswith("first The first") and "second The second" in text and "advert" not in text and "Home" not in text
    assert "the end" in main_text("<body>" + "<b><i>x" * 30_000 + "<p>the end</u>" * 3)


def test_each_row_gives_a_row_for_any_number_of_blocks(spark, monkeypatch):
    q1, q3 = ITEMS[0][1], ITEMS[2][1]
    docs = documents(spark, [(1, q1), (1, q1), (1, "a b " + q3), (None, q1), (None, words(9, 5) + " " + q3), (None, None), (None, None)])
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = []
    for size in (decontaminate.BLOCK_BYTES, 50):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found.append(sorted(map(str, decontaminate.benchmark_hits(docs, items).collect())))
    assert found[0] == found[1] and len(found[0]) == 7


def test_contaminated_texts_are_dropped_whatever_their_id(spark):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = documents(spark, [(1, words(50, 1)), (1, ITEMS[0][1]), (None, words(50, 2)), (None, ITEMS[0][1]), (None, None)])
    kept = decontaminate.drop_contaminated(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted([(1, words(50, 1)), (0, words(50, 2)), (0, "")])


def test_licences_are_found_whatever_case_signs_and_holder(spark):
    name, text = next(iter(TEXTS.items()))
    rows = [(1, text), (2, "Copyright (c) 2020 Somebody Else\n" + text.upper().replace(",", " ,")), (3, text + " and more"), *[r for r in ODD if r[0]]]
    found = {r["doc_id"]: r["text_licence"] for r in licence_matches(documents(spark, rows), known_texts(spark)).collect()}
    assert found == {1: name, 2: name} | {i: None for i, _ in rows[2:]}


def test_whole_texts_of_common_licences_are_known_in_any_wrapping(spark):
    wanted = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense", "CC0-1.0", "CC-BY-SA-4.0"]
    texts = [(name, TEXTS[name]) for name in wanted]
    texts += [(name, "\n\n".join(" ".join(p.split()) for p in text.split("\n\n"))) for name, text in texts if "GPL" not in name]
    texts.append(("Apache-2.0", TEXTS["Apache-2.0"].split("   END OF TERMS")[0]))
    texts.append(("GPL-2.0", TEXTS["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")))
    texts.append(("BSD-3-Clause", TEXTS["BSD-3-Clause"].replace("the copyright holder nor", "Some Lab nor").replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")))
    docs = documents(spark, [*((i, text) for i, (_, text) in enumerate(texts)), (99, TEXTS["GPL-3.0"][:20000])])
    found = {r["doc_id"]: r["text_licence"] for r in licence_matches(docs, known_texts(spark)).collect()}
    assert found == dict(enumerate(name for name, _ in texts)) | {99: None}


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="sidebar">Popular</div>
        <article><h1>A  walk</h1><p>It was <b>cold</b> &amp; bright
        today.</p><script>x()</script><p>Short.</p></article><section class="comments"><p>Nice post</p></section><footer>Imprint</footer></body>"""
    assert main_text(page) == "A walk It was cold & bright today. Short."
    pages = spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5), (3, "v", "", 5)], "page_id long, url string, html string, text int")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_articles(pages).collect()}
    assert found == {1: (main_text(page), len(main_text(page))), 2: ("", 0), 3: ("", 0)}


def test_verdicts_of_rules_and_their_aliases(spark):
    canonical = '<link rel="canonical" href="https://good.org/fr/a">'
    pages = [(1, "https://A.net/x", None), (2, "http://sub.example.net/en/b?q", ""), (3, "http://example.net/de", ""), (4, "http://mirror.io/a", canonical),
             (5, "http://example.com/de/c", ""), (6, "http://notexample.com/de/c", ""), (7, None, None), (8, "no scheme", ""), (9, "http://other.io/z", "")]
    links = spark.createDataFrame([("http://other.io/z", "http://spam.net/")], "source string, target string")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_verdicts(frame, rule_table(spark), links).collect()}
    assert found == {
        1: ("a.net", "net/", "block"), 2: ("sub.example.net", "example.net/en/", "allow"), 3: ("example.net", "net/", "block"),
        4: ("mirror.io", None, "allow"), 5: ("example.com", "example.com/de/", "block"), 6: ("notexample.com", None, "allow"),
        7: ("", None, "allow"), 8: ("", None, "allow"), 9: ("other.io", None, "block")}
