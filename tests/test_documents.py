"""Page documents on a hand-built page."""

from __future__ import annotations

from marketlens.plans import documents

# A made-up review page for this test.
HTML = ("<html><h1>Title</h1><p>Intro text</p><h2>Hands-on Testing</h2><p>We tested it.</p>"
        "<h2>Specs</h2><p>Weight 1kg</p><h2>Verdict</h2><p>Buy it.</p>"
        "<h2>FAQ</h2><p>Q? A.</p><h2>Specs</h2><p>Later specs</p>"
        '<a href="https://blog.example/self">s</a><a href="https://other.example/y">o</a>'
        '<a href="https://www.rei.com/x">r</a></html>')


def _pages(spark, html=HTML, url="https://blog.example/p"):
    return spark.createDataFrame([(1, url, html)], "page_id long, url string, html string")


def test_sections_and_roles(spark):
    sections = documents.page_sections(_pages(spark))
    rows = {r["heading"]: (r["position"], r["body"]) for r in sections.collect()}
    assert rows[""] == (0, "Intro text")
    assert rows["specs"][0] == 2 and rows["specs"][1].startswith("Later specs")
    roles = documents.section_roles(sections).collect()[0]
    assert roles["testing"] == "We tested it."
    assert roles["verdict"] == "Buy it.\nQ? A."


def test_outbound_link_prefers_a_seller(spark):
    row = documents.outbound_links(_pages(spark)).collect()[0]
    assert (row["link"], row["kind"]) == ("https://www.rei.com/x", "preferred")
    bare = documents.outbound_links(_pages(spark, "<p>no links</p>")).collect()[0]
    assert (bare["link"], bare["kind"]) == ("https://blog.example/p", "own")


def test_page_text_is_cut(spark):
    long_html = "<p>" + "word " * 2000 + "</p>"
    text = documents.page_text(_pages(spark, long_html), limit=50).collect()[0]["text"]
    assert len(text) == 51 and text.endswith("…")
