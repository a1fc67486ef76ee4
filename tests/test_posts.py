"""Content, draft and account jobs on rows written by hand (all of them made up)."""

from __future__ import annotations

from marketlens.operators.ranking import numbered
from marketlens.plans import posts
from marketlens.sources.schemas import EXTRACT_SCHEMAS


def extract(spark, name, *rows):
    """Rows of an extract from the columns that matter; the others are NULL."""
    schema = spark.createDataFrame([], EXTRACT_SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def test_inventory_tells_public_content_from_drafts(spark):
    site = extract(spark, "site_posts",
                   {"id": 1, "type": "posts", "status": "publish", "link": "l", "content": ("<p>two words</p>",)},
                   {"id": 2, "type": "pages", "status": "private"})
    shop = extract(spark, "shop_articles", {"id": 3, "handle": "h", "created_at": "2025-01-02T00:00:00-06:00", "body_html": ""})
    found = {r["content_id"]: (r["status"], r["url"], r["words"]) for r in posts.content_inventory(site, shop, "u").collect()}
    assert found == {"post_1": ("published", "l", 2), "page_2": ("draft", None, 0), "article_3": ("draft", "u/h", 0)}


def test_candidates_meet_pages_with_or_without_the_last_slash(spark):
    site = extract(spark, "site_posts", *[
        {"id": i, "type": "posts", "status": status, "link": link, "meta": (by_hand, None), "head": ("rendered", "d")}
        for i, status, link, by_hand in [(1, "publish", "x/a/", " "), (2, "publish", "x/a", "t"),
                                         (3, "publish", "x/b", " t "), (4, "draft", "x/c", "t")]])
    gaps = spark.createDataFrame([("x/a", 5, 1.0, 0.1, ["q"]), ("x/b/", 9, 1.0, 0.1, ["q"]), ("x/c", 50, 1.0, 0.1, ["q"])],
                                 "page string, missed_clicks long, position double, ctr double, top_queries array<string>")
    found = posts.rewrite_candidates(posts.page_meta(site), gaps, batch_size=1)
    assert sorted((r["batch"], r["post_id"], r["title"]) for r in found.collect()) == [(1, 3, "t"), (2, 1, "rendered")]
    reply = '[{"id": "3", "proposed_title": "old"}, {"id": 3, "proposed_title": "new"}, {"id": "?"}, 7]'
    replies = extract(spark, "landed_texts", {"text_id": 1, "text": reply}, {"text_id": 2, "text": "sorry"})
    merged = posts.merge_rewrites(found, replies).collect()
    assert {r["post_id"]: r["proposed_title"] for r in merged} == {1: None, 3: "new"}


def test_numbers_follow_the_value_and_leave_no_gap(spark):
    rows = numbered(spark.range(500).selectExpr("id", "id % 3 AS v"), "v", ["id"], "n").orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, 501))
    assert [r["v"] for r in rows] == sorted((r["v"] for r in rows), reverse=True)


def test_reviewed_sections_need_every_field(spark):
    def section(post, title="**Proposed title** (1 chars):  \n`T`\n", text="**Proposed description** (1 chars):  \n`D`\n"):
        return f"## S\n**Post ID:** {post} | **Type:** posts  \n{title}\n{text}"
    review = "# Proposals\n" + "\n".join([
        section(1), section(2, title=""), section(3, title="**Proposed title** (0 chars):  \n"),
        section(4, title="**Proposed title**\n` `\n"), section("?"), section(6, text="")])
    found = posts.approved_rewrites(extract(spark, "landed_texts", {"text_id": 1, "text": review}, {"text_id": 2}))
    assert [(r["post_id"], r["title"], r["description"]) for r in found.collect()] == [(1, "T", "D")]


def test_drafts_are_taken_apart_and_audited(spark):
    fenced = '```markdown\n---\ntitle: "Best Tent"\nslug: tent\n---\n# Other\n\n## Verdict\nfine\n```'
    drafts = extract(spark, "landed_texts",
                     {"text_id": 1, "text": fenced, "target_keyword": "Tent", "content_type": "review", "site": "shop"},
                     {"text_id": 2, "text": "", "target_keyword": "hip pack", "site": None})
    catalog = posts.draft_catalog(drafts)
    found = [(r["title"], r["slug"], r["words"], r["destination"]) for r in catalog.orderBy("text_id").collect()]
    assert found == [("Best Tent", "tent", 5, "shop blog"), ("Hip Pack", "hip-pack", 0, "review site")]
    issues = {(r["text_id"], r["issue"]) for r in posts.audit_drafts(catalog).collect()}
    assert issues == {(1, "too few words"), (2, "too few words"), (1, "no specs section"),
                      (1, "no testing section"), (1, "no faq section")}
