"""Post matching against trying every pair, and draft measures counted by hand (all texts made up)."""

from __future__ import annotations

import random
import re

from marketlens.plans import posts
from marketlens.plans.drafts import audit_style, match_posts
from tests.test_posts import extract

NOUNS = ["tent", "stove", "pack", "lamp", "boot", "rope"]


def _every_pair(topics, known) -> set:
    found = set()
    for topic in topics:
        for name in re.split(r"\s+vs\s+", topic):
            scored = []
            for i, url, title in known:
                path = url.split("/", 3)[3]
                own = lambda text: set(re.findall(r"\w+", text.lower()))
                score = sum(2 if w in own(path) else w in own(title) for w in set(name.split()))
                if score:
                    scored.append(("reviews/" not in path, -score, i))
            if scored:
                _, score, post = min(scored)
                found.add((topic, name, post, -score))
    return found


def test_best_post_matches_trying_every_pair(spark):
    draw = random.Random(4)
    names = [f"{a} {b}" for a in ["alpine", "urban", "desert", "lunar"] for b in NOUNS]
    # Every post holds "gear"; most topics do too.
    known = [(i, f"https://reviews.test/{draw.choice(['reviews/', 'guides/', ''])}gear-{draw.choice(names).replace(' ', '-')}/",
              draw.choice([f"Gear: {draw.choice(names).title()}", ""])) for i in range(60)]
    topics = [" vs ".join(draw.choice(["", "gear ", "best "]) + draw.choice(names) for _ in range(draw.choice([1, 1, 2]))) for _ in range(40)]
    topics += ["gear", "unheard of", "vs"]
    found = match_posts(spark.createDataFrame([(t,) for t in topics], "topic string"),
                        spark.createDataFrame(known, "post_id long, url string, title string"))
    assert {(r["topic"], r["name"], r["post_id"], r["score"]) for r in found.collect()} == _every_pair(topics, known)
    assert match_posts(found.select("topic").limit(0), found.select("post_id", "url", "title")).count() == 0


def test_draft_measures_match_hand_counts(spark):
    body = ("# Red tent\n\nThe red tent is big. I like it! ![](/a.jpg) ![A tent](/b.jpg)\n\n"
            "See [our tents](/tents), [the shop](https://shop.test/x) and [a seller](https://other.test/y).")
    rows = [(1, "t", "comparison", "red tent", body), (2, "t", None, "", None)]
    catalog = spark.createDataFrame(rows, "text_id long, title string, content_type string, keyword string, body string")
    first, empty = audit_style(catalog, own_hosts=("shop.test",)).orderBy("text_id").collect()
    # Words: red tent / the red tent is big / i like it / see our tents the shop and a seller.
    assert first["keyword_density"] == round(100 * 2 * 2 / 18, 2)
    assert (first["internal_links"], first["images_without_alt"]) == (2, 1)
    # Sentences: two marks followed by space, one at the end, two blank lines; syllables: 20.
    assert first["reading_grade"] == round(0.39 * 18 / 5 + 11.8 * 20 / 18 - 15.59, 1)
    assert first["issues"] == ["keyword too frequent", "image without alt text"]
    assert (empty["keyword_density"], empty["reading_grade"], empty["issues"]) == (None, None, [])


def test_rewrites_reach_their_post_whole(spark):
    site = extract(spark, "site_posts", *[{"id": i, "type": "posts", "meta": m} for i, m in [(1, ("old", None)), (2, (" t ", "")), (3, ("t", "d"))]])
    approved = spark.createDataFrame(
        [(10, 1, 1, "posts", "first", "d"), (11, 1, 1, "posts", "later", ""), (11, 2, 3, "posts", "t", "d"), (11, 3, 2, "pages", "x", "y"), (11, 4, 9, "posts", "x", "y")],
        "text_id long, place int, post_id long, post_type string, title string, description string").selectExpr("*", "timestamp_seconds(text_id) AS saved_at")
    found = {r["post_id"]: tuple(r)[1:] for r in posts.apply_rewrites(site, approved).collect()}
    assert found == {1: ("later", "", True), 2: (" t ", "", False), 3: ("t", "d", False)}
    assert {r["post_id"] for r in posts.rewrites_without_post(site, approved).collect()} == {2, 9}
