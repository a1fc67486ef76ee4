"""Content of the shop and its review site: one inventory of posts, pages and
articles, title and description rewrites from candidates to approval, and the
catalog and audit of article drafts.

Texts are parsed inside their own row by built-in functions. Posts meet search
results through one join on the link, and candidates are numbered without
sorting them in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import first_non_empty, iso_date
from marketlens.operators.ranking import numbered
from marketlens.plans.proposals import reply_items
from marketlens.plans.search import ctr_gap_at
from marketlens.sources.extracts import Extracts
from marketlens.sources.writers import new_table_path, store_whole

BATCH_SIZE = 5
TITLE_LIMIT, DESCRIPTION_LIMIT = 60, 155
# Fewest and most words of a draft, per content type; others use DEFAULT_WORDS.
WORD_RANGES = {"review": (1500, 2500), "comparison": (1200, 2000), "how_to": (800, 1500),
               "landing_page": (300, 800), "educational": (600, 1100)}
DEFAULT_WORDS = (500, 3000)
# Sections that a draft must have: a name and a pattern that its heading matches.
SECTIONS = {
    "review": {"specs": "spec|weight|material", "testing": "test|trail|field", "verdict": "verdict|bottom line",
               "faq": "faq|questions"},
    "comparison": {"side by side": "side.by.side|compar", "verdict": "verdict|which one", "faq": "faq|questions"},
    "how_to": {"steps": "step|how to", "tips": "tip", "faq": "faq|questions"},
    "landing_page": {"benefits": "benefit|why"},
    "educational": {"takeaways": "takeaway|remember", "faq": "faq|questions"},
}


def word_count(text: str | Column) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def content_inventory(posts: DataFrame, articles: DataFrame, shop_url: str) -> DataFrame:
    """One row per post, page and shop article. Everything that is not public
    counts as a draft; words are counted with the tags taken out."""
    is_page = F.col("type") == "pages"
    site = posts.select(
        F.concat(F.when(is_page, "page_").otherwise("post_"), "id").alias("content_id"),
        F.when(is_page, "page").otherwise("post").alias("kind"),
        F.col("title.rendered").alias("title"), F.col("link").alias("url"),
        F.when(F.col("status") == "publish", "published").otherwise("draft").alias("status"),
        iso_date("date").alias("day"), F.col("content.rendered").alias("html"))
    shop = articles.select(
        F.concat(F.lit("article_"), "id").alias("content_id"), F.lit("article").alias("kind"), "title",
        F.concat(F.lit(shop_url + "/"), "handle").alias("url"),
        F.when(F.col("published_at").isNotNull(), "published").otherwise("draft").alias("status"),
        iso_date(F.coalesce("published_at", "created_at")).alias("day"), F.col("body_html").alias("html"))
    return site.unionByName(shop).select(
        "content_id", "kind", "title", "url", "status", "day",
        word_count(F.regexp_replace("html", "<[^>]*>", " ")).alias("words"))


def page_meta(posts: DataFrame) -> DataFrame:
    """Search title and description of public posts: those set by hand, else the rendered ones."""
    by_hand = F.trim("meta.seo_title")
    return posts.where(F.col("status") == "publish").select(
        F.col("id").alias("post_id"), F.col("type").alias("post_type"), F.col("link").alias("url"),
        first_non_empty(by_hand, F.trim("head.title")).alias("title"),
        first_non_empty(F.trim("meta.seo_description"), F.trim("head.description")).alias("description"),
        (F.coalesce(by_hand, F.lit("")) != "").alias("custom_title"))


def _link_key(url: str) -> Column:
    return F.rtrim(F.col(url), F.lit("/"))


def rewrite_candidates(meta: DataFrame, gaps: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Posts whose page loses clicks, most missed clicks first, in batches for
    one request each. Links agree with or without a last slash; of posts that
    share a link, the one with the smallest id is rewritten."""
    owners = meta.groupBy(_link_key("url").alias("_link")).agg(
        F.min_by(F.struct(*meta.columns), "post_id").alias("_post"))
    losses = gaps.groupBy(_link_key("page").alias("_link")).agg(
        F.sum("missed_clicks").alias("missed_clicks"),
        F.max_by(F.struct("position", "ctr", "top_queries"), F.struct("missed_clicks", "page")).alias("_gap"))
    found = losses.join(owners, "_link").select("_post.*", "missed_clicks", "_gap.*")
    placed = numbered(found, "missed_clicks", ["post_id"], "place")
    return placed.withColumn("batch", F.ceil(F.col("place") / batch_size))


def merge_rewrites(candidates: DataFrame, replies: DataFrame) -> DataFrame:
    """Candidates with the title and description proposed for them; of several
    proposals for a post, the last of the latest reply counts. Each row also
    tells how many clicks all candidates miss together."""
    item = F.col("item")
    proposed = reply_items(replies.withColumnRenamed("run_id", "_run").withColumnRenamed("text_id", "run_id")) \
        .select(F.get_json_object(item, "$.id").try_cast("bigint").alias("post_id"),
                F.get_json_object(item, "$.proposed_title").alias("proposed_title"),
                F.get_json_object(item, "$.proposed_description").alias("proposed_description"),
                F.struct("run_id", "position").alias("_turn"))
    last = proposed.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.max_by(F.struct("proposed_title", "proposed_description"), "_turn").alias("_new"))
    total = candidates.agg(F.coalesce(F.sum("missed_clicks"), F.lit(0))).scalar()
    return candidates.join(last, "post_id", "left").select(*candidates.columns, "_new.*", total.alias("total_missed_clicks"))


def approved_rewrites(reviews: DataFrame) -> DataFrame:
    """Rewrites left in review documents, a row per section. Sections without
    an id, a type, a title line or a description line are not approved, nor are
    empty titles and those marked as failed."""
    section = F.col("section")

    def quoted_after(label: str) -> Column:
        pattern = rf"(?m)^\*\*{label}\*\*.*\R`([^`\n]*)`"
        return F.when(section.rlike(pattern), F.trim(F.regexp_extract(section, pattern, 1)))

    sections = reviews.select("text_id", "saved_at", F.posexplode(F.split("text", r"(?m)^## ")).alias("place", "section"))
    rows = sections.where(F.col("place") > 0).select(
        "text_id", "saved_at", "place",
        F.regexp_extract(section, r"\*\*Post ID:\*\*\s*(\d+)", 1).try_cast("bigint").alias("post_id"),
        F.nullif(F.regexp_extract(section, r"\*\*Type:\*\*\s*(\w+)", 1), F.lit("")).alias("post_type"),
        quoted_after("Proposed title").alias("title"),
        quoted_after("Proposed description").alias("description"))
    return rows.dropna(subset=["post_id", "post_type", "title", "description"]).where(
        (F.col("title") != "") & ~F.col("title").contains("(generation failed)"))


def latest_rewrites(approved: DataFrame) -> DataFrame:
    """The rewrite that counts for a post: the one of the document saved last, in it the last section."""
    return approved.groupBy("post_id", "post_type").agg(
        F.max_by(F.struct("title", "description"), F.struct("saved_at", "text_id", "place")).alias("_new"))


def apply_rewrites(posts: DataFrame, approved: DataFrame) -> DataFrame:
    """Every post with the search title and description it should have: those
    of its approved rewrite, taken whole, else the ones it has."""
    new = latest_rewrites(approved).select(F.col("post_id").alias("id"), F.col("post_type").alias("type"), "_new")
    found = posts.select("id", "type", "meta").join(new, ["id", "type"], "left")
    pick = lambda new, old: F.when(F.col("_new").isNotNull(), F.col(f"_new.{new}")).otherwise(F.col(f"meta.{old}"))
    rows = found.select(F.col("id").alias("post_id"), pick("title", "seo_title").alias("seo_title"),
                        pick("description", "seo_description").alias("seo_description"), "meta")
    same = F.col("seo_title").eqNullSafe(F.col("meta.seo_title")) & F.col("seo_description").eqNullSafe(F.col("meta.seo_description"))
    return rows.withColumn("changed", ~same).drop("meta")


def rewrites_without_post(posts: DataFrame, approved: DataFrame) -> DataFrame:
    """Approved rewrites whose post does not exist (any more)."""
    return approved.join(posts.select(F.col("id").alias("post_id"), F.col("type").alias("post_type")), ["post_id", "post_type"], "left_anti")


def draft_catalog(drafts: DataFrame) -> DataFrame:
    """Drafts taken apart into front matter and body. A missing title is the
    first heading, else the keyword; a missing slug is made from the keyword."""
    text = F.regexp_replace(F.trim("text"), r"^```\w*\s*\n|\n```\s*$", "")
    fenced = r"(?s)^---\s*\n(.*?)\n---\s*(?:\n|$)"
    parts = drafts.withColumn("_text", text).withColumn("_front", F.regexp_extract("_text", fenced, 1)) \
        .withColumn("body", F.regexp_replace("_text", fenced, ""))

    def setting(name: str) -> Column:
        return F.trim(F.regexp_extract("_front", rf'(?m)^{name}:[ \t]*"?(.*?)"?[ \t]*$', 1))

    keyword = F.lower(F.trim("target_keyword"))
    slug = F.regexp_replace(keyword, r"[^\p{L}\p{N}]+", "-")
    destination = F.when(F.col("site") != "shop", "review site") \
        .when(F.col("content_type") == "landing_page", "shop page") \
        .when(F.col("site") == "shop", "shop blog").otherwise("review site")
    return parts.select(
        "text_id", keyword.alias("keyword"), "content_type",
        first_non_empty(setting("title"), F.trim(F.regexp_extract("body", r"(?m)^#[ \t]+(.+)$", 1)),
                        F.initcap(keyword)).alias("title"),
        setting("meta_description").alias("description"),
        first_non_empty(setting("slug"), slug).alias("slug"), word_count("body").alias("words"),
        destination.alias("destination"), "body")


def audit_drafts(catalog: DataFrame) -> DataFrame:
    """One row per broken rule of a draft."""
    kind, words = F.col("content_type"), F.col("words")
    headings = F.lower(F.array_join(F.regexp_extract_all("body", F.lit(r"(?m)^##+[ \t]+(.+)$"), 1), "\n"))
    low, high = F.lit(DEFAULT_WORDS[0]), F.lit(DEFAULT_WORDS[1])
    for name, (fewest, most) in WORD_RANGES.items():
        low, high = F.when(kind == name, fewest).otherwise(low), F.when(kind == name, most).otherwise(high)
    rules = [
        ("title too long", F.length("title") > TITLE_LIMIT),
        ("description too long", F.length("description") > DESCRIPTION_LIMIT),
        ("too few words", words < low), ("too many words", words > high),
        ("keyword not in title", ~F.contains(F.lower("title"), F.col("keyword"))),
        *[(f"no {section} section", (kind == name) & ~headings.rlike(pattern))
          for name, wanted in SECTIONS.items() for section, pattern in wanted.items()],
    ]
    broken = F.array_compact(F.array(*[F.when(test, F.lit(issue)) for issue, test in rules]))
    return catalog.select("text_id", "title", "content_type", "words", F.explode(broken).alias("issue"))


# ---------------------------------------------------------------- jobs over a landing folder

def _texts(spark: SparkSession, path: str, job: str) -> DataFrame:
    return Extracts(spark, path).raw("landed_texts").where(F.col("job") == job)


def content_inventory_at(spark: SparkSession, path: str,
                         shop_url: str = "https://example-shop.test/blogs/news") -> DataFrame:
    x = Extracts(spark, path)
    return content_inventory(x.raw("site_posts"), x.raw("shop_articles"), shop_url)


def rewrite_candidates_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return rewrite_candidates(page_meta(Extracts(spark, path).raw("site_posts")), ctr_gap_at(spark, path, as_of))


def merge_rewrites_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return merge_rewrites(rewrite_candidates_at(spark, path, as_of), _texts(spark, path, "meta_rewrite"))


def approved_rewrites_at(spark: SparkSession, path: str) -> DataFrame:
    return approved_rewrites(_texts(spark, path, "review"))


def apply_rewrites_at(spark: SparkSession, path: str, tables: str | None = None) -> DataFrame:
    """Stores the search titles and descriptions of all posts, and apart from
    them the rewrites that found no post; returns the posts."""
    posts, approved = Extracts(spark, path).raw("site_posts"), approved_rewrites_at(spark, path)
    place = tables or new_table_path(spark, "rewrites")
    store_whole(rewrites_without_post(posts, approved), f"{place}/rewrites_without_post")
    return store_whole(apply_rewrites(posts, approved), f"{place}/post_meta")


def draft_catalog_at(spark: SparkSession, path: str) -> DataFrame:
    return draft_catalog(_texts(spark, path, "draft"))


def audit_drafts_at(spark: SparkSession, path: str) -> DataFrame:
    return audit_drafts(draft_catalog_at(spark, path))
