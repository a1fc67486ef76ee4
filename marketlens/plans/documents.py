"""Page documents: plain text, outbound links, headed sections and section
roles, all as column expressions over one row per page.

Each page is processed whole by built-in string and regex functions inside
its own row; sections are exploded into rows and regrouped per page, which
is a shuffle keyed by page id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.extracts import Extracts

TEXT_LIMIT = 5000
# Seller names that make an outbound link the preferred one.
PREFERRED_SELLERS = ["rei.com", "backcountry", "moosejaw", "amazon.com"]

# What a section is for, by a pattern that its lower-case heading matches, per
# kind of article about outdoor gear. The first matching section fills a role.
ROLE_HEADINGS = {
    "review": {
        "testing": "test|trail|in the field|hikers are saying",
        "specs": "spec|weight|material|dimensions",
        "verdict": "verdict|bottom line",
        "pros": "we like|pros|strengths",
        "faq": "faq|questions",
    },
    "comparison": {
        "comparison": "compar|side.by.side|at a glance",
        "testing": "test|trail|in the field",
        "verdict": "verdict|which one|best pick",
        "faq": "faq|questions",
    },
}


def plain_text(html: Column) -> Column:
    """Tags become spaces and white space collapses; entities stay."""
    return F.trim(F.regexp_replace(F.regexp_replace(html, r"<[^>]*>", " "), r"\s+", " "))


def page_text(pages: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    text = plain_text(F.col("html"))
    cut = F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit("…"))) \
        .otherwise(text)
    return pages.select("page_id", "url", cut.alias("text"))


def outbound_links(pages: DataFrame, own_domains: list[str] | None = None,
                   preferred: list[str] | None = None) -> DataFrame:
    """The first outbound link naming a preferred seller, else the first
    outbound link, else the page's own URL. Links to the page's own host or
    to ``own_domains`` are not outbound."""
    preferred = preferred if preferred is not None else PREFERRED_SELLERS
    own = [d.lower() for d in (own_domains or [])]
    anchors = F.regexp_extract_all(F.col("html"), F.lit(r"(?i)<a\s[^>]*>"), 0)
    links = F.transform(anchors, lambda a: F.regexp_extract(a, r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""", 1))
    page_host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z]+://)?([^/:?#]+)", 1))

    def outside(link: Column) -> Column:
        low = F.lower(link)
        cond = low.startswith("http") & ((page_host == "") | ~low.contains(page_host))
        for d in own:
            cond = cond & ~low.contains(d)
        return cond

    def names_seller(link: Column) -> Column:
        cond = F.lit(False)
        for p in preferred:
            cond = cond | F.lower(link).contains(p.lower())
        return cond

    external = F.filter(links, outside)
    chosen = F.coalesce(F.get(F.filter(external, names_seller), 0), F.get(external, 0))
    kind = (F.when(F.get(F.filter(external, names_seller), 0).isNotNull(), "preferred")
            .when(F.get(external, 0).isNotNull(), "first").otherwise("own"))
    return pages.select("page_id", "url", F.coalesce(chosen, F.col("url")).alias("link"),
                        kind.alias("kind"))


def page_sections(pages: DataFrame) -> DataFrame:
    """(page, position, heading, body): the intro (empty heading) and one
    section per h2 after the first h1 is removed. A repeated heading keeps
    its first place and its last body."""
    no_title = F.regexp_replace(F.col("html"), r"(?is)^(.*?)<h1\b[^>]*>.*?</h1>", "$1")
    parts = F.posexplode(F.split(no_title, r"(?i)(?=<h2\b)"))
    rows = pages.select("page_id", parts.alias("position", "part"))
    is_section = F.col("part").rlike(r"(?is)^<h2\b")
    heading = F.when(is_section, F.lower(plain_text(
        F.regexp_extract("part", r"(?is)^<h2\b[^>]*>(.*?)</h2>", 1)))).otherwise(F.lit(""))
    body = F.when(is_section, plain_text(F.regexp_replace("part", r"(?is)^<h2\b[^>]*>.*?</h2>", "")))\
        .otherwise(plain_text(F.col("part")))
    typed = rows.select("page_id", "position", heading.alias("heading"), body.alias("body"))
    return typed.groupBy("page_id", "heading").agg(
        F.min("position").alias("position"), F.max_by("body", "position").alias("body"))


def section_roles(sections: DataFrame, content_type: str = "review") -> DataFrame:
    """One row per page with the body filling each role. Reviews fall back to
    pros and cons for the verdict and append the FAQ to it; content types
    without rules join all bodies in page order."""
    rules = ROLE_HEADINGS.get(content_type)
    if rules is None:
        ordered = sections.groupBy("page_id").agg(
            F.array_sort(F.collect_list(F.struct("position", "body"))).alias("s"))
        return ordered.select("page_id", F.array_join(F.transform("s", lambda x: x["body"]), "\n")
                              .alias("body"))
    headed = sections.where(F.col("heading") != "")
    picks = [F.min_by("body", F.when(F.col("heading").rlike(pattern), F.col("position"))).alias(role)
             for role, pattern in rules.items()]
    roles = headed.groupBy("page_id").agg(*picks)
    intro = sections.where(F.col("heading") == "").select("page_id", F.col("body").alias("intro"))
    out = sections.select("page_id").distinct().join(intro, "page_id", "left") \
        .join(roles, "page_id", "left")
    if content_type == "review":
        faq = F.coalesce(F.col("faq"), F.lit(""))
        verdict = F.concat(F.coalesce(F.col("verdict"), F.col("pros"), F.lit("")),
                           F.when(faq != "", F.concat(F.lit("\n"), faq)).otherwise(F.lit("")))
        out = out.withColumn("verdict", verdict)
    return out


# ---------------------------------------------------------------- jobs over a landing folder

def _pages(spark: SparkSession, path: str) -> DataFrame:
    return Extracts(spark, path).raw("pages")


def _posts(spark: SparkSession, path: str) -> DataFrame:
    """The review site's posts and pages in the form of page documents."""
    return Extracts(spark, path).raw("site_posts").select(
        F.col("id").alias("page_id"), F.col("link").alias("url"), F.col("content.rendered").alias("html"))


def page_text_at(spark: SparkSession, path: str) -> DataFrame:
    return page_text(_pages(spark, path))


def outbound_links_at(spark: SparkSession, path: str) -> DataFrame:
    return outbound_links(_posts(spark, path))


def page_sections_at(spark: SparkSession, path: str) -> DataFrame:
    return page_sections(_posts(spark, path))


def section_roles_at(spark: SparkSession, path: str, content_type: str = "review") -> DataFrame:
    return section_roles(page_sections(_posts(spark, path)), content_type)
