"""Help for writers: the published post that fits a topic best, and how a draft reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import ratio
from marketlens.plans.posts import draft_catalog_at, word_count
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.extracts import Extracts

# Fewest internal links of a draft, per content type.
LEAST_LINKS = {"review": 3, "comparison": 2, "how_to": 2, "landing_page": 1, "educational": 2}
# Percent of the words that the keyword may take up, and the school grade that should be enough to read a draft.
KEYWORD_DENSITY = (0.5, 2.0)
READING_GRADE = 8


def _words(text: str | Column) -> Column:
    lowered = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]+"), 0))


def match_posts(topics: DataFrame, posts: DataFrame, preferred: str = "reviews/") -> DataFrame:
    """The post that fits each topic best: ``topic``, the ``name`` looked for (a
    topic "a vs b" looks for both), ``post_id``, ``url``, ``title`` and ``score``.

    A word of the name counts 2 when it is in the post's address and 1 when it
    is only in the title; posts without a common word never match. Posts whose
    path holds the ``preferred`` text go first if any of them matches. Of
    equal posts the one with the smallest id wins."""
    name = F.explode(F.split(F.lower(F.trim("topic")), r"\s+vs\.?\s+"))
    names = topics.select("topic").distinct().select("topic", name.alias("name")).withColumn("words", F.array_sort(_words("name")))
    path = F.regexp_replace("url", r"^\w+://[^/]*", "")
    known = posts.select("post_id", "url", "title", _words(path).alias("in_url"), _words("title").alias("in_title"))
    first = F.coalesce(F.contains(path, F.lit(preferred)), F.lit(False))
    wanted = names.select("words").distinct()
    best = _best_posts(wanted, known.where(first))
    rest = _best_posts(wanted.join(best, "words", "left_anti"), known.where(~first))
    return names.join(best.unionByName(rest), "words").select("topic", "name", "post.*", "score")


def _best_posts(wanted: DataFrame, posts: DataFrame) -> DataFrame:
    """The best post of each set of ``words``.

    Posts are looked up by the rarest word of a set first. The posts that lack
    it can only score with the other words, so most sets are settled before
    their frequent words are ever looked up."""
    ensure_checkpoint_dir(posts.sparkSession)
    index = posts.select(F.explode(F.array_union("in_url", "in_title")).alias("word"), F.struct("post_id", "url", "title").alias("post"), "in_url", "in_title")
    rarity = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Words that no post holds can't score and are left out.
    ranked = wanted.select("words", F.explode("words").alias("word")).join(rarity, "word").groupBy("words").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    waiting = ranked.select("words", F.col("ranked.word").alias("ranked"), F.lit(0).alias("score"),
                            F.lit(None).cast("struct<post_id:bigint,url:string,title:string>").alias("post")).checkpoint()
    points = F.aggregate("ranked", F.lit(0), lambda n, w: n + F.when(F.array_contains("in_url", w), 2)
                         .when(F.array_contains("in_title", w), 1).otherwise(0))
    settled, turn = [waiting.limit(0).select("words", "post", "score")], 0
    while not waiting.isEmpty():
        found = waiting.withColumn("word", F.col("ranked")[turn]).join(index.withColumnRenamed("post", "_post"), "word") \
            .select("words", points.alias("_score"), "_post").groupBy("words").agg(
                F.max("_score").alias("_score"), F.max_by("_post", F.struct("_score", -F.col("_post.post_id"))).alias("_post"))
        better = (F.col("_score") > F.col("score")) | ((F.col("_score") == F.col("score")) & (F.col("_post.post_id") < F.col("post.post_id")))
        turn += 1
        waiting = waiting.join(found, "words", "left").select(
            "words", "ranked", F.when(better, F.col("_score")).otherwise(F.col("score")).alias("score"),
            F.when(better, F.col("_post")).otherwise(F.col("post")).alias("post")).checkpoint()
        # Posts not seen yet hold none of the words looked up so far.
        done = (F.size("ranked") <= turn) | (F.col("score") > 2 * (F.size("ranked") - turn))
        settled.append(waiting.where(done).select("words", "post", "score"))
        waiting = waiting.where(~done)
    return reduce(DataFrame.unionByName, settled)


def audit_style(catalog: DataFrame, own_hosts: tuple[str, ...] = ()) -> DataFrame:
    """How each draft reads, and what to change (``issues``).

    ``keyword_density``: percent of the words taken up by the keyword phrase.
    ``internal_links``: links without a host or to one of ``own_hosts``.
    ``images_without_alt``: images that say nothing to a screen reader.
    ``reading_grade``: Flesch-Kincaid grade, a run of vowels counting as a syllable."""
    body = F.coalesce("body", F.lit(""))
    targets = F.regexp_extract_all(body, F.lit(r"(?<!!)\[[^\]]*\]\(\s*([^)\s]+)"), 1)
    own = lambda url: reduce(Column.__or__, [F.regexp_extract(url, r"^\w+://([^/]+)", 1) == h for h in own_hosts], ~url.rlike(r"^(\w+:|//|#)"))
    # What is left to read: link texts without their targets, and no images, tags or heading signs.
    prose = F.regexp_replace(F.regexp_replace(F.regexp_replace(body, r"!\[[^\]]*\]\([^)]*\)|<[^>]*>", " "), r"\]\([^)]*\)", " "), r"[#*_`\[]+", " ")
    texts = catalog.select(
        "text_id", "title", "content_type", "keyword", prose.alias("prose"),
        F.size(F.filter(targets, own)).cast("bigint").alias("internal_links"),
        F.regexp_count(body, F.lit(r'!\[\s*\]\(|<img(?![^>]*\balt="[^"]+")[^>]*>')).cast("bigint").alias("images_without_alt"))
    plain = F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(F.lower("prose"), F.lit(r"[\p{L}\p{N}'’]+"), 0), "  "), F.lit(" "))
    phrase = F.concat(F.lit(" "), F.regexp_replace(F.trim("keyword"), r"\s+", "  "), F.lit(" "))
    measured = texts.withColumn("plain", plain).withColumn("words", word_count("plain")).withColumn(
        "times", F.when(F.trim("keyword") != "", (F.length("plain") - F.length(F.replace("plain", phrase, F.lit("")))) / F.length(phrase)).otherwise(0))
    sentences = F.greatest(F.lit(1), F.regexp_count("prose", F.lit(r"[.!?]+(?=\s|$)|\R\s*\R")))
    syllables = F.regexp_count("plain", F.lit(r"[aeiouyáéíóúüäö]+")) + F.regexp_count("plain", F.lit(r" [^aeiouyáéíóúüäö ]+(?= )"))
    density, grade = F.round(100 * F.col("times") * word_count("keyword") / F.nullif("words", F.lit(0)), 2), \
        F.round(0.39 * F.col("words") / sentences + 11.8 * ratio(syllables, "words") - 15.59, 1)
    least = F.lit(0)
    for kind, n in LEAST_LINKS.items():
        least = F.when(F.col("content_type") == kind, n).otherwise(least)
    rows = measured.select("text_id", "title", "content_type", density.alias("keyword_density"), "internal_links", "images_without_alt",
                           grade.alias("reading_grade"), least.alias("_least"))
    rules = [("keyword too rare", F.col("keyword_density") < KEYWORD_DENSITY[0]), ("keyword too frequent", F.col("keyword_density") > KEYWORD_DENSITY[1]),
             ("too few internal links", F.col("internal_links") < F.col("_least")), ("image without alt text", F.col("images_without_alt") > 0),
             ("hard to read", F.col("reading_grade") > READING_GRADE)]
    return rows.withColumn("issues", F.array_compact(F.array(*[F.when(test, F.lit(issue)) for issue, test in rules]))).drop("_least")


# ---------------------------------------------------------------- jobs over a landing folder

def match_posts_at(spark: SparkSession, path: str) -> DataFrame:
    """The best published post for the keyword of every draft."""
    x = Extracts(spark, path)
    topics = x.raw("landed_texts").where((F.col("job") == "draft") & (F.trim("target_keyword") != "")).select(F.lower(F.trim("target_keyword")).alias("topic"))
    posts = x.raw("site_posts").where("status = 'publish'").select(F.col("id").alias("post_id"), F.col("link").alias("url"), F.col("title.rendered").alias("title"))
    return match_posts(topics, posts)


def audit_style_at(spark: SparkSession, path: str) -> DataFrame:
    return audit_style(draft_catalog_at(spark, path))
