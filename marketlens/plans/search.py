"""Organic search views: opportunities, content gaps, weekly ranking trends,
per-site reports and the click-through gap against a position benchmark.

Every view reads the settled organic rows of its own window only: the day
filter is applied to the raw extract before the newest-pull settle, so the
settle's shuffle carries just the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import ratio, round_half_up, week_start
from marketlens.operators.ranking import top_k, top_k_per_group
from marketlens.plans import calendar
from marketlens.plans.loads import Tables

# Search property analysed by the per-site reports unless another is given.
DEFAULT_SITE = "example-shop.test"
# Intent word presets: product words (impressions above 20) and comparison
# phrases (impressions above 50).
PRODUCT_WORDS = ["tent", "backpack", "bottle", "jacket", "sleeping", "stool", "headlamp",
                 "hammock", "poles", "beanie"]
COMPARISON_WORDS = [" vs ", "versus", "compare", "alternative", "best"]
INTENT_PRESETS = {"product": (PRODUCT_WORDS, 20), "comparison": (COMPARISON_WORDS, 50)}


def mean_position(c: str = "position") -> Column:
    """Unweighted mean of positions held at two decimals, summed exactly as
    whole hundredths so the result does not depend on summation order."""
    return ratio(F.sum(F.round(F.col(c) * 100)), F.count(c) * 100)


def seo_opportunities(organic: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """(site, query, page) ranking 5 to 20 with at least 100 impressions."""
    recent = organic.where(F.col("query_date") >= F.lit(calendar.days_back(as_of, days)))
    per = recent.groupBy("site", "query", "page").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        mean_position().alias("avg_position"))
    kept = per.where(F.col("avg_position").between(5, 20) & (F.col("impressions") >= 100))
    return kept.select(
        "site", "query", "page", "impressions", "clicks",
        ratio("clicks", "impressions").alias("ctr"), "avg_position",
        round_half_up(F.col("impressions") * (F.lit(1.0) / F.col("avg_position")) * 10, 2)
        .alias("score"),
    )


def seo_content_gaps(organic: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Pages with at least 200 impressions and CTR under 5%, with an action."""
    recent = organic.where(F.col("query_date") >= F.lit(calendar.days_back(as_of, days)))
    per = recent.groupBy("site", "page").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        mean_position().alias("avg_position"), F.countDistinct("query").alias("queries"))
    rows = per.select("site", "page", "impressions", "clicks",
                      ratio("clicks", "impressions").alias("ctr"), "avg_position", "queries")
    kept = rows.where((F.col("impressions") >= 200) & (F.col("ctr") < 0.05))
    pos, ctr = F.col("avg_position"), F.col("ctr")
    action = (F.when(pos <= 5, "optimize_title")
              .when((pos <= 10) & (ctr < 0.03), "optimize_meta")
              .when((pos > 10) & (ctr < 0.02), "review_content")
              .otherwise("monitor"))
    return kept.withColumn("action", action)


def seo_trends(organic: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Week-over-week change in mean position per (site, query, page). The
    lag window is partitioned by the key, which holds at most a handful of
    weekly rows."""
    recent = organic.where(F.col("query_date") >= F.lit(calendar.days_back(as_of, days)))
    weekly = recent.groupBy("site", "query", "page", week_start("query_date").alias("week")).agg(
        mean_position().alias("avg_position"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"))
    w = Window.partitionBy("site", "query", "page").orderBy("week")
    with_prev = weekly.withColumn("prev_position", F.lag("avg_position").over(w)) \
        .where(F.col("prev_position").isNotNull())
    change = F.col("avg_position") - F.col("prev_position")
    trend = F.when(change <= -1, "improving").when(change >= 1, "declining").otherwise("stable")
    return with_prev.select(
        "site", "query", "page", "week",
        round_half_up("avg_position", 2).alias("avg_position"),
        round_half_up("prev_position", 2).alias("prev_position"),
        round_half_up(change, 2).alias("change"),
        "impressions", "clicks", trend.alias("trend"),
    )


def _site_window(organic: DataFrame, site: str, as_of: dt.date, days: int) -> DataFrame:
    return organic.where((F.col("site") == site)
                         & (F.col("query_date") >= F.lit(calendar.days_back(as_of, days))))


def _report_metrics() -> list[Column]:
    return [
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
        round_half_up(ratio(F.sum("clicks"), F.sum("impressions")) * 100, 1).alias("ctr"),
        round_half_up(mean_position(), 1).alias("position"),
    ]


def top_pages(organic: DataFrame, site: str, as_of: dt.date, days: int = 90,
              k: int = 30) -> DataFrame:
    per = _site_window(organic, site, as_of, days).groupBy("page").agg(
        *_report_metrics(), F.countDistinct("query").alias("queries"))
    return top_k(per.where(F.col("impressions") > 100), k,
                 [F.col("clicks").desc_nulls_last(), F.col("page").asc_nulls_first()])


def low_ctr_pages(organic: DataFrame, site: str, as_of: dt.date, days: int = 90,
                  k: int = 20) -> DataFrame:
    per = _site_window(organic, site, as_of, days).groupBy("page").agg(*_report_metrics())
    kept = per.where((F.col("impressions") > 1000) & (F.col("ctr") < 3))
    return top_k(kept, k, [F.col("impressions").desc_nulls_last(), F.col("page").asc_nulls_first()])


def weak_queries(organic: DataFrame, site: str, as_of: dt.date, days: int = 90,
                 k: int = 30) -> DataFrame:
    per = _site_window(organic, site, as_of, days).groupBy("query").agg(
        *_report_metrics(), F.countDistinct("page").alias("pages"))
    kept = per.where((F.col("impressions") > 500) & (F.col("position") > 10))
    return top_k(kept, k, [F.col("impressions").desc_nulls_last(),
                           F.col("query").asc_nulls_first()])


def intent_queries(organic: DataFrame, site: str, as_of: dt.date, words: list[str],
                   floor: int, days: int = 90, k: int = 30) -> DataFrame:
    q = F.lower(F.col("query"))
    hit = None
    for w in words:
        cond = q.contains(w.lower())
        hit = cond if hit is None else hit | cond
    per = _site_window(organic, site, as_of, days).where(hit).groupBy("query").agg(
        *_report_metrics())
    return top_k(per.where(F.col("impressions") > floor), k,
                 [F.col("impressions").desc_nulls_last(), F.col("query").asc_nulls_first()])


def site_totals(organic: DataFrame, site: str, as_of: dt.date, days: int = 90) -> DataFrame:
    return _site_window(organic, site, as_of, days).agg(
        *_report_metrics(), F.countDistinct("query").alias("queries"),
        F.countDistinct("page").alias("pages"))


def ctr_gap(organic: DataFrame, opportunities: DataFrame, as_of: dt.date, days: int = 30,
            min_impressions: int = 200, default_benchmark: float = 0.01,
            own_site_mark: str = "shop") -> DataFrame:
    """Pages of content sites whose CTR trails the mean opportunity CTR at
    their rounded position, with missed clicks and their three largest
    query rows."""
    recent = organic.where((F.col("query_date") >= F.lit(calendar.days_back(as_of, days)))
                           & ~F.col("site").contains(own_site_mark))
    pages = recent.groupBy("page").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        round_half_up(mean_position(), 1).alias("position"),
        round_half_up(ratio(F.sum("clicks"), F.sum("impressions")), 4).alias("ctr"),
    ).where(F.col("impressions") >= min_impressions)
    bench = opportunities.groupBy(
        round_half_up("avg_position", 0).cast("bigint").alias("bucket")).agg(
        F.avg("ctr").alias("benchmark"))
    joined = pages.join(bench,
                        round_half_up("position", 0).cast("bigint") == F.col("bucket"), "left")
    benchmark = F.coalesce(F.col("benchmark"), F.lit(default_benchmark))
    gaps = joined.where(benchmark > F.col("ctr")).select(
        "page", "impressions", "clicks", "position", "ctr", benchmark.alias("benchmark_ctr"),
        round_half_up((benchmark - F.col("ctr")) * F.col("impressions"), 0).cast("bigint")
        .alias("missed_clicks"))
    ranked = top_k_per_group(recent.select("page", "query", "impressions"), 3, ["page"],
                             [F.col("impressions").desc(), F.col("query").asc()])
    top_queries = ranked.groupBy("page").agg(
        F.expr("transform(array_sort(collect_list(struct(rank, query))), x -> x.query)")
        .alias("top_queries"))
    return gaps.join(top_queries, "page", "left")


# ---------------------------------------------------------------- jobs over a landing folder

def _setup(spark: SparkSession, path: str, as_of, days: int) -> tuple[Tables, dt.date, DataFrame]:
    t = Tables.at(spark, path)
    as_of = calendar.to_date(as_of) or t.as_of()
    return t, as_of, t.organic(calendar.days_back(as_of, days))


def seo_opportunities_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 30)
    return seo_opportunities(organic, as_of)


def seo_content_gaps_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 30)
    return seo_content_gaps(organic, as_of)


def seo_trends_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 28)
    return seo_trends(organic, as_of)


def top_pages_at(spark: SparkSession, path: str, site: str = DEFAULT_SITE, as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 90)
    return top_pages(organic, site, as_of)


def low_ctr_pages_at(spark: SparkSession, path: str, site: str = DEFAULT_SITE,
                     as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 90)
    return low_ctr_pages(organic, site, as_of)


def weak_queries_at(spark: SparkSession, path: str, site: str = DEFAULT_SITE,
                    as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 90)
    return weak_queries(organic, site, as_of)


def intent_queries_at(spark: SparkSession, path: str, site: str = DEFAULT_SITE,
                      preset: str = "product", as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 90)
    words, floor = INTENT_PRESETS[preset]
    return intent_queries(organic, site, as_of, words, floor)


def site_totals_at(spark: SparkSession, path: str, site: str = DEFAULT_SITE,
                   as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 90)
    return site_totals(organic, site, as_of)


def ctr_gap_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    _, as_of, organic = _setup(spark, path, as_of, 30)
    return ctr_gap(organic, seo_opportunities(organic, as_of), as_of)
