"""Content performance: each published post's organic search results and the
visits, buyers and revenue of its page, with a performance tier, and the
status moves that follow from the tier.

Search rows are aggregated per page and events per (page, user) before
anything is joined to the posts, so both joins see one row per page. Links
agree with or without a last slash, and visits whatever follows the path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import iso_date, ratio
from marketlens.plans import calendar
from marketlens.plans.loads import Tables, days_since_filter, page_location
from marketlens.plans.search import mean_position

POST_COLUMNS = ["post_id", "url", "title", "status", "publish_date"]


def page_url(location: Column) -> Column:
    """The page location as a full URL: ``https://`` is added only when the
    location has no scheme."""
    return F.when(location.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), location) \
        .otherwise(F.concat(F.lit("https://"), location))


def published_posts(posts: DataFrame) -> DataFrame:
    """The public posts of the review site with the day they went online."""
    return posts.where((F.col("type") == "posts") & (F.col("status") == "publish")).select(
        F.col("id").alias("post_id"), F.col("link").alias("url"), F.col("title.rendered").alias("title"),
        F.lit("published").alias("status"), iso_date("date").alias("publish_date"))


def _link(url: Column) -> Column:
    return F.rtrim(F.regexp_extract(url, r"^[^?#]*", 0), F.lit("/"))


def content_performance(posts: DataFrame, organic: DataFrame, raw_events: DataFrame,
                        as_of: dt.date) -> DataFrame:
    month_ago = calendar.days_back(as_of, 30)
    week_ago = F.lit(calendar.days_back(as_of, 7))
    recent = organic.where(F.col("query_date") >= F.lit(month_ago))
    in_week = F.col("query_date") >= week_ago
    search = recent.groupBy(_link(F.col("page")).alias("_link")).agg(
        mean_position().alias("position_30d"),
        F.sum(F.when(in_week, F.col("impressions")).otherwise(0)).alias("impressions_7d"),
        F.sum(F.when(in_week, F.col("clicks")).otherwise(0)).alias("clicks_7d"),
    ).withColumn("ctr_7d", ratio("clicks_7d", "impressions_7d"))
    events = days_since_filter(raw_events, month_ago).where(
        F.col("event_name").isin("session_start", "purchase"))
    per_user = events.select(
        _link(page_url(page_location())).alias("_link"), "user_pseudo_id", "event_name",
        F.col("ecommerce.purchase_revenue").alias("revenue"),
    ).where(F.col("_link").isNotNull()).groupBy("_link", "user_pseudo_id").agg(
        F.max(F.col("event_name") == "session_start").alias("visited"),
        F.max(F.col("event_name") == "purchase").alias("bought"),
        F.sum(F.when(F.col("event_name") == "purchase", F.col("revenue"))).alias("revenue"))
    visits = per_user.groupBy("_link").agg(
        F.count_if("visited").alias("session_users"), F.count_if("bought").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    age = F.datediff(F.lit(as_of), F.col("publish_date"))
    joined = posts.select(*POST_COLUMNS, _link(F.col("url")).alias("_link")).join(search, "_link", "left").join(visits, "_link", "left")
    clicks, pos, impr = F.col("clicks_7d"), F.col("position_30d"), F.col("impressions_7d")
    tier = (F.when((clicks >= 50) & (pos <= 5), "top_performer")
            .when((clicks >= 20) & (pos <= 10), "good")
            .when((impr >= 100) & (clicks < 5), "underperforming")
            .when(age < 14, "too_early")
            .otherwise("monitor"))
    return joined.select(*POST_COLUMNS, age.alias("age_days"), "position_30d",
                         "impressions_7d", "clicks_7d", "ctr_7d", "session_users", "buyers",
                         "revenue", tier.alias("tier"))


def content_status(performance: DataFrame, now: dt.datetime, min_age: int = 14,
                   stale_age: int = 30) -> DataFrame:
    """Mature posts move to ``performing`` (top tier) or ``underperforming``
    (underperforming and older than ``stale_age``); only moved rows get a
    new ``updated_at``."""
    mature = (F.col("age_days") >= min_age) & ~F.coalesce(
        F.col("status").isin("draft", "retired"), F.lit(False))
    new_status = (F.when(mature & (F.col("tier") == "top_performer"), F.lit("performing"))
                  .when(mature & (F.col("tier") == "underperforming")
                        & (F.col("age_days") > stale_age), F.lit("underperforming"))
                  .otherwise(F.col("status")))
    changed = ~F.coalesce(new_status == F.col("status"), F.lit(False))
    return performance.select(
        "post_id", "url", F.col("status").alias("old_status"), new_status.alias("status"),
        "tier", changed.alias("changed"),
        F.when(changed, F.lit(now)).alias("updated_at"))


# ---------------------------------------------------------------- jobs over a landing folder

def content_performance_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = calendar.to_date(as_of) or t.as_of()
    return content_performance(published_posts(t.raw("site_posts")), t.organic(calendar.days_back(as_of, 30)), t.raw("web_hits"), as_of)


def content_status_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    as_of = calendar.to_date(as_of) or Tables.at(spark, path).as_of()
    return content_status(content_performance_at(spark, path, as_of), dt.datetime.combine(as_of, dt.time(12, 0)))
