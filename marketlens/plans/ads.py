"""Ad platform views: stacked daily facts, ROAS against shop revenue, trends,
creative and keyword performance, and the ad reports built on them.

Every view first reduces the facts to the grain it reports (a day, an ad, a
keyword), so windows without a partition key only ever see one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.channels import is_search_order, is_social_order
from marketlens.functions.exprs import ratio
from marketlens.operators.ranking import top_k
from marketlens.plans import calendar
from marketlens.plans.loads import Tables, is_valid_order

DAILY_PERFORMANCE_COLUMNS = [
    "date", "platform", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id",
    "ad_name", "impressions", "clicks", "spend", "ctr", "conversions", "conversion_value",
]


def daily_performance(social: DataFrame, search: DataFrame) -> DataFrame:
    """Social (day, ad) and search (day, ad group) facts in one table."""
    meta = social.select(
        F.col("date_start").alias("date"), F.lit("meta").alias("platform"),
        "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name",
        "impressions", "clicks", "spend", "ctr",
        F.col("purchases").cast("double").alias("conversions"),
        F.col("purchase_value").alias("conversion_value"),
    )
    google = search.select(
        F.col("date_start").alias("date"), F.lit("google_ads").alias("platform"),
        F.col("campaign_id").cast("string").alias("campaign_id"), "campaign_name",
        F.col("ad_group_id").cast("string").alias("adset_id"),
        F.col("ad_group_name").alias("adset_name"),
        F.lit(None).cast("string").alias("ad_id"), F.lit(None).cast("string").alias("ad_name"),
        "impressions", "clicks", "spend", "ctr", "conversions", "conversion_value",
    )
    return meta.unionByName(google)


TRUE_ROAS_COLUMNS = [
    "date", "meta_spend", "meta_reported_revenue", "meta_shop_revenue", "meta_orders",
    "google_spend", "google_reported_revenue", "google_shop_revenue", "google_orders",
    "meta_roas", "meta_reported_roas", "google_roas", "revenue_gap", "blended_roas",
]


def true_roas(social: DataFrame, search: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: each platform's spend and reported revenue beside the valid
    shop orders its campaign tags credit it with.

    The four daily sums are stacked and summed per day in one aggregate
    instead of three full outer joins; a day missing from a source keeps NULL
    for that source's columns.
    """
    valid = orders.where(is_valid_order())
    meta_orders = valid.where(is_social_order("utm_source")).select(
        F.col("order_date").alias("date"),
        F.col("total_price").alias("meta_shop_revenue"), F.lit(1).alias("meta_orders"))
    google_orders = valid.where(is_search_order("utm_source", "utm_medium")).select(
        F.col("order_date").alias("date"),
        F.col("total_price").alias("google_shop_revenue"), F.lit(1).alias("google_orders"))
    meta = social.select(F.col("date_start").alias("date"), F.col("spend").alias("meta_spend"),
                         F.col("purchase_value").alias("meta_reported_revenue"))
    google = search.select(F.col("date_start").alias("date"), F.col("spend").alias("google_spend"),
                           F.col("conversion_value").alias("google_reported_revenue"))
    stacked = (meta.unionByName(google, allowMissingColumns=True)
               .unionByName(meta_orders, allowMissingColumns=True)
               .unionByName(google_orders, allowMissingColumns=True))
    sums = ["meta_spend", "meta_reported_revenue", "meta_shop_revenue", "google_spend",
            "google_reported_revenue", "google_shop_revenue"]
    daily = stacked.where(F.col("date").isNotNull()).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.sum("meta_orders").cast("bigint").alias("meta_orders"),
        F.sum("google_orders").cast("bigint").alias("google_orders"),
    )
    z = _zero
    return daily.select(
        "date", "meta_spend", "meta_reported_revenue", "meta_shop_revenue", "meta_orders",
        "google_spend", "google_reported_revenue", "google_shop_revenue", "google_orders",
        ratio("meta_shop_revenue", "meta_spend").alias("meta_roas"),
        ratio("meta_reported_revenue", "meta_spend").alias("meta_reported_roas"),
        ratio("google_shop_revenue", "google_spend").alias("google_roas"),
        (z("meta_reported_revenue") - z("meta_shop_revenue")).alias("revenue_gap"),
        ratio(z("meta_shop_revenue") + z("google_shop_revenue"),
              z("meta_spend") + z("google_spend")).alias("blended_roas"),
    )


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def roas_trends(roas: DataFrame) -> DataFrame:
    """Rolling 7- and 30-row means and 1- and 7-row changes over the daily
    ROAS rows. The window has no partition key, which is safe because the
    input holds one row per day."""
    w = Window.orderBy("date")

    def last(n: int) -> Window:
        return w.rowsBetween(-(n - 1), Window.currentRow)

    return roas.select(
        "date", "meta_spend", "meta_shop_revenue",
        F.avg("meta_spend").over(last(7)).alias("spend_7d"),
        F.avg("meta_shop_revenue").over(last(7)).alias("revenue_7d"),
        F.avg("meta_orders").over(last(7)).alias("orders_7d"),
        F.avg("blended_roas").over(last(7)).alias("roas_7d"),
        F.avg("meta_spend").over(last(30)).alias("spend_30d"),
        F.avg("meta_shop_revenue").over(last(30)).alias("revenue_30d"),
        F.avg("blended_roas").over(last(30)).alias("roas_30d"),
        (F.col("meta_spend") - F.lag("meta_spend", 1).over(w)).alias("spend_change_1d"),
        (F.col("meta_spend") - F.lag("meta_spend", 7).over(w)).alias("spend_change_7d"),
        (F.col("meta_shop_revenue") - F.lag("meta_shop_revenue", 1).over(w))
        .alias("revenue_change_1d"),
        (F.col("meta_shop_revenue") - F.lag("meta_shop_revenue", 7).over(w))
        .alias("revenue_change_7d"),
    )


def roas_tier(roas: Column) -> Column:
    return (F.when(roas >= 3, "top_performer").when(roas >= 2, "good")
            .when(roas >= 1, "marginal").otherwise("underperformer"))


def creative_performance(creatives: DataFrame, social: DataFrame) -> DataFrame:
    """Lifetime totals per (ad, ad name) over days with spend, beside each
    creative, with a ROAS tier and a health flag."""
    per_ad = social.where(F.col("spend") > 0).groupBy("ad_id", "ad_name").agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("purchases").alias("purchases"),
        F.sum("purchase_value").alias("purchase_value"),
        F.min("date_start").alias("first_day"),
        F.max("date_start").alias("last_day"),
        F.countDistinct("date_start").alias("active_days"),
    ).select(
        "*",
        ratio("purchase_value", "spend").alias("roas"),
        (ratio("clicks", "impressions") * 100).alias("ctr"),
        ratio("spend", "purchases").alias("cpa"),
    )
    joined = creatives.select("creative_id", "ad_id", "title", "body").join(
        per_ad, "ad_id", "left")
    health = (
        F.when((F.col("active_days") >= 14) & (F.col("ctr") < 1), "possible_fatigue")
        .when((F.col("roas") < 0.5) & (F.col("spend") > 50), "cut_candidate")
        .otherwise("healthy")
    )
    return joined.select(
        "creative_id", "ad_id", "ad_name", "title", "body", "spend", "impressions", "clicks",
        "purchases", "purchase_value", "roas", "ctr", "cpa", "first_day", "last_day",
        "active_days", roas_tier(F.col("roas")).alias("tier"), health.alias("health"),
    )


def creative_flags(perf: DataFrame, long_days: int = 30, min_impressions: int = 1000,
                   min_purchases: int = 10, pause_roas: float = 0.5) -> DataFrame:
    """Ads that ran too long, have enough data to judge, or should be paused."""
    return perf.where(F.col("spend").isNotNull()).select(
        "creative_id", "ad_name",
        (F.col("active_days") > long_days).alias("long_running"),
        ((F.col("impressions") >= min_impressions) & (F.col("purchases") >= min_purchases))
        .alias("ready_to_judge"),
        (F.col("roas") < pause_roas).alias("pause_candidate"),
    )


def keyword_performance(terms: DataFrame, keywords: DataFrame) -> DataFrame:
    """All-time term totals per keyword, campaign and ad group, with quality
    fields of the matching keyword criteria and a tier."""
    per_kw = terms.groupBy("keyword_text", "match_type", "campaign_id", "campaign_name",
                           "ad_group_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"),
        F.countDistinct("date_start").alias("active_days"),
    )
    quality = keywords.select("keyword_text", "ad_group_id", "quality_score", "expected_ctr",
                              "ad_relevance", "landing_page_experience")
    joined = per_kw.join(quality, ["keyword_text", "ad_group_id"], "left")
    roas = ratio("conversion_value", "spend")
    conv = F.col("conversions")
    tier = (
        F.when((roas >= 3) & (conv >= 3), "top_performer")
        .when((roas >= 2) & (conv >= 1), "good")
        .when(roas >= 1, "marginal")
        .when((F.col("spend") > 10) & (conv == 0), "wasted_spend")
        .otherwise("underperformer")
    )
    return joined.select(
        "keyword_text", "match_type", "campaign_id", "campaign_name", "ad_group_id",
        "impressions", "clicks", "spend", "conversions", "conversion_value",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("spend", "conversions").alias("cpa"),
        roas.alias("roas"), "active_days", "quality_score", "expected_ctr", "ad_relevance",
        "landing_page_experience", tier.alias("tier"),
    )


def search_term_waste(terms: DataFrame, min_spend: float = 5.0) -> DataFrame:
    """Terms with spend and no conversions at all, with where they ran."""
    per_term = terms.where(F.col("spend") > 0).groupBy("search_term").agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.countDistinct("date_start").alias("days_seen"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.sort_array(F.collect_set(F.when(F.col("keyword_text") != "", F.col("keyword_text"))))
        .alias("keywords"),
    )
    return per_term.where((F.col("conversions") == 0) & (F.col("spend") >= min_spend)).select(
        "search_term", "spend", "impressions", "clicks",
        ratio("clicks", "impressions").alias("ctr"), "days_seen", "campaigns", "keywords",
    )


def top_ads_daily(perf: DataFrame, day: dt.date, k: int = 10) -> DataFrame:
    rows = perf.where((F.col("date") == F.lit(day)) & (F.col("spend") > 0)).select(
        "platform", "campaign_name", "adset_id", "ad_id", "ad_name", "spend",
        "conversion_value", ratio("conversion_value", "spend").alias("roas"))
    order = [F.col("conversion_value").desc_nulls_last(), F.col("platform").asc_nulls_first(),
             F.col("adset_id").asc_nulls_first(), F.col("ad_id").asc_nulls_first()]
    return top_k(rows, k, order)


def top_ads_weekly(perf: DataFrame, start: dt.date, end: dt.date, k: int = 15) -> DataFrame:
    grouped = perf.where(F.col("date").between(F.lit(start), F.lit(end)) & (F.col("spend") > 0)) \
        .groupBy("ad_name", "campaign_name").agg(
            F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
            F.sum("conversion_value").alias("conversion_value"))
    rows = grouped.select("*", ratio("conversion_value", "spend").alias("roas"),
                          (ratio("clicks", "impressions") * 100).alias("ctr"))
    order = [F.col("conversion_value").desc_nulls_last(),
             F.col("campaign_name").asc_nulls_first(), F.col("ad_name").asc_nulls_first()]
    return top_k(rows, k, order)


def roas_reconciliation(roas: DataFrame, k: int = 14) -> DataFrame:
    rows = roas.where(F.col("meta_spend") > 0).select(
        "date", "meta_spend", "meta_reported_revenue", "meta_shop_revenue", "revenue_gap",
        "meta_reported_roas", "meta_roas")
    return rows.orderBy(F.col("date").desc()).limit(k)


def campaign_efficiency(perf: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    recent = perf.where((F.col("date") >= F.lit(calendar.days_back(as_of, days)))
                        & (F.col("spend") > 0))
    return recent.groupBy("platform", "campaign_id", "campaign_name").agg(
        F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"),
        F.countDistinct("date").alias("active_days"),
    ).select("platform", "campaign_id", "campaign_name", "spend", "impressions", "clicks",
             "conversions", "conversion_value",
             ratio("conversion_value", "spend").alias("roas"),
             ratio("spend", "conversions").alias("cpa"), "active_days")


def weekday_pattern(perf: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    recent = perf.where((F.col("date") >= F.lit(calendar.days_back(as_of, days)))
                        & (F.col("spend") > 0))
    return recent.groupBy(
        F.dayofweek("date").cast("bigint").alias("weekday_number"),
        F.date_format("date", "EEEE").alias("weekday"),
    ).agg(
        F.avg("spend").alias("avg_spend"),
        F.avg("conversion_value").alias("avg_revenue"),
        F.avg(ratio("conversion_value", "spend")).alias("avg_roas"),
        F.sum("conversions").alias("conversions"),
    )


def campaign_spend_change(search: DataFrame, as_of: dt.date, n: int = 7) -> DataFrame:
    """Search spend in the last n days against the n days before, per campaign."""
    recent_from = F.lit(calendar.days_back(as_of, n))
    previous_from = F.lit(calendar.days_back(as_of, 2 * n))
    d = F.col("date_start")
    per = search.groupBy("campaign_id").agg(
        F.max_by("campaign_name", "date_start").alias("campaign_name"),
        F.coalesce(F.sum(F.when(d >= recent_from, F.col("spend"))), F.lit(0.0)).alias("recent"),
        F.coalesce(F.sum(F.when((d >= previous_from) & (d < recent_from), F.col("spend"))),
                   F.lit(0.0)).alias("previous"),
    )
    return per.select("campaign_id", "campaign_name", "recent", "previous",
                      ratio(F.col("recent") - F.col("previous"), "previous").alias("change"))


def kill_switch(roas: DataFrame, as_of: dt.date, days: int = 14, floor: float = 1.0) -> DataFrame:
    """One row advising a full pause when blended efficiency is under the floor."""
    z = _zero
    totals = roas.where(F.col("date") >= F.lit(calendar.days_back(as_of, days))).agg(
        F.coalesce(F.sum(z("meta_spend") + z("google_spend")), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum(z("meta_shop_revenue") + z("google_shop_revenue")), F.lit(0.0))
        .alias("revenue"),
    )
    eff = ratio("revenue", "spend")
    return totals.select("spend", "revenue", eff.alias("efficiency"),
                         F.coalesce(eff < floor, F.lit(False)).alias("pause"))


def keyword_expansion(terms: DataFrame, keywords: DataFrame, k: int = 20) -> DataFrame:
    """Converting terms that are not yet an enabled keyword."""
    per_term = terms.where(F.col("conversions") > 0).groupBy("search_term").agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"))
    enabled = keywords.where(F.col("status") == "ENABLED").select(
        F.lower("keyword_text").alias("_kw")).distinct()
    fresh = per_term.join(enabled, F.lower(per_term["search_term"]) == enabled["_kw"], "left_anti")
    rows = fresh.select("search_term", "spend", "clicks", "conversions", "conversion_value",
                        ratio("conversion_value", "spend").alias("roas"))
    return top_k(rows, k, [F.col("conversion_value").desc_nulls_last(),
                           F.col("search_term").asc_nulls_first()])


def recent_terms(terms: DataFrame, as_of: dt.date, days: int = 14, k: int = 50) -> DataFrame:
    recent = terms.where(F.col("date_start") >= F.lit(calendar.days_back(as_of, days)))
    per = recent.groupBy("search_term", "campaign_name").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"),
        F.countDistinct("date_start").alias("days_seen"))
    rows = per.select("search_term", "campaign_name", "impressions", "clicks", "spend",
                      "conversions", "conversion_value",
                      ratio("conversion_value", "spend").alias("roas"), "days_seen")
    return top_k(rows, k, [F.col("spend").desc_nulls_last(), F.col("search_term").asc_nulls_first(),
                           F.col("campaign_name").asc_nulls_first()])


# ---------------------------------------------------------------- jobs over a landing folder

def _as_of(t: Tables, as_of) -> dt.date:
    return calendar.to_date(as_of) or t.as_of()


def _performance(t: Tables, since: dt.date, until: dt.date | None = None) -> DataFrame:
    return daily_performance(t.social_daily(since, until), t.search_daily(since, until))


def daily_performance_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return daily_performance(t.social_daily(), t.search_daily())


def true_roas_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return true_roas(t.social_daily(), t.search_daily(), t.orders())


def roas_trends_at(spark: SparkSession, path: str) -> DataFrame:
    return roas_trends(true_roas_at(spark, path))


def creative_performance_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return creative_performance(t.creatives(), t.social_daily())


def creative_flags_at(spark: SparkSession, path: str) -> DataFrame:
    return creative_flags(creative_performance_at(spark, path))


def keyword_performance_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return keyword_performance(t.search_terms(), t.keywords())


def search_term_waste_at(spark: SparkSession, path: str) -> DataFrame:
    return search_term_waste(Tables.at(spark, path).search_terms())


def top_ads_daily_at(spark: SparkSession, path: str, day=None) -> DataFrame:
    t = Tables.at(spark, path)
    day = calendar.to_date(day) or t.as_of()
    return top_ads_daily(_performance(t, day, day), day)


def top_ads_weekly_at(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    t = Tables.at(spark, path)
    if start is None:
        start, end = calendar.last_full_week(t.as_of())
    start, end = calendar.to_date(start), calendar.to_date(end)
    return top_ads_weekly(_performance(t, start, end), start, end)


def roas_reconciliation_at(spark: SparkSession, path: str) -> DataFrame:
    return roas_reconciliation(true_roas_at(spark, path))


def campaign_efficiency_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return campaign_efficiency(_performance(t, calendar.days_back(as_of, 30)), as_of)


def weekday_pattern_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return weekday_pattern(_performance(t, calendar.days_back(as_of, 30)), as_of)


def campaign_spend_change_at(spark: SparkSession, path: str, as_of=None, n: int = 7) -> DataFrame:
    t = Tables.at(spark, path)
    return campaign_spend_change(t.search_daily(), _as_of(t, as_of), n)


def kill_switch_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    since = calendar.days_back(as_of, 14)
    return kill_switch(true_roas(t.social_daily(since), t.search_daily(since), t.orders(since)), as_of)


def keyword_expansion_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return keyword_expansion(t.search_terms(), t.keywords())


def recent_terms_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return recent_terms(t.search_terms(calendar.days_back(as_of, 14)), as_of)


def ad_copy_performance(assets: DataFrame, search: DataFrame, as_of: dt.date,
                        days: int = 30) -> DataFrame:
    """Each search ad text asset with its ad group's totals, ROAS and CTR over
    the window. Facts are summed per ad group before the join, so repeated
    asset rows do not multiply the sums; assets without data keep NULLs."""
    recent = search.where(F.col("date_start") >= F.lit(calendar.days_back(as_of, days)))
    per_group = recent.groupBy("ad_group_id").agg(
        F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"))
    joined = assets.join(per_group, "ad_group_id", "left")
    return joined.select(
        *assets.columns, "spend", "impressions", "clicks", "conversions", "conversion_value",
        ratio("conversion_value", "spend").alias("roas"),
        ratio("clicks", "impressions").alias("ctr"))


def ad_copy_performance_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    assets = t.raw("ad_objects").where(F.col("kind") == "search_text_asset").select(
        F.col("id").alias("asset_id"), "campaign_id", "ad_group_id", "ad_id", "asset_type", F.col("asset_text").alias("text"), "performance_label", "status")
    return ad_copy_performance(assets, t.search_daily(calendar.days_back(as_of, 30)), as_of)
