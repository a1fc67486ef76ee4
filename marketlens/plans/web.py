"""Web analytics views: purchase attribution, channel revenue, the funnel,
item insights and the reports built on them.

The event export is large and holds one crawler-like visitor with a big
share of all rows. Every view filters the reporting window on the raw
``event_date`` text first (a pushed Parquet filter), and distinct-user counts
are taken in two aggregation steps (per user, then per group) so no single
visitor's rows are funnelled through one task and no ``Expand`` multiplies
the input per distinct count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.channels import marketing_channel, source_type, traffic_group
from marketlens.functions.exprs import month_label, ratio, ratio_or_zero, round_half_up, ymd
from marketlens.operators.latest import latest_per_key
from marketlens.operators.ranking import top_k
from marketlens.plans import calendar
from marketlens.plans.loads import Tables, days_since_filter, event_tags

# Funnel steps: (event name, output column), in funnel order.
FUNNEL_STEPS = [
    ("session_start", "sessions"),
    ("page_view", "page_views"),
    ("view_item", "item_views"),
    ("add_to_cart", "add_to_carts"),
    ("begin_checkout", "checkouts"),
    ("purchase", "purchases"),
]

WEB_FUNNEL_COLUMNS = [
    "day", "source", "medium", "sessions", "page_views", "item_views", "add_to_carts",
    "checkouts", "purchases", "cart_rate", "purchase_rate", "conversion_rate",
]


def event_attribution(raw_events: DataFrame, orders: DataFrame, as_of: dt.date,
                      days: int = 90) -> DataFrame:
    """Latest purchase event per transaction id in the window, left-joined to
    the shop order whose id as text equals it."""
    purchases = days_since_filter(raw_events, calendar.days_back(as_of, days)).where(
        (F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull()
    ).select(
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        ymd("event_date").alias("order_date"),
        "user_pseudo_id", *event_tags(raw_events),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        "event_timestamp",
    )
    # Events tied on the timestamp are told apart by the later event day.
    latest = latest_per_key(purchases, ["transaction_id"],
                            ["event_timestamp", "coalesce(order_date, DATE'1970-01-01')"],
                            ["order_date", "user_pseudo_id", "source", "medium", "campaign",
                             "revenue"])
    shop = orders.select(F.col("order_id").cast("string").alias("transaction_id"),
                         "order_id", "total_price", "financial_status")
    return latest.join(shop, "transaction_id", "left").select(
        "transaction_id", "order_date", "user_pseudo_id", "source", "medium", "campaign",
        "revenue", "order_id", "total_price", "financial_status",
    )


def _daily_spend(social: DataFrame, search: DataFrame) -> DataFrame:
    meta = social.groupBy(F.col("date_start").alias("date")).agg(F.sum("spend").alias("spend")) \
        .withColumn("channel", F.lit("meta"))
    google = search.groupBy(F.col("date_start").alias("date")).agg(F.sum("spend").alias("spend")) \
        .withColumn("channel", F.lit("google_ads"))
    return meta.unionByName(google)


def enhanced_roas(attribution: DataFrame, social: DataFrame, search: DataFrame) -> DataFrame:
    """Shop revenue of matched purchases per day and channel beside the paid
    channels' spend."""
    revenue = attribution.where(F.col("order_id").isNotNull()).groupBy(
        F.col("order_date").alias("date"),
        marketing_channel("source", "medium").alias("channel"),
    ).agg(F.sum("total_price").alias("revenue"), F.countDistinct("order_id").alias("orders"))
    joined = revenue.join(_daily_spend(social, search), ["date", "channel"], "left")
    return joined.select("date", "channel", "revenue", "orders", "spend",
                         ratio("revenue", "spend").alias("roas"))


def web_funnel(raw_events: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Distinct users per funnel step per (day, source, medium)."""
    window = days_since_filter(raw_events, calendar.days_back(as_of, days))
    return funnel_from(window)


def funnel_from(events: DataFrame) -> DataFrame:
    """The funnel over any set of raw events (batch or one stream batch)."""
    steps = [name for name, _ in FUNNEL_STEPS]
    tags = event_tags(events)
    keyed = events.where(F.col("event_name").isin(steps)).select(
        ymd("event_date").alias("day"),
        F.coalesce(tags[0], F.lit("(direct)")).alias("source"),
        F.coalesce(tags[1], F.lit("(none)")).alias("medium"),
        "user_pseudo_id", "event_name",
    ).where(F.col("day").isNotNull())
    per_user = keyed.groupBy("day", "source", "medium", "user_pseudo_id").agg(
        *[F.max(F.col("event_name") == name).alias(col) for name, col in FUNNEL_STEPS]
    )
    counts = per_user.groupBy("day", "source", "medium").agg(
        *[F.count_if(F.col(col)).alias(col) for _, col in FUNNEL_STEPS]
    )
    return with_funnel_rates(counts)


def with_funnel_rates(counts: DataFrame) -> DataFrame:
    return counts.select(
        *[c for c in counts.columns if c not in ("cart_rate", "purchase_rate", "conversion_rate")],
        ratio("add_to_carts", "item_views").alias("cart_rate"),
        ratio("purchases", "add_to_carts").alias("purchase_rate"),
        ratio("purchases", "sessions").alias("conversion_rate"),
    )


def product_insights(raw_events: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Item-level view, cart and purchase counts over the window. Exact
    repeated events are counted once."""
    kinds = ["view_item", "add_to_cart", "purchase"]
    window = days_since_filter(raw_events, calendar.days_back(as_of, days)) \
        .where(F.col("event_name").isin(kinds)).distinct()
    items = window.select("event_name", F.explode("items").alias("it")).select(
        "event_name", F.col("it.item_id").alias("item_id"), F.col("it.item_name").alias("item_name"),
        F.col("it.price").alias("price"), F.col("it.quantity").alias("quantity"),
    ).where(F.col("item_name").isNotNull())
    ev = F.col("event_name")
    per_item = items.groupBy("item_name").agg(
        F.min("item_id").alias("item_id"),
        F.count_if(ev == "view_item").alias("views"),
        F.count_if(ev == "add_to_cart").alias("carts"),
        F.count_if(ev == "purchase").alias("purchases"),
        F.sum(F.when(ev == "purchase", F.col("price") * F.col("quantity"))).alias("revenue"),
        F.avg("price").alias("avg_price"),
    )
    return per_item.select(
        "item_name", "item_id", "views", "carts", "purchases", "revenue",
        ratio("carts", "views").alias("view_to_cart"),
        ratio("purchases", "carts").alias("cart_to_purchase"),
        "avg_price",
    )


def channel_summary(social: DataFrame, search: DataFrame, attribution: DataFrame) -> DataFrame:
    """Daily spend, revenue, conversions and ROAS per channel: paid platforms
    from their own reports, organic, referral and direct from matched
    purchases (a purchase can count in two of these)."""
    meta = social.groupBy(F.col("date_start").alias("date")).agg(
        F.sum("spend").alias("spend"), F.sum("purchase_value").alias("revenue"),
        F.sum("purchases").cast("double").alias("conversions"),
    ).withColumn("channel", F.lit("meta"))
    google = search.groupBy(F.col("date_start").alias("date")).agg(
        F.sum("spend").alias("spend"), F.sum("conversion_value").alias("revenue"),
        F.sum("conversions").alias("conversions"),
    ).withColumn("channel", F.lit("google_ads"))
    medium, source = F.lower("medium"), F.lower("source")
    labels = F.array_compact(F.array(
        F.when(medium == "organic", F.lit("organic")),
        F.when(medium == "referral", F.lit("referral")),
        F.when((source == "(direct)") | F.col("source").isNull(), F.lit("direct")),
    ))
    tracked = attribution.where(F.col("order_id").isNotNull()).select(
        F.col("order_date").alias("date"), "order_id", "total_price",
        F.explode(labels).alias("channel"),
    ).groupBy("date", "channel").agg(
        F.lit(None).cast("double").alias("spend"),
        F.sum("total_price").alias("revenue"),
        F.countDistinct("order_id").cast("double").alias("conversions"),
    )
    rows = meta.unionByName(google).unionByName(tracked)
    return rows.select(
        "date", "channel", "spend", "revenue", "conversions",
        round_half_up("conversions", 0).cast("bigint").alias("orders"),
        ratio("revenue", "spend").alias("roas"),
        ratio("spend", "conversions").alias("cpa"),
    )


def weekly_funnel(funnel: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    cols = ["sessions", "item_views", "add_to_carts", "checkouts", "purchases"]
    summed = funnel.where(F.col("day").between(F.lit(start), F.lit(end))) \
        .groupBy("source", "medium").agg(*[F.sum(c).alias(c) for c in cols])
    rows = with_funnel_rates(summed)
    return top_k(rows, k, [F.col("sessions").desc_nulls_last(), F.col("source").asc_nulls_first(),
                           F.col("medium").asc_nulls_first()])


def funnel_steps(funnel: DataFrame, month: str) -> DataFrame:
    """Five ordered (step, users) rows for the month."""
    first, after = calendar.month_bounds(month)
    steps = ["sessions", "item_views", "add_to_carts", "checkouts", "purchases"]
    totals = funnel.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(after))).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in steps])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("step_order"), F.lit(c).alias("step"),
                 F.col(c).alias("users"))
        for i, c in enumerate(steps)
    ]))
    return totals.select(stacked.alias("s")).select("s.*")


def _periods(month: str) -> F.Column:
    target_first, target_after = calendar.month_bounds(month)
    prior_first, _ = calendar.month_bounds(calendar.prior_month(month))
    return (F.when((F.col("day") >= F.lit(target_first)) & (F.col("day") < F.lit(target_after)),
                   F.lit("target"))
            .when((F.col("day") >= F.lit(prior_first)) & (F.col("day") < F.lit(target_first)),
                  F.lit("prior")))


def sessions_cvr(funnel: DataFrame, month: str) -> DataFrame:
    rows = funnel.select(_periods(month).alias("period"),
                         traffic_group("source", "medium").alias("channel"),
                         "sessions", "purchases").where(F.col("period").isNotNull())
    per = rows.groupBy("period", "channel").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("purchases").cast("bigint").alias("purchases"))
    return per.select("period", "channel", "sessions", "purchases",
                      (ratio_or_zero("purchases", "sessions") * 100).alias("cvr"))


# Source types in rule order.
SOURCE_TYPES = ["Paid", "Organic Search", "Review Site", "Email", "Direct / Other"]


def revenue_by_source(attribution: DataFrame, as_of: dt.date,
                      review_domain: str = "example-reviews.test") -> DataFrame:
    """Six months of tracked revenue and purchases per source type, every
    month crossed with every type present, types that never earned dropped."""
    start = calendar.add_months(calendar.month_start(as_of), -5)
    rows = attribution.where(F.col("order_date") >= F.lit(start)).select(
        month_label("order_date").alias("month"),
        source_type("source", "medium", review_domain).alias("source_type"),
        "revenue",
    )
    # Pivot on the fixed type list gives every month a cell per type; the
    # cells are then stacked back into rows and types that never earned are
    # dropped with a per-type window (one partition per type).
    pivoted = rows.groupBy("month").pivot("source_type", SOURCE_TYPES).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    stacked = pivoted.select("month", F.explode(F.array(*[
        F.struct(F.lit(t).alias("source_type"),
                 F.coalesce(F.col(f"`{t}_revenue`"), F.lit(0.0)).alias("revenue"),
                 F.coalesce(F.col(f"`{t}_purchases`"), F.lit(0)).cast("bigint").alias("purchases"))
        for t in SOURCE_TYPES
    ])).alias("c")).select("month", "c.*")
    best = F.max("revenue").over(Window.partitionBy("source_type"))
    return stacked.withColumn("_best", best).where(F.col("_best") > 0).drop("_best")


# ---------------------------------------------------------------- jobs over a landing folder

def _as_of(t: Tables, as_of) -> dt.date:
    return calendar.to_date(as_of) or t.as_of()


def attribution_for(t: Tables, as_of: dt.date, days: int = 90) -> DataFrame:
    return t.x.memo(f"attribution:{as_of}:{days}",
                    lambda: event_attribution(t.raw("web_hits"), t.orders(), as_of, days))


def enhanced_for(t: Tables, as_of: dt.date, days: int = 90) -> DataFrame:
    """Tracked revenue of the window; ad facts are read for its days only."""
    since = calendar.days_back(as_of, days)
    return enhanced_roas(attribution_for(t, as_of, days), t.social_daily(since), t.search_daily(since))


def event_attribution_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    return attribution_for(t, _as_of(t, as_of))


def enhanced_roas_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    return enhanced_for(t, _as_of(t, as_of))


def web_funnel_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    return web_funnel(t.raw("web_hits"), _as_of(t, as_of))


def product_insights_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    return product_insights(t.raw("web_hits"), _as_of(t, as_of))


def channel_summary_for(t: Tables, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Daily channel rows; callers that report from ``since`` on pass it, so
    older ad facts are not read."""
    return t.x.memo(f"channel_summary:{as_of}:{since}", lambda: channel_summary(
        t.social_daily(since), t.search_daily(since), attribution_for(t, as_of)))


def channel_summary_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    return channel_summary_for(t, _as_of(t, as_of))


def weekly_funnel_at(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = t.as_of()
    if start is None:
        start, end = calendar.last_full_week(as_of)
    return weekly_funnel(web_funnel(t.raw("web_hits"), as_of), calendar.to_date(start),
                         calendar.to_date(end))


def funnel_steps_at(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = t.as_of()
    return funnel_steps(web_funnel(t.raw("web_hits"), as_of),
                        month or calendar.previous_full_month(as_of))


def sessions_cvr_at(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = t.as_of()
    return sessions_cvr(web_funnel(t.raw("web_hits"), as_of),
                        month or calendar.previous_full_month(as_of))


def revenue_by_source_at(spark: SparkSession, path: str, as_of=None,
                         review_domain: str = "example-reviews.test") -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return revenue_by_source(attribution_for(t, as_of), as_of, review_domain)
