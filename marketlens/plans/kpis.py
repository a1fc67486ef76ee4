"""Monthly KPI dashboards: period KPIs and their deltas, new customers by
first-day channel, trailing profit and loss, channel KPIs and monthly ROAS
series, plus the preset report slices and table profiling.

Periods are ``target`` (a month, default the last finished one) and
``prior`` (the month before). Every view reduces the facts to (period,
channel) or (month) grain before any pivot, so pivots and stacks only ever
see a handful of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.channels import acquisition_channel, search_campaign_group
from marketlens.functions.exprs import month_label, ratio, ratio_or_zero, round_half_up
from marketlens.operators.latest import latest_per_key
from marketlens.plans import ads as ads_plans
from marketlens.plans import calendar
from marketlens.plans import profit as profit_plans
from marketlens.plans import search as search_plans
from marketlens.plans import web as web_plans
from marketlens.plans.ads import daily_performance
from marketlens.plans.loads import Tables
from marketlens.plans.profit import MONTHLY_FEE, PARTNER_MARK, profitability_for
from marketlens.plans.web import (
    attribution_for,
    channel_summary_for,
    enhanced_roas,
    web_funnel,
)
from marketlens.sources.schemas import EXTRACT_SCHEMAS

# First-day channels, in report order.
ACQUISITION_CHANNELS = ["Search Brand", "Shopping", "Search Non-Brand", "Meta", "Email", "Other"]
SHIPPING_COST_PER_ORDER = 5.35


def period_of(date_col: str, month: str) -> Column:
    """'target' inside ``month``, 'prior' inside the month before, else NULL."""
    t_first, t_after = calendar.month_bounds(month)
    p_first, _ = calendar.month_bounds(calendar.prior_month(month))
    d = F.col(date_col)
    return (F.when((d >= F.lit(t_first)) & (d < F.lit(t_after)), F.lit("target"))
            .when((d >= F.lit(p_first)) & (d < F.lit(t_first)), F.lit("prior")))


def _stack(df: DataFrame, keep: list[str], name_col: str, value_col: str,
           names: list[tuple[str, str]]) -> DataFrame:
    """Unpivot: one row per (kept columns, name) from columns ``names``
    given as (column, label) pairs."""
    cells = F.array(*[F.struct(F.lit(label).alias(name_col), F.col(c).alias(value_col))
                      for c, label in names])
    return df.select(*keep, F.explode(cells).alias("_c")).select(*keep, "_c.*")


def first_day_channels(orders: DataFrame) -> DataFrame:
    """(customer_id, first_day, channel) for every channel used on the
    customer's first order day. Built with three aggregations and no join:
    a customer with very many orders is combined map-side, and only the
    (at most six) channels of each day are ever gathered together."""
    tagged = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_date",
        acquisition_channel("utm_source", "utm_medium", "utm_campaign").alias("channel"))
    per_day = tagged.groupBy("customer_id", "order_date").agg(
        F.collect_set("channel").alias("channels"))
    first = latest_per_key(per_day.withColumn("_neg", -F.unix_date("order_date")),
                           ["customer_id"], ["_neg"], ["order_date", "channels"])
    return first.select("customer_id", F.col("order_date").alias("first_day"),
                        F.explode("channels").alias("channel"))


def new_customers_by_channel(orders: DataFrame, month: str) -> DataFrame:
    firsts = first_day_channels(orders).withColumn("period", period_of("first_day", month)) \
        .where(F.col("period").isNotNull())
    keyed = firsts.select("period", "channel", "customer_id").unionByName(
        firsts.select("period", F.lit("Total").alias("channel"), "customer_id")).distinct()
    cells = [(p, c) for p in ("target", "prior") for c in ACQUISITION_CHANNELS + ["Total"]]
    counts = keyed.agg(*[
        F.count_if((F.col("period") == p) & (F.col("channel") == c)).alias(f"{p}|{c}")
        for p, c in cells])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.lit(c).alias("channel"),
                 F.col(f"`{p}|{c}`").cast("bigint").alias("new_customers"))
        for p, c in cells])).alias("r")).select("r.*")
    return stacked


def period_kpis(summary: DataFrame, funnel: DataFrame, profitability: DataFrame,
                orders: DataFrame, month: str, fee: float = MONTHLY_FEE,
                shipping_cost: float = SHIPPING_COST_PER_ORDER) -> DataFrame:
    """Spend, revenue, orders, ROAS, AOV, conversion rate, customers (new and
    returning), CAC, MER and margin per order for the target and prior month."""
    money = summary.withColumn("period", period_of("date", month)).where(F.col("period").isNotNull()) \
        .groupBy("period").agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"),
                               F.sum("orders").cast("bigint").alias("orders"))
    traffic = funnel.withColumn("period", period_of("day", month)).where(F.col("period").isNotNull()) \
        .groupBy("period").agg(ratio(F.sum("purchases"), F.sum("sessions")).alias("cvr"))
    profit = profitability.withColumn("period", period_of("day", month)) \
        .where(F.col("period").isNotNull()).groupBy("period").agg(
            F.sum("net_after_share").alias("net"), F.sum("cogs").alias("cogs"))
    first = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_day"))
    in_period = orders.withColumn("period", period_of("order_date", month)) \
        .where(F.col("period").isNotNull())
    shop = in_period.groupBy("period").agg(
        F.count(F.lit(1)).alias("shop_orders"),
        F.countDistinct("customer_id").alias("customers"))
    new = first.withColumn("period", period_of("first_day", month)) \
        .where(F.col("period").isNotNull()).groupBy("period").agg(
            F.count(F.lit(1)).alias("new_customers"))
    joined = money.join(traffic, "period", "full").join(profit, "period", "full") \
        .join(shop, "period", "full").join(new, "period", "full")
    z = F.coalesce
    spend, revenue = z(F.col("spend"), F.lit(0.0)), z(F.col("revenue"), F.lit(0.0))
    new_c = z(F.col("new_customers"), F.lit(0))
    return joined.select(
        "period", spend.alias("spend"), revenue.alias("revenue"),
        z(F.col("orders"), F.lit(0)).alias("orders"),
        ratio(revenue, spend).alias("roas"), ratio(revenue, "orders").alias("aov"), "cvr",
        z(F.col("customers"), F.lit(0)).alias("customers"), new_c.alias("new_customers"),
        (z(F.col("customers"), F.lit(0)) - new_c).alias("returning_customers"),
        ratio(spend, new_c).alias("cac"),
        ratio(revenue, spend + F.lit(fee)).alias("mer"),
        ratio(z(F.col("net"), F.lit(0.0)) - z(F.col("cogs"), F.lit(0.0))
              - F.col("shop_orders") * shipping_cost - spend - F.lit(fee),
              "shop_orders").alias("margin_per_order"),
    )


# KPIs compared month over month; for the inverted ones a fall is good news.
DELTA_KPIS = ["spend", "revenue", "orders", "roas", "aov", "cvr", "customers", "new_customers",
              "returning_customers", "cac", "mer"]
INVERTED_KPIS = ["cac"]


def kpi_deltas(kpis: DataFrame, band: float = 0.5) -> DataFrame:
    """Percent change target versus prior per KPI with a direction label."""
    long = _stack(kpis.select("period", *[F.col(k).cast("double").alias(k) for k in DELTA_KPIS]),
                  ["period"], "kpi", "value", [(k, k) for k in DELTA_KPIS])
    wide = long.groupBy("kpi").pivot("period", ["target", "prior"]).agg(F.first("value"))
    target = F.coalesce(F.col("target"), F.lit(0.0))
    prior = F.coalesce(F.col("prior"), F.lit(0.0))
    delta = F.when(prior == 0, F.lit(0.0)).otherwise(100 * (target - prior) / F.abs(prior))
    good = F.when(F.col("kpi").isin(INVERTED_KPIS), -delta).otherwise(delta)
    label = (F.when(F.abs(delta) < band, "neutral")
             .when(good > 0, "positive").otherwise("negative"))
    return wide.select("kpi", target.alias("target"), prior.alias("prior"),
                       delta.alias("delta_pct"), label.alias("direction"))


def trailing_pnl(orders_with_lines: DataFrame, profitability: DataFrame, summary: DataFrame,
                 as_of: dt.date, months: int = 6, fee: float = MONTHLY_FEE,
                 shipping_cost: float = SHIPPING_COST_PER_ORDER) -> DataFrame:
    """Six trailing months, zero-filled, from order totals down to the bottom
    line, with a total row that adds the rounded months."""
    start = calendar.add_months(calendar.month_start(as_of), -(months - 1))
    in_range = orders_with_lines.where(F.col("order_date") >= F.lit(start))
    gross_per_order = F.expr(
        "aggregate(line_items, 0D, (acc, li) -> acc"
        " + coalesce(try_cast(li.price AS DOUBLE), 0D) * coalesce(li.quantity, 0))")
    shop = in_range.groupBy(month_label("order_date").alias("month")).agg(
        F.sum(gross_per_order).alias("gross"), F.sum("total_discounts").alias("discounts"),
        F.sum("total_shipping").alias("shipping_collected"),
        F.count(F.lit(1)).alias("order_count"))
    partner = F.coalesce(F.col("title").contains(PARTNER_MARK), F.lit(False))
    prof = profitability.where(F.col("day") >= F.lit(start)).groupBy(
        month_label("day").alias("month")).agg(
        F.sum(F.when(partner, F.col("gross") - F.col("discounts") - F.col("net_after_share"))
              .otherwise(0.0)).alias("partner_share"),
        F.sum("cogs").alias("cogs"))
    ads = summary.where(F.col("date") >= F.lit(start)).groupBy(
        month_label("date").alias("month")).agg(F.sum("spend").alias("ad_spend"))
    spine = [calendar.add_months(start, i).strftime("%Y-%m") for i in range(months)]
    base = orders_with_lines.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in spine])).alias("month"))
    rows = base.join(shop, "month", "left").join(prof, "month", "left").join(ads, "month", "left") \
        .fillna(0, subset=["gross", "discounts", "shipping_collected", "order_count",
                           "partner_share", "cogs", "ad_spend"])
    total = F.col("gross") - F.col("discounts") + F.col("shipping_collected")
    net = total - F.col("partner_share")
    ship = F.col("order_count") * shipping_cost
    gp = net - F.col("cogs") - ship
    bottom = gp - F.col("ad_spend") - F.lit(fee)
    money = {"gross": F.col("gross"), "discounts": F.col("discounts"),
             "shipping_collected": F.col("shipping_collected"), "total": total,
             "partner_share": F.col("partner_share"), "net": net, "cogs": F.col("cogs"),
             "shipping_cost": ship, "gross_profit": gp, "ad_spend": F.col("ad_spend"),
             "fee": F.lit(fee), "bottom_line": bottom}
    filled = rows.select("month", F.col("order_count").cast("bigint").alias("orders"),
                         *[round_half_up(v, 2).alias(k) for k, v in money.items()]).orderBy("month")
    totals = filled.agg(*[F.sum(c).alias(c) for c in ["orders", *money]]) \
        .withColumn("month", F.lit("Total"))
    return filled.unionByName(totals.select(*filled.columns))


def channel_kpis(perf: DataFrame, funnel: DataFrame, attribution: DataFrame,
                 month: str) -> DataFrame:
    """Per period: Meta, the three search campaign groups and Email totals,
    CTR x 100, ROAS, CPA and AOV (0 on a zero denominator)."""
    ads = perf.withColumn("period", period_of("date", month)).where(F.col("period").isNotNull())
    channel = F.when(F.col("platform") == "meta", F.lit("Meta")) \
        .otherwise(search_campaign_group("campaign_name"))
    paid = ads.groupBy("period", channel.alias("channel")).agg(
        F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("revenue"))
    email_tag = (F.lower("source") == "klaviyo") | (F.lower("medium") == "email")
    email_days = funnel.where(email_tag).withColumn("period", period_of("day", month)) \
        .where(F.col("period").isNotNull())
    sessions = email_days.groupBy("period").agg(F.sum("sessions").alias("clicks"))
    days = email_days.select(F.col("day").alias("order_date")).distinct()
    email_orders = attribution.where(email_tag).join(days, "order_date", "left_semi") \
        .withColumn("period", period_of("order_date", month)).where(F.col("period").isNotNull()) \
        .groupBy("period").agg(F.count(F.lit(1)).cast("double").alias("conversions"),
                               F.sum("revenue").alias("revenue"))
    email = sessions.join(email_orders, "period", "full").select(
        "period", F.lit("Email").alias("channel"), F.lit(0.0).alias("spend"),
        F.lit(0).cast("bigint").alias("impressions"), F.col("clicks").cast("bigint"),
        F.coalesce("conversions", F.lit(0.0)).alias("conversions"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    rows = paid.unionByName(email)
    return rows.select(
        "period", "channel", "spend", "impressions", "clicks", "conversions", "revenue",
        (ratio_or_zero("clicks", "impressions") * 100).alias("ctr"),
        ratio_or_zero("revenue", "spend").alias("roas"),
        ratio_or_zero("spend", "conversions").alias("cpa"),
        ratio_or_zero("revenue", "conversions").alias("aov"))


def monthly_roas(er: DataFrame, perf: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Five ROAS series per month over rows with spend: social and blended
    from tracked revenue, three search campaign groups from platform value.
    The blended series fixes the months; other gaps stay NULL."""
    start = calendar.add_months(calendar.month_start(as_of), -(months - 1))
    tracked = er.where((F.col("date") >= F.lit(start)) & (F.col("spend") > 0)).groupBy(
        month_label("date").alias("month")).agg(
        ratio(F.sum("revenue"), F.sum("spend")).alias("blended_roas"),
        ratio(F.sum(F.when(F.col("channel") == "meta", F.col("revenue"))),
              F.sum(F.when(F.col("channel") == "meta", F.col("spend")))).alias("meta_roas"))
    google = perf.where((F.col("platform") == "google_ads") & (F.col("date") >= F.lit(start))
                        & (F.col("spend") > 0))
    group = search_campaign_group("campaign_name")
    per_group = google.groupBy(month_label("date").alias("month")).agg(*[
        ratio(F.sum(F.when(group == g, F.col("conversion_value"))),
              F.sum(F.when(group == g, F.col("spend")))).alias(name)
        for g, name in [("Search Brand", "brand_roas"), ("Shopping", "shopping_roas"),
                        ("Search Non-Brand", "non_brand_roas")]])
    return tracked.join(per_group, "month", "left").select(
        "month", "meta_roas", "blended_roas", "brand_roas", "shopping_roas", "non_brand_roas")


def row_count(table: DataFrame) -> int:
    """The rows of a table, -1 when its files can't be read."""
    try:
        return table.count()
    except (PySparkException, Py4JJavaError):
        return -1


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame | StructType]) -> DataFrame:
    """Row count, type and a likely role per top-level column of each table.
    A schema in place of a table stands for one that can't be opened."""
    rows = [(name, f.name, f.dataType.simpleString(), n) for name, table in tables.items()
            for n in [-1 if isinstance(table, StructType) else row_count(table)]
            for f in (table if isinstance(table, StructType) else table.schema).fields]
    columns = spark.createDataFrame(rows, "table_name string, column_name string, data_type string, row_count bigint")
    lower = F.lower("column_name")
    looks = (F.when(lower.contains("sku"), "sku")
             .when(lower.contains("cost") | lower.contains("cogs") | lower.contains("price"), "cost")
             .when(lower.contains("ship"), "shipping"))
    return columns.select("*", looks.alias("looks_like"))


# ---------------------------------------------------------------- report presets

def _preset_rows(t: Tables, as_of: dt.date) -> dict[str, Callable[[], DataFrame]]:
    def enhanced():
        return enhanced_roas(attribution_for(t, as_of), t.social_daily(), t.search_daily())

    def funnel():
        return web_funnel(t.raw("web_hits"), as_of)

    def day_window(df: DataFrame, col: str, days: int) -> DataFrame:
        return df.where(F.col(col).between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)))

    return {
        "channel_roas": lambda: day_window(enhanced(), "date", 7).orderBy(
            F.col("date").desc(), F.col("revenue").desc(), "channel"),
        "funnel_of_the_day": lambda: funnel().where(F.col("day") == F.lit(as_of)).orderBy(
            F.col("sessions").desc(), "source", "medium").limit(10),
        "trends": lambda: day_window(ads_plans.roas_trends(ads_plans.true_roas(
            t.social_daily(), t.search_daily(), t.orders())), "date", 7).orderBy(
            F.col("date").desc()),
        "viewed_products": lambda: web_plans.product_insights(t.raw("web_hits"), as_of).orderBy(
            F.col("views").desc(), "item_name").limit(15),
        "best_sellers": lambda: profit_plans.product_performance(
            t.lines(["financial_status", "utm_source", "utm_medium", "utm_campaign"]),
            t.products()).orderBy(F.col("units").desc(), "product_id", "source").limit(15),
        "keyword_health": lambda: ads_plans.keyword_performance(
            t.search_terms(), t.keywords()).where(F.col("spend") > 0).orderBy(
            F.col("spend").desc(), "keyword_text", "ad_group_id").limit(20),
        "wasted_terms": lambda: ads_plans.search_term_waste(t.search_terms()).orderBy(
            F.col("spend").desc(), "search_term").limit(15),
        "opportunities": lambda: search_plans.seo_opportunities(
            t.organic(calendar.days_back(as_of, 30)), as_of).orderBy(
            F.col("score").desc(), "site", "query", "page").limit(15),
        "content_gaps": lambda: search_plans.seo_content_gaps(
            t.organic(calendar.days_back(as_of, 30)), as_of).orderBy(
            F.col("impressions").desc(), "site", "page").limit(15),
        "spend_trend": lambda: channel_summary_for(t, as_of).where(
            (F.col("date") >= F.lit(calendar.days_back(as_of, 30))) & (F.col("spend") > 0))
            .orderBy("date", "channel"),
        "creative_audit": lambda: ads_plans.creative_performance(
            t.creatives(), t.social_daily()).where(F.col("spend") > 0).orderBy(
            F.col("roas").desc(), "creative_id", "ad_name"),
    }


REPORT_PRESETS = ["channel_roas", "funnel_of_the_day", "trends", "viewed_products",
                  "best_sellers", "keyword_health", "wasted_terms", "opportunities",
                  "content_gaps", "spend_trend", "creative_audit"]


# ---------------------------------------------------------------- jobs over a landing folder

def _month(t: Tables, month: str | None) -> str:
    return month or calendar.previous_full_month(t.as_of())


def new_customers_by_channel_at(spark: SparkSession, path: str,
                                month: str | None = None) -> DataFrame:
    t = Tables.at(spark, path)
    return new_customers_by_channel(t.orders(), _month(t, month))


def period_kpis_at(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = t.as_of()
    return period_kpis(channel_summary_for(t, as_of), web_funnel(t.raw("web_hits"), as_of),
                       profitability_for(t), t.orders(), _month(t, month))


def kpi_deltas_at(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    return kpi_deltas(period_kpis_at(spark, path, month))


def trailing_pnl_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = calendar.to_date(as_of) or t.as_of()
    return trailing_pnl(t.orders_with_lines(), profitability_for(t),
                        channel_summary_for(t, as_of), as_of)


def channel_kpis_at(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = t.as_of()
    return channel_kpis(daily_performance(t.social_daily(), t.search_daily()),
                        web_funnel(t.raw("web_hits"), as_of), attribution_for(t, as_of),
                        _month(t, month))


def monthly_roas_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = calendar.to_date(as_of) or t.as_of()
    er = enhanced_roas(attribution_for(t, as_of), t.social_daily(), t.search_daily())
    return monthly_roas(er, daily_performance(t.social_daily(), t.search_daily()), as_of)


def report_slice_at(spark: SparkSession, path: str, preset: str = "channel_roas",
                    as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = calendar.to_date(as_of) or t.as_of()
    return _preset_rows(t, as_of)[preset]()


def profile_tables_at(spark: SparkSession, path: str,
                      names: tuple[str, ...] = ("shop_orders", "sku_costs", "catalog_products")
                      ) -> DataFrame:
    t = Tables.at(spark, path)

    def readable(name: str) -> DataFrame | StructType:
        try:
            return t.raw(name)
        except AnalysisException:
            return StructType.fromDDL(EXTRACT_SCHEMAS[name])

    return profile_tables(spark, {n: readable(n) for n in names})
