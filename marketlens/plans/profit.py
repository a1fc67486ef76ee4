"""Product sales, profit and cost coverage, and the monthly money views.

Unit costs come from a small marketplace sheet that does not grow with the
shop; it is grouped to one row per folded SKU and broadcast only after its
row count is checked. Order lines are exploded from the settled orders, so
line and order columns never need a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import month_label, ratio, ratio_or_zero, round_half_up, week_start
from marketlens.operators.ranking import top_k
from marketlens.plans import calendar
from marketlens.plans.loads import Tables, is_valid_order
from marketlens.plans.web import channel_summary_for

# Share of net revenue kept on partnership products, and the cost estimate
# (as a share of net) for lines without a known unit cost.
PARTNER_SHARE = 0.4
DEFAULT_COST_SHARE = 0.4
PARTNER_MARK = "Partnership"
MONTHLY_FEE = 3000.0


def fold(c: str | Column) -> Column:
    """The SKU matching key: lower-cased and trimmed."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def unit_costs(costs: DataFrame) -> DataFrame:
    """Mean known unit cost per folded SKU."""
    return costs.where(F.col("sku").isNotNull()).groupBy(fold("sku").alias("sku_key")).agg(
        F.avg("cogs").alias("unit_cost"))


def report_sku(sku: str | Column = "sku", title: str | Column = "title") -> Column:
    """The SKU a line reports under: an empty one becomes NO_SKU_ and the title."""
    sku = F.col(sku) if isinstance(sku, str) else sku
    title = F.col(title) if isinstance(title, str) else title
    return F.coalesce(F.nullif(sku, F.lit("")),
                      F.concat(F.lit("NO_SKU_"), F.replace(title, F.lit(" "), F.lit("_"))))


def _profit_columns(net: Column, units: Column, title: Column, unit_cost: Column) -> list[Column]:
    partner = F.coalesce(title.contains(PARTNER_MARK), F.lit(False))
    kept = F.when(partner, net * PARTNER_SHARE).otherwise(net)
    cogs = (F.when(partner, F.lit(0.0))
            .when(unit_cost.isNotNull(), unit_cost * units)
            .otherwise(net * DEFAULT_COST_SHARE))
    return [kept.alias("net_after_share"), cogs.alias("cogs"), (kept - cogs).alias("profit")]


def product_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of valid orders per product, title, type and campaign source."""
    valid = lines.where(is_valid_order())
    catalog = products.select("product_id", "product_title", "product_type")
    joined = valid.join(catalog, "product_id", "left")
    grouped = joined.groupBy(
        "product_id",
        F.coalesce(F.col("product_title"), F.col("title")).alias("title"),
        F.col("product_type"),
        F.coalesce(F.col("utm_source"), F.lit("direct")).alias("source"),
        F.coalesce(F.col("utm_medium"), F.lit("none")).alias("medium"),
        F.col("utm_campaign").alias("campaign"),
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("gross"),
        F.sum("total_discount").alias("discounts"),
        F.avg("price").alias("avg_price"),
    )
    return grouped.select("product_id", "title", "product_type", "source", "medium", "campaign",
                          "orders", "units", "gross", "discounts",
                          (F.col("gross") - F.col("discounts")).alias("net"), "avg_price")


def product_profitability(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit per (SKU, title, UTC order day)."""
    per = lines.groupBy(
        report_sku().alias("sku"), "title", F.to_date("created_at_utc").alias("day"),
    ).agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("gross"),
        F.sum("total_discount").alias("discounts"),
    ).withColumn("net", F.col("gross") - F.col("discounts"))
    uc = unit_costs(costs)
    joined = per.join(uc, fold("sku") == uc["sku_key"], "left")
    return joined.select(
        "sku", "title", "day", "units", "gross", "discounts", "net", "unit_cost",
        *_profit_columns(F.col("net"), F.col("units"), F.col("title"), F.col("unit_cost")),
    ).select(
        "sku", "title", "day", "units", "gross", "discounts", "net", "net_after_share", "cogs",
        "profit", ratio("profit", "net_after_share").alias("margin"),
        (F.col("unit_cost").isNotNull()).alias("has_actual_cogs"),
    )


def sku_profit_ranking(pp: DataFrame, as_of: dt.date, days: int = 30, k: int = 15) -> DataFrame:
    per = pp.where(F.col("day") >= F.lit(calendar.days_back(as_of, days))).groupBy("sku", "title") \
        .agg(F.sum("units").alias("units"), F.sum("net_after_share").alias("revenue"),
             F.sum("cogs").alias("cogs"), F.sum("profit").alias("profit"),
             F.bool_or("has_actual_cogs").alias("any_actual_cogs"))
    rows = per.select("sku", "title", "units", "revenue", "cogs", "profit",
                      ratio("profit", "revenue").alias("margin"), "any_actual_cogs")
    return top_k(rows, k, [F.col("profit").desc_nulls_last(), F.col("sku").asc_nulls_first(),
                           F.col("title").asc_nulls_first()])


def product_margins(pp: DataFrame, as_of: dt.date, days: int = 30, k: int = 15) -> DataFrame:
    per = pp.where(F.col("day") >= F.lit(calendar.days_back(as_of, days))).groupBy("title").agg(
        F.sum("units").alias("units"), F.sum("net_after_share").alias("net"),
        F.sum("profit").alias("profit"), F.avg("margin").alias("avg_margin"))
    return top_k(per, k, [F.col("profit").desc_nulls_last(), F.col("title").asc_nulls_first()])


def sku_sales(lines: DataFrame) -> DataFrame:
    per = lines.where(F.col("sku").isNotNull() & (F.col("sku") != "")).groupBy("sku").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
        F.sum("quantity").alias("units"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), "sku")


def revenue_coverage(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Share of SKU revenue whose SKU is on the cost sheet (a line matching
    several sheet rows counts once per match)."""
    keyed = lines.where(F.col("sku").isNotNull() & (F.col("sku") != "")).select(
        fold("sku").alias("k"), (F.col("price") * F.col("quantity")).alias("revenue"))
    sheet = costs.where(F.col("sku").isNotNull()).select(fold("sku").alias("k"), "cogs", F.lit(True).alias("_hit"))
    joined = keyed.join(sheet, "k", "left")
    totals = joined.agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(F.col("_hit"), F.col("revenue"))).alias("matched_revenue"),
        F.avg(F.when(F.col("_hit"), F.col("cogs"))).alias("avg_cost"),
    )
    return totals.select("total_revenue", "matched_revenue",
                         (ratio("matched_revenue", "total_revenue") * 100).alias("coverage_pct"),
                         "avg_cost")


def join_key_coverage(lines: DataFrame, costs: DataFrame, candidate: str = "sku") -> DataFrame:
    """How many distinct shop SKUs a cost-sheet column matches, exactly and
    after case and space folding. Each count is one aggregate; the four
    one-row results are stacked and collapsed rather than cross-joined."""
    shop = lines.where(F.col("sku").isNotNull() & (F.col("sku") != "")) \
        .select(F.col("sku").alias("a")).distinct()
    cand = costs.where(F.col(candidate).isNotNull()).select(F.col(candidate).alias("b")).distinct()
    exact = shop.join(cand, shop["a"] == cand["b"])
    folded = shop.join(cand, fold(shop["a"]) == fold(cand["b"]))
    parts = [
        shop.agg(F.count(F.lit(1)).alias("shop_keys")),
        cand.agg(F.count(F.lit(1)).alias("candidate_keys")),
        exact.agg(F.count(F.lit(1)).alias("exact_pairs")),
        folded.agg(F.count(F.lit(1)).alias("folded_pairs")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    counts = stacked.agg(*[F.max(c).alias(c) for c in
                           ["shop_keys", "candidate_keys", "exact_pairs", "folded_pairs"]])
    pct = ratio("folded_pairs", "shop_keys") * 100
    verdict = F.when(pct >= 50, "good").when(pct > 0, "partial").otherwise("no_match")
    return counts.select(F.lit(candidate).alias("candidate"), "shop_keys", "candidate_keys",
                         "exact_pairs", "folded_pairs", pct.alias("coverage_pct"),
                         verdict.alias("verdict"))


def cohort_ltv(orders_with_lines: DataFrame, costs: DataFrame, as_of: dt.date,
               months: int = 6) -> DataFrame:
    """Gross profit per customer over each customer's first six months, per
    monthly cohort of first orders, for cohorts whose last day is at least
    six months old."""
    known = orders_with_lines.where(F.col("customer_id").isNotNull())
    first = known.groupBy("customer_id").agg(F.min("order_date").alias("first_day"))
    cohorts = first.select(
        "customer_id", "first_day", month_label("first_day").alias("cohort"),
        (F.add_months(F.last_day("first_day"), months) <= F.lit(as_of)).alias("mature"),
    ).where("mature")
    early = known.join(cohorts, "customer_id").where(
        F.col("order_date") < F.add_months("first_day", months))
    lines = early.select("customer_id", "cohort", F.explode("line_items").alias("li")).select(
        "customer_id", "cohort",
        report_sku(F.col("li.sku"), F.col("li.title")).alias("sku"),
        F.col("li.title").alias("title"), F.col("li.quantity").alias("quantity"),
        (F.coalesce(F.col("li.price").try_cast("double"), F.lit(0.0)) * F.col("li.quantity")
         - F.coalesce(F.col("li.total_discount").try_cast("double"), F.lit(0.0))).alias("net"),
    )
    uc = unit_costs(costs)
    priced = lines.join(uc, fold("sku") == uc["sku_key"], "left").select(
        "customer_id", "cohort",
        *_profit_columns(F.col("net"), F.col("quantity"), F.col("title"), F.col("unit_cost")))
    profit = priced.groupBy("cohort").agg(F.sum("profit").alias("total_gross_profit_6mo"))
    sizes = cohorts.groupBy("cohort").agg(F.countDistinct("customer_id").alias("cohort_size"))
    out = sizes.join(profit, "cohort", "left").select(
        "cohort", "cohort_size",
        F.coalesce(F.col("total_gross_profit_6mo"), F.lit(0.0)).alias("total_gross_profit_6mo"))
    return out.withColumn("profit_per_customer",
                          ratio("total_gross_profit_6mo", "cohort_size"))


def average_ltv(cohorts: DataFrame) -> DataFrame:
    return cohorts.agg(F.coalesce(
        round_half_up(ratio(F.sum("total_gross_profit_6mo"), F.sum("cohort_size")), 2),
        F.lit(0.0)).alias("avg_ltv"))


def monthly_pnl(pp: DataFrame, summary: DataFrame, fee: float = MONTHLY_FEE) -> DataFrame:
    profit = pp.groupBy(month_label("day").alias("month")).agg(
        round_half_up(F.sum("net_after_share"), 2).alias("net"),
        round_half_up(F.sum("cogs"), 2).alias("cogs"),
        round_half_up(F.sum("profit"), 2).alias("gross_profit"))
    spend = summary.groupBy(month_label("date").alias("month")).agg(
        round_half_up(F.sum("spend"), 2).alias("ad_spend"))
    joined = profit.join(spend, "month", "left").withColumn(
        "ad_spend", F.coalesce(F.col("ad_spend"), F.lit(0.0)))
    bottom = round_half_up(F.col("gross_profit") - F.col("ad_spend") - F.lit(fee), 2)
    return joined.select(
        "month", "net", "cogs", "gross_profit", "ad_spend", F.lit(fee).alias("fee"),
        bottom.alias("bottom_line"),
        ratio("gross_profit", "net").alias("gross_margin"),
        ratio(F.col("gross_profit") - F.col("ad_spend"), "net").alias("after_ads_margin"),
        ratio(bottom, "net").alias("bottom_margin"),
    )


def revenue_aov_trend(summary: DataFrame, as_of: dt.date) -> DataFrame:
    start = calendar.add_months(calendar.month_start(as_of), -5)
    per = summary.where(F.col("date") >= F.lit(start)).groupBy(
        month_label("date").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))
    return per.withColumn("aov", ratio_or_zero("revenue", "orders"))


def weekly_spend_revenue(summary: DataFrame, as_of: dt.date, weeks: int = 13) -> DataFrame:
    start = calendar.week_monday(as_of) - dt.timedelta(weeks=weeks)
    return summary.where(F.col("date") >= F.lit(start)).groupBy(
        week_start("date").alias("week")).agg(F.sum("spend").alias("spend"),
                                              F.sum("revenue").alias("revenue"))


def channel_efficiency(summary: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    recent = summary.where((F.col("date") >= F.lit(calendar.days_back(as_of, days)))
                           & (F.col("spend") > 0))
    per = recent.groupBy("channel").agg(
        F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"),
        F.sum("conversions").alias("conversions"), F.countDistinct("date").alias("days"))
    return per.select("channel", "spend", "revenue", "conversions",
                      ratio("revenue", "spend").alias("roas"),
                      ratio("spend", "conversions").alias("cost_per_order"), "days")


def product_lookup(products: DataFrame, variants: DataFrame, term: str | None = None,
                   limit: int | None = None) -> DataFrame:
    """Products whose handle or title contains ``term`` (or active products
    when no term is given), first ``limit`` by id, one row per variant."""
    if term:
        chosen = products.where(F.col("handle").contains(term) | F.col("product_title").contains(term))
        limit = limit or 10
    else:
        chosen = products.where(F.col("status") == "ACTIVE")
        limit = limit or 50
    first = chosen.select("product_id", "product_title", "handle", "status") \
        .orderBy("product_id").limit(limit)
    v = variants.select("product_id", "variant_id", "variant_title", "sku", "price")
    return first.join(v, "product_id", "left").select(
        "product_id", "product_title", "handle", "status", "variant_id", "variant_title", "sku",
        "price")


# ---------------------------------------------------------------- jobs over a landing folder

_LINE_KEEP = ["financial_status", "utm_source", "utm_medium", "utm_campaign", "created_at_utc"]


def _as_of(t: Tables, as_of) -> dt.date:
    return calendar.to_date(as_of) or t.as_of()


def profitability_for(t: Tables, since: dt.date | None = None) -> DataFrame:
    return t.x.memo(f"profitability:{since}", lambda: product_profitability(
        t.lines(_LINE_KEEP, since), t.sku_costs()))


def product_performance_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return product_performance(t.lines(_LINE_KEEP), t.products())


def product_profitability_at(spark: SparkSession, path: str) -> DataFrame:
    return profitability_for(Tables.at(spark, path))


def sku_profit_ranking_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return sku_profit_ranking(profitability_for(t, calendar.days_back(as_of, 30)), as_of)


def product_margins_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return product_margins(profitability_for(t, calendar.days_back(as_of, 30)), as_of)


def sku_sales_at(spark: SparkSession, path: str) -> DataFrame:
    return sku_sales(Tables.at(spark, path).lines())


def revenue_coverage_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return revenue_coverage(t.lines(), t.sku_costs())


def join_key_coverage_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return join_key_coverage(t.lines(), t.sku_costs())


def cohort_ltv_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    return cohort_ltv(t.orders_with_lines(), t.sku_costs(), _as_of(t, as_of))


def average_ltv_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return average_ltv(cohort_ltv_at(spark, path, as_of))


def monthly_pnl_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return monthly_pnl(profitability_for(t), channel_summary_for(t, t.as_of()))


def revenue_aov_trend_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return revenue_aov_trend(channel_summary_for(t, as_of), as_of)


def weekly_spend_revenue_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return weekly_spend_revenue(channel_summary_for(t, as_of), as_of)


def channel_efficiency_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables.at(spark, path)
    as_of = _as_of(t, as_of)
    return channel_efficiency(channel_summary_for(t, as_of, calendar.days_back(as_of, 30)), as_of)


def product_lookup_at(spark: SparkSession, path: str, term: str | None = None,
                      limit: int | None = None) -> DataFrame:
    t = Tables.at(spark, path)
    return product_lookup(t.products(), t.variants(), term, limit)
