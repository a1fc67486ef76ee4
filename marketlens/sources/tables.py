"""The stored tables: their columns, partitions and cluster order.

Loads write these tables, reports and other jobs read them. ``create_tables``
lays them out empty, so that a new installation can be queried before its first
load. Daily tables are partitioned by day. The cluster columns are those that
reports filter by; writers sort each file by them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.writers import new_table_path, store_days, store_whole, table_exists


@dataclass(frozen=True)
class TableSpec:
    columns: str
    day: str | None = None
    cluster_by: tuple[str, ...] = ()
    #: Each value of this column is restated on its own.
    per: str | None = None
    #: Days that a nightly load reaches back from today, both included.
    reload: tuple[int, int] = (3, 0)


TABLES = {
    "shop_orders": TableSpec(
        "order_id bigint, order_date date, created_at_utc timestamp, financial_status string, total_price double, "
        "subtotal_price double, total_tax double, total_discounts double, total_shipping double, customer_id bigint, "
        "customer_email string, source_name string, utm_source string, utm_medium string, utm_campaign string, "
        "utm_content string, utm_term string", "order_date", ("utm_source", "financial_status"), reload=(3, 0)),
    "order_lines": TableSpec(
        "line_item_id bigint, order_id bigint, order_date date, product_id bigint, variant_id bigint, title string, "
        "variant_title string, sku string, quantity bigint, price double, total_discount double", "order_date", ("product_id",)),
    "catalog": TableSpec(
        "variant_id bigint, product_id bigint, product_title string, handle string, product_type string, status string, "
        "tags string, variant_title string, sku string, price double, compare_at_price double, inventory_quantity bigint"),
    "products": TableSpec(
        "product_id bigint, product_title string, handle string, product_type string, vendor string, status string, tags string"),
    "customers": TableSpec(
        "customer_id bigint, email string, orders_count bigint, total_spent double, created_at timestamp, "
        "updated_at timestamp, state string, accepts_marketing boolean, city string, province string, country string, tags string"),
    "social_campaigns": TableSpec(
        "campaign_id string, campaign_name string, objective string, status string, daily_budget double, "
        "lifetime_budget double, created_time timestamp, updated_time timestamp"),
    "social_adsets": TableSpec(
        "adset_id string, adset_name string, campaign_id string, status string, daily_budget double, lifetime_budget double, "
        "targeting_summary string, optimization_goal string, billing_event string, created_time timestamp, updated_time timestamp"),
    "social_ads": TableSpec(
        "ad_id string, ad_name string, adset_id string, campaign_id string, status string, creative_id string, "
        "created_time timestamp, updated_time timestamp"),
    "social_creatives": TableSpec(
        "creative_id string, ad_id string, ad_name string, title string, body string, image_url string, cta_type string, "
        "object_type string", cluster_by=("ad_id",)),
    "social_daily": TableSpec(
        "date_start date, ad_id string, ad_name string, adset_id string, campaign_id string, campaign_name string, "
        "impressions bigint, clicks bigint, spend double, reach bigint, frequency double, ctr double, purchases bigint, "
        "purchase_value double, add_to_cart bigint, add_to_cart_value double, initiate_checkout bigint, "
        "landing_page_views bigint, link_clicks bigint", "date_start", ("campaign_id", "ad_id"), reload=(3, 1)),
    "search_campaigns": TableSpec(
        "campaign_id bigint, campaign_name string, campaign_type string, bidding_strategy_type string, status string, "
        "budget_amount double", cluster_by=("status",)),
    "search_ad_groups": TableSpec(
        "ad_group_id bigint, ad_group_name string, campaign_id bigint, campaign_name string, ad_group_type string, "
        "status string, cpc_bid double", cluster_by=("campaign_id", "status")),
    "keywords": TableSpec(
        "criterion_id bigint, ad_group_id bigint, campaign_id bigint, keyword_text string, match_type string, status string, "
        "quality_score bigint, expected_ctr string, ad_relevance string, landing_page_experience string",
        cluster_by=("campaign_id", "ad_group_id")),
    "search_daily": TableSpec(
        "date_start date, campaign_id bigint, campaign_name string, campaign_type string, ad_group_id bigint, "
        "ad_group_name string, impressions bigint, clicks bigint, spend double, cpc double, ctr double, conversions double, "
        "conversion_value double, cost_per_conversion double, search_impression_share double",
        "date_start", ("campaign_id", "ad_group_id"), reload=(3, 1)),
    "search_terms": TableSpec(
        "date_start date, search_term string, campaign_id bigint, campaign_name string, ad_group_id bigint, "
        "ad_group_name string, keyword_text string, match_type string, impressions bigint, clicks bigint, spend double, "
        "conversions double, conversion_value double", "date_start", ("campaign_id", "ad_group_id"), reload=(3, 1)),
    "organic_search": TableSpec(
        "query_date date, site string, query string, page string, country string, device string, clicks bigint, "
        "impressions bigint, ctr double, position double", "query_date", ("site", "query", "page"), per="site", reload=(5, 3)),
    "web_events": TableSpec(
        "event_day date, event_time timestamp, event_name string, user_pseudo_id string, source string, medium string, "
        "campaign string, page_location string, transaction_id string, purchase_revenue double, "
        "session_id bigint, items array<struct<item_id:string,item_name:string,price:double,quantity:bigint>>, row_key string", "event_day"),
}


def create_tables(spark: SparkSession, folder: str) -> list[str]:
    """Lay out every table that ``folder`` lacks, empty; tables that exist stay
    as they are. Returns the names of the new ones."""
    missing = [name for name in TABLES if not table_exists(spark, f"{folder}/{name}")]
    for name in missing:
        spec = TABLES[name]
        spark.createDataFrame([], spec.columns).write.partitionBy(*[spec.day] if spec.day else []).parquet(f"{folder}/{name}")
    return missing


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table with its declared columns."""
    return spark.read.schema(TABLES[name].columns).parquet(f"{folder}/{name}")


def reload_window(name: str, today: dt.date) -> tuple[dt.date, dt.date]:
    """The days whose numbers may still change. Ad reports of today are not
    complete, so they end with yesterday; search results come three days late."""
    first, last = TABLES[name].reload
    return today - dt.timedelta(days=first), today - dt.timedelta(days=last)


def store(rows: DataFrame, name: str, folder: str | None, start: dt.date | None = None, end: dt.date | None = None,
          dealt: bool = False) -> DataFrame:
    """Write a load's rows to its table below ``folder`` (a new one by default)
    and return the stored table. Daily tables restate the days from ``start`` to
    ``end``, by default those that the rows span; others are replaced whole.
    ``dealt``: the rows come from ``writers.deal_by_day``."""
    spec = TABLES[name]
    path = f"{folder}/{name}" if folder else new_table_path(rows.sparkSession, name)
    if spec.day is None:
        return store_whole(rows, path, spec.cluster_by)
    return store_days(rows, path, spec.day, start, end, spec.per, spec.cluster_by, dealt)
