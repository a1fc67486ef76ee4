"""The nightly run: every landed extract into its stored table, with a report."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import accounts, loads
from marketlens.sources.tables import TABLES
from marketlens.sources.writers import new_table_path

LOADS = {
    "shop_orders": loads.load_shop_orders_at,
    "order_lines": loads.load_order_lines_at,
    "catalog": loads.load_catalog_at,
    "customers": accounts.load_customers_at,
    "social_campaigns": accounts.load_social_campaigns_at,
    "social_adsets": accounts.load_social_adsets_at,
    "social_ads": loads.load_social_ads_at,
    "social_creatives": loads.load_social_creatives_at,
    "social_daily": loads.load_social_daily_at,
    "search_campaigns": accounts.load_search_campaigns_at,
    "search_ad_groups": accounts.load_search_ad_groups_at,
    "keywords": loads.load_keywords_at,
    "search_daily": loads.load_search_daily_at,
    "search_terms": loads.load_search_terms_at,
    "organic_search": loads.load_organic_search_at,
    "web_events": loads.load_web_events_at,
}


def received(table: DataFrame, name: str, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """One row: how many rows a stored table holds for the window, and their first and last day."""
    day = TABLES[name].day
    if day is None:
        return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                         F.lit(None).cast("date").alias("min_day"), F.lit(None).cast("date").alias("max_day"))
    first, last = [F.lit(d).cast("date") for d in (first_day, last_day)]
    return table.where((F.coalesce(first, day) <= F.col(day)) & (F.col(day) <= F.coalesce(last, day))).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.min(day).alias("min_day"), F.max(day).alias("max_day"))


def nightly_ingest(spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None,
                   tables: str | None = None) -> DataFrame:
    """Run every load over the landing folder ``path`` and report what each
    stored table holds for the days from ``first_day`` to ``last_day`` (by
    default all days). Only those days are restated; snapshots are replaced
    whole. A load that fails ends the run; a rerun changes nothing."""
    tables = tables or new_table_path(spark, "nightly")
    reports = []
    for name, load in LOADS.items():
        window = {"start": first_day, "end": last_day} if TABLES[name].day else {}
        reports.append(received(load(spark, path, tables=tables, **window), name, first_day, last_day))
    return reduce(DataFrame.unionByName, reports)
