"""Rules checked with rows written by hand (all of them made up)."""

from __future__ import annotations

import datetime as dt

from marketlens.plans import documents, kpis
from marketlens.sources import writers

D = dt.date


def test_outbound_link_of_a_page_address_without_scheme(spark):
    html = '<a href="https://shop.io/a">own</a> <a href="https://other.io/b">other</a>'
    pages = spark.createDataFrame([(1, "shop.io/page", html), (2, "https://shop.io/page", html), (3, None, html)], "page_id long, url string, html string")
    found = {r["page_id"]: r["link"] for r in documents.outbound_links(pages, preferred=[]).collect()}
    assert found == {1: "https://other.io/b", 2: "https://other.io/b", 3: "https://shop.io/a"}


def test_unreadable_tables_have_no_row_count(spark, scratch):
    found = kpis.profile_tables_at(spark, scratch, ("sku_costs",)).collect()
    assert {(r["column_name"], r["row_count"]) for r in found} >= {("sku", -1), ("cogs", -1)}


def test_months_without_orders_still_pay_the_fee(spark):
    orders = spark.createDataFrame([(D(2025, 3, 5), 10.0, 0.0, 0.0, [("10.0", 1)])],
                                   "order_date date, total_price double, total_discounts double, total_shipping double, line_items array<struct<price:string,quantity:long>>")
    profit = spark.createDataFrame([], "day date, title string, gross double, discounts double, net_after_share double, cogs double")
    summary = spark.createDataFrame([], "date date, spend double")
    rows = {r["month"]: r for r in kpis.trailing_pnl(orders, profit, summary, D(2025, 3, 31), months=2, fee=7.0, shipping_cost=1.0).collect()}
    assert (rows["2025-02"]["fee"], rows["2025-02"]["bottom_line"]) == (7.0, -7.0)
    assert rows["2025-03"]["bottom_line"] == 2.0 and rows["Total"]["bottom_line"] == -5.0


def queue_row(kind: str, entity: str, value: str) -> tuple:
    return (kind + entity, kind, entity, value, "approved")


def test_emptied_day_keeps_rows_without_a_day(spark, scratch):
    rows = lambda *data: spark.createDataFrame(data, "day date, v long")
    path = f"{scratch}/facts"
    rows((None, 0), (D(2025, 1, 1), 1), (D(2025, 1, 2), 2)).write.partitionBy("day").parquet(path)
    writers.restate_window(rows((D(2025, 1, 1), 10)), path, "day", D(2025, 1, 1), D(2025, 1, 2))
    assert {(r["day"], r["v"]) for r in spark.read.parquet(path).collect()} == {(None, 0), (D(2025, 1, 1), 10)}
