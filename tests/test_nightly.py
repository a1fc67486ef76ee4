"""The nightly run over a small landing folder."""

from __future__ import annotations

import datetime as dt
import os

from marketlens.plans import loads
from marketlens.plans.loads import load_organic_search_at, load_shop_orders_at, organic_table
from marketlens.plans.nightly import LOADS, nightly_ingest
from marketlens.sources.schemas import EXTRACT_SCHEMAS
from marketlens.sources.tables import read_table


def test_each_load_reports_its_window_and_a_rerun_changes_nothing(spark, small, scratch):
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 7)
    runs = [{r["table_name"]: tuple(r)[1:] for r in nightly_ingest(spark, small, first, last, scratch).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and set(runs[0]) == set(LOADS)
    orders = load_shop_orders_at(spark, small).where("order_date between '2025-06-01' and '2025-06-07'").collect()
    days = [r["order_date"] for r in orders]
    assert runs[0]["shop_orders"] == (len(orders), min(days), max(days))
    assert runs[0]["catalog"][0] > 0 and runs[0]["catalog"][1:] == (None, None)
    assert read_table(spark, scratch, "shop_orders").count() == len(orders)
    assert read_table(spark, scratch, "web_events").count() == runs[0]["web_events"][0] > 0


def test_reloading_one_site_keeps_the_others(spark, small, scratch):
    everything = load_organic_search_at(spark, small, tables=scratch)
    before = {r["site"]: r["count"] for r in everything.groupBy("site").count().collect()}
    assert len(before) > 1
    raw = spark.read.schema(EXTRACT_SCHEMAS["organic_search_daily"]).parquet(f"{small}/organic_search_daily.parquet")
    raw.where(raw["site_url"] == raw.first()["site_url"]).write.parquet(os.path.join(scratch, "landing", "organic_search_daily.parquet"))
    after = load_organic_search_at(spark, f"{scratch}/landing", tables=scratch)
    assert {r["site"]: r["count"] for r in after.groupBy("site").count().collect()} == before


def test_search_results_are_settled_and_laid_out_by_day_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(loads, "ORGANIC_ROWS_PER_TASK", 10)  # so that days are split over tasks
    first, last, unread = "2025-03-01", "2025-03-02", "soon"
    rows = [("sc-domain:a.test", [day, query, page, "usa", None], 1.0, clicks, 0.5, 2.5, dt.datetime(2025, 3, 5 + pull))
            for day in (first, last, unread, None) for query in ("q", None, *map(str, range(20))) for page in ("p", None)
            for pull, clicks in ((0, 3.0), (1, None), (1, None))]
    raw = spark.createDataFrame([*rows, ("sc-domain:a.test", ["2025-03-01"], *rows[0][2:])], EXTRACT_SCHEMAS["organic_search_daily"])
    dealt = organic_table(raw, dealt=True)
    assert dealt._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "").count("Exchange ") == 1
    found = lambda table: sorted(map(repr, table.collect()))
    assert found(dealt) == found(organic_table(raw).where("query_date is not null")) and dealt.count() == 2 * 22 * 2
    assert found(organic_table(raw, True, dt.date(2025, 3, 2), dt.date(2025, 3, 9))) == found(organic_table(raw).where("query_date = '2025-03-02'"))


def test_a_new_table_of_search_results_is_written_as_dealt(spark, small, scratch, monkeypatch):
    hints = []
    monkeypatch.setattr(type(spark.range(0)), "hint", lambda self, name, *c: hints.append(name) or self)
    assert load_organic_search_at(spark, small, tables=scratch).count() > 0 and hints == []


def test_of_tied_pulls_the_one_with_a_readable_price_wins(spark, scratch):
    row = {"order_id": 1, "created_at": "2025-03-04T19:05:12-06:00", "updated_at": "2025-03-05T08:00:00-06:00",
           "pulled_at": dt.datetime(2025, 3, 6)}
    pulls = [row | {"financial_status": "voided"}, row | {"financial_status": "paid", "total_price": "10.00"}]
    schema = spark.createDataFrame([], EXTRACT_SCHEMAS["shop_orders"]).schema
    spark.createDataFrame([tuple(p.get(c) for c in schema.names) for p in pulls], schema).write.parquet(f"{scratch}/shop_orders.parquet")
    order = load_shop_orders_at(spark, scratch).first()
    assert (order["financial_status"], order["total_price"]) == ("paid", 10.0)
