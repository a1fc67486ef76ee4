"""Saved API pages, made up for the test, some of them broken."""

from __future__ import annotations

import json

from marketlens.sources.saved_pages import load_saved_pages


def test_records_keep_page_and_place_and_broken_pages_cost_only_themselves(spark, scratch):
    whole = json.dumps({"data": {"products": {"nodes": [{"id": "gid/1", "price": 1.10}, {"id": "gid/2", "tags": ["a", "]"]}]}}})
    pages = [("catalog_products", 1, whole), ("catalog_products", 2, whole[:60]), ("catalog_products", 3, '{"errors": []}'),
             ("site_posts", 1, '[{"id": 7, "title": {"rendered": "x\\ny"}},\n {"id": null}]'), ("site_posts", 2, "[]"), ("site_posts", 3, ""),
             ("unknown", 1, "[]")]
    spark.createDataFrame(pages, "source string, page long, text string").write.partitionBy("source", "page").text(f"{scratch}/pages")
    rows = load_saved_pages(spark, f"{scratch}/pages", f"{scratch}/broken").collect()
    found = {(r["source"], r["page"], r["position"]): (r["record_id"], json.loads(r["record"])) for r in rows}
    assert found == {
        ("catalog_products", 1, 1): ("gid/1", {"id": "gid/1", "price": 1.10}),
        ("catalog_products", 1, 2): ("gid/2", {"id": "gid/2", "tags": ["a", "]"]}),
        ("site_posts", 1, 1): ("7", {"id": 7, "title": {"rendered": "x\ny"}}), ("site_posts", 1, 2): (None, {"id": None})}
    broken = {(r["source"], r["page"]): r["text"].strip() for r in spark.read.parquet(f"{scratch}/broken").collect()}
    assert broken == {("catalog_products", 2): whole[:60], ("catalog_products", 3): '{"errors": []}', ("site_posts", 3): "", ("unknown", 1): "[]"}
