"""Content performance on hand-built rows (made up for this test)."""

from __future__ import annotations

import datetime as dt

from marketlens.plans import content

D = dt.date


def test_tier_visits_and_status(spark):
    posts = spark.createDataFrame(
        [("p1", "https://blog.test/a", "a", "published", D(2025, 1, 1)),
         ("p2", "https://blog.test/b", "b", "published", D(2025, 12, 25))],
        "post_id string, url string, title string, status string, publish_date date")
    organic = spark.createDataFrame(
        [(D(2025, 12, 30), "blog.test", "q", "https://blog.test/a", "us", "M", 60, 600, 0.1, 2.0),
         (D(2025, 12, 1), "blog.test", "q", "https://blog.test/a", "us", "M", 9, 90, 0.1, 4.0)],
        "query_date date, site string, query string, page string, country string, "
        "device string, clicks long, impressions long, ctr double, position double")
    params = "array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>"
    events = spark.createDataFrame(
        [("20251230", 1, "session_start", "u1", None, [("page_location", ("blog.test/a", None))]),
         ("20251230", 2, "purchase", "u1", ("t1", 25.0), [("page_location", ("blog.test/a", None))]),
         ("20251230", 3, "session_start", "u2", None,
          [("page_location", ("https://blog.test/a", None))])],
        f"event_date string, event_timestamp long, event_name string, user_pseudo_id string, "
        f"ecommerce struct<transaction_id:string,purchase_revenue:double>, event_params {params}")
    perf = {r["post_id"]: r for r in
            content.content_performance(posts, organic, events, D(2025, 12, 31)).collect()}
    a, b = perf["p1"], perf["p2"]
    assert (a["clicks_7d"], a["impressions_7d"], a["position_30d"]) == (60, 600, 3.0)
    assert (a["session_users"], a["buyers"], a["revenue"]) == (2, 1, 25.0)
    assert a["tier"] == "top_performer" and b["tier"] == "too_early"
    status = {r["post_id"]: r for r in content.content_status(
        content.content_performance(posts, organic, events, D(2025, 12, 31)),
        dt.datetime(2025, 12, 31, 12)).collect()}
    assert status["p1"]["status"] == "performing" and status["p1"]["changed"]
    assert status["p2"]["status"] == "published" and status["p2"]["updated_at"] is None
