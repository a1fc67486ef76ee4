"""Visits, credited revenue and baskets against plain Python over made-up events."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from marketlens.plans.baskets import bought_together
from marketlens.plans.visits import attribution_models, web_sessions, web_sessions_at
from marketlens.sources.schemas import EXTRACT_SCHEMAS

DAY = 86_400_000_000
EVENTS = ("at long, event_name string, user_pseudo_id string, source string, medium string, page_location string, "
          "transaction_id string, purchase_revenue double, session_id long")


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS).selectExpr("* except(at)", "timestamp_micros(at) as event_time")


def test_sessions(spark):
    rows = [(5, "page_view", "u", "b", None, "x/b?q=1", None, None, 1), (5, "session_start", "u", None, "m", "x/a#top", None, None, 1),
            (9, "purchase", "u", "z", "z", None, "t1", 5.0, 1), (9, "purchase", "u", "z", "z", "x/c", "t1", 7.0, 1),
            (8, "purchase", "u", "z", "z", None, "(not set)", 99.0, 1), (9, "purchase", "u", "z", "z", "x/b", "t2", None, 1),
            (1, "page_view", "u", None, None, None, None, None, None), (2, "scroll", "v", None, None, None, None, None, 1)]
    found = {r["user_pseudo_id"]: r for r in web_sessions(_events(spark, rows)).collect()}
    u, v = found["u"], found["v"]
    assert (u["events"], u["page_views"], u["landing_page"], u["exit_page"]) == (6, 1, "x/a", "x/b")
    assert (u["source"], u["medium"], u["purchases"], u["revenue"]) == (None, "m", 2, 7.0)
    assert (v["landing_page"], v["purchases"], v["revenue"]) == (None, 0, 0.0)


def _landed(spark, folder, changes):
    """Lands one made-up page view per entry of ``changes``, which replaces some of its columns."""
    view = {"event_date": "20250301", "event_timestamp": 1740787200000000, "event_name": "page_view", "user_pseudo_id": "u",
            "items": [("a", None, 0.0, 1)], "event_params": [("ga_session_id", (None, 7))]}
    schema = spark.createDataFrame([], EXTRACT_SCHEMAS["web_hits"]).schema
    spark.createDataFrame([tuple((view | c).get(n) for n in schema.names) for c in changes], schema).write.parquet(f"{folder}/web_hits.parquet")
    return web_sessions_at(spark, folder)


def test_only_rows_equal_in_every_column_count_once(spark, scratch):
    same = [{}, {}, {"items": [("a", None, -0.0, 1)]}]
    other = [{"items": None}, {"items": []}, {"items": [(None, "a", 0.0, 1)]}, {"ecommerce": (None, None)}, {"traffic_source": ("x", None, None)},
             {"traffic_source": (None, "x", None)}, {"event_date": "20250302"}, {"event_timestamp": 1740787200000000 + 3_600_000_000}]
    left_out = [{"event_date": "soon"}, {"event_params": None}, {"event_params": [("ga_session_id", ("7", None))]}]
    found = _landed(spark, scratch, same + other + other + left_out).collect()
    assert [(r["user_pseudo_id"], r["session_id"], r["events"]) for r in found] == [("u", 7, 1 + len(other))]


def test_no_task_gathers_events_before_they_are_shuffled(spark, scratch):
    plan = _landed(spark, scratch, [{}])._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rindex("Exchange hashpartitioning")  # a plan is printed from its end to its scans
    assert "Aggregate" not in plan[first_shuffle:]


def _credited(rows, days):
    touches, sales = defaultdict(list), {}
    for at, name, user, source, medium, _, transaction, revenue, _ in rows:
        if name == "session_start":
            touches[user].append((at, (source or "(direct)").lower(), (medium or "(none)").lower()))
        elif name == "purchase" and transaction not in (None, "", "(not set)"):
            first, most = sales.get(transaction, ((at, user), 0.0))
            sales[transaction] = min(first, (at, user)), max(most, revenue or 0.0)
    out = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for (at, user), revenue in sales.values():
        path = sorted(t for t in touches[user] if at - days * DAY <= t[0] <= at) or [(0, "(direct)", "(none)")]
        for channel in {t[1:] for t in path}:
            out[channel][0] += 1
        out[path[0][1:]][1] += revenue
        out[path[-1][1:]][2] += revenue
        for t in path:
            out[t[1:]][3] += revenue / len(path)
    return out


@pytest.mark.parametrize("days", [2, 30])
def test_credit_matches_walking_every_path(spark, days):
    draw, rows = random.Random(days), []
    for i in range(900):
        at = draw.randrange(40) * DAY // 2  # many events share a time, and many lie exactly at an end of the window
        user = "busy" if draw.random() < 0.4 else f"u{draw.randrange(20)}"
        name = draw.choice(["session_start", "session_start", "purchase", "scroll"])
        sold = draw.choice([None, "", "(not set)", f"t{draw.randrange(150)}"])
        rows.append((at, name, user, draw.choice(["Ads", "ads", None, "news"]), draw.choice(["cpc", None]), None, sold, draw.choice([None, 1.0, 2.5]), 1))
    found = {(r["source"], r["medium"]): list(r)[2:] for r in attribution_models(_events(spark, rows), days).collect()}
    expected = _credited(rows, days)
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_pairs_match_counting_every_order(spark):
    draw = random.Random(1)
    rows = [(draw.randrange(80), draw.choice([1, 1, 2, 3, 4, 5, None, -1]), draw.choice([0, 1, 2, None])) for _ in range(300)]
    baskets = defaultdict(set)
    for order, product, quantity in rows:
        if product is not None and product >= 0 and quantity:
            baskets[order].add(product)
    one = Counter(p for b in baskets.values() for p in b)
    two = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = bought_together(spark.createDataFrame(rows, "order_id long, product_id long, quantity long")).collect()
    n = len(baskets)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == {
        (a, b, c, one[a], one[b]): pytest.approx((c / n, c / one[a], c * n / (one[a] * one[b]))) for (a, b), c in two.items()}
