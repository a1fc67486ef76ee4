"""Streaming jobs equal their batch twins, also when extracts arrive out of
order, are replayed, or the stream is stopped and resumed."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.plans import alerts
from marketlens.plans.web import FUNNEL_STEPS
from marketlens.sources.schemas import EXTRACT_SCHEMAS


def _land(spark, src, name, folder, parts, order="pulled_at"):
    """Split an extract into ``parts`` files by pull time, as loads land."""
    raw = spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(os.path.join(src, f"{name}.parquet"))
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    files = []
    for i in range(1, parts + 1):
        out = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        files.append(out)
    return files


def _move_into(spark, part_dir, landing, name, index):
    for f in os.listdir(part_dir):
        if f.endswith(".parquet"):
            os.makedirs(landing, exist_ok=True)
            dest = os.path.join(landing, f"{name}-{index:03d}.parquet")
            with open(os.path.join(part_dir, f), "rb") as a, open(dest, "wb") as b:
                b.write(a.read())


def _funnel_without_late(rows) -> dict:
    """Distinct users per step of all events but those more than three days behind the latest day before them."""
    latest, users = None, defaultdict(set)
    for r in rows:
        day = dt.datetime.strptime(r["event_date"], "%Y%m%d").date()
        if latest is None or (latest - day).days <= 3:
            visit, first = r["collected_traffic_source"], r["traffic_source"]
            source = (visit and visit["manual_source"]) or (first and first["source"]) or "(direct)"
            users[day, source, r["event_name"]].add(r["user_pseudo_id"])
        latest = max(day, latest or day)
    steps = [name for name, _ in FUNNEL_STEPS]
    return {k: len(v) for k, v in users.items() if k[2] in steps}


def test_stored_alerts_are_replaced_by_a_rerun(spark, scratch):
    feed = lambda *rows: spark.createDataFrame(rows, "alert_type string, severity string, day date, entity string, value double, threshold double, check_order bigint")
    day, week, today = dt.date(2025, 3, 5), dt.date(2025, 2, 24), dt.date(2025, 3, 6)
    dated, ranking = ("ROAS_FLOOR_BREACH", "high", day, "Meta", 1.0, 1.5, 1), ("RANKING_DROP", "medium", week, "page", 9.0, 5.0, 8)
    days = [day, today]
    for _ in range(3):
        table = alerts.store_alerts(feed(dated, ranking), f"{scratch}/alerts", days, today)
    assert sorted(tuple(r) for r in table.collect()) == sorted([dated, ranking])
    assert [tuple(r) for r in alerts.store_alerts(feed(ranking), f"{scratch}/alerts", days, today).collect()] == [ranking]
    earlier = [day - dt.timedelta(days=1)]
    assert alerts.store_alerts(feed(), f"{scratch}/alerts", earlier, earlier[0]).count() == 1


def _batches(checkpoint: str) -> int:
    return len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])
