"""Table writers on scratch folders."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from marketlens.sources import writers
from marketlens.sources.tables import TABLES, create_tables, read_table, reload_window, store

D = dt.date


def _rows(spark, data):
    return spark.createDataFrame(data, "day date, site string, v long")


def _table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("day", "site", "v").collect())


def test_restate_window_by_scope(spark, scratch):
    path = f"{scratch}/facts"
    writers.restate_window(_rows(spark, [(D(2025, 1, 1), "a", 1), (D(2025, 1, 2), "a", 2),
                                         (D(2025, 1, 2), "b", 3)]),
                           path, "day", D(2025, 1, 1), D(2025, 1, 2))
    batch = _rows(spark, [(D(2025, 1, 2), "a", 20), (D(2025, 1, 9), "a", 9)])
    written, rejects = writers.restate_window(batch, path, "day", D(2025, 1, 2), D(2025, 1, 3),
                                              scope={"site": "a"})
    assert written == 1 and rejects.count() == 1
    expected = [(D(2025, 1, 1), "a", 1), (D(2025, 1, 2), "a", 20), (D(2025, 1, 2), "b", 3)]
    assert _table(spark, path) == expected
    writers.restate_window(batch, path, "day", D(2025, 1, 2), D(2025, 1, 3), scope={"site": "a"})
    assert _table(spark, path) == expected, "a second load of the same extract changes nothing"


def test_restate_drops_a_day_the_reload_empties(spark, scratch):
    path = f"{scratch}/facts"
    writers.restate_window(_rows(spark, [(D(2025, 1, 1), "a", 1), (D(2025, 1, 2), "a", 2)]),
                           path, "day", D(2025, 1, 1), D(2025, 1, 2))
    writers.restate_window(_rows(spark, [(D(2025, 1, 2), "a", 5)]), path, "day",
                           D(2025, 1, 1), D(2025, 1, 2))
    assert _table(spark, path) == [(D(2025, 1, 2), "a", 5)]


def test_empty_inputs_keep_old_rows(spark, scratch):
    path = f"{scratch}/facts"
    writers.replace_table(_rows(spark, [(D(2025, 1, 1), "a", 1)]), path, ["day"])
    assert writers.replace_table(_rows(spark, []), path, ["day"]) == 0
    assert writers.restate_window(_rows(spark, []), path, "day", D(2025, 1, 1),
                                  D(2025, 1, 1))[0] == 0
    assert _table(spark, path) == [(D(2025, 1, 1), "a", 1)]


def test_required_fields_are_enforced(spark, scratch):
    df = spark.createDataFrame([(None, "a", 1)], "day date, site string, v long")
    with pytest.raises(Exception):
        writers.append_rows(df, f"{scratch}/facts", required=["day"])


def test_update_by_key_ignores_unknown_keys(spark):
    table = spark.createDataFrame([(1, "proposed"), (2, "proposed")], "id long, status string")
    changes = spark.createDataFrame([(2, "approved"), (3, "rejected")], "id long, status string")
    out = sorted(tuple(r) for r in writers.apply_changes(table, changes, ["id"]).collect())
    assert out == [(1, "proposed"), (2, "approved")]


def test_late_rows_reach_their_day_and_a_replay_adds_nothing(spark, scratch):
    path = f"{scratch}/events"
    rows = lambda *data: spark.createDataFrame(data, "day date, row_key string")
    writers.append_new(rows((D(2025, 1, 2), "a")), path, "day", "row_key")
    late = rows((D(2025, 1, 1), "b"), (D(2025, 1, 2), "a"), (D(2025, 1, 2), "c"))
    assert [writers.append_new(late, path, "day", "row_key") for _ in range(2)] == [2, 0]
    assert spark.read.parquet(path).count() == 3


def test_stored_days_are_restated_and_an_empty_extract_changes_nothing(spark, scratch):
    path = f"{scratch}/facts"
    writers.store_days(_rows(spark, [(D(2025, 1, 1), "a", 1), (D(2025, 1, 2), "a", 2)]), path, "day")
    writers.store_days(_rows(spark, []), path, "day")
    again = _rows(spark, [(D(2025, 1, 2), "a", 5), (D(2025, 1, 3), "a", 6)])
    stored = writers.store_days(again, path, "day", D(2025, 1, 2), D(2025, 1, 2))
    assert sorted(tuple(r) for r in stored.collect()) == [(D(2025, 1, 1), "a", 1), (D(2025, 1, 2), "a", 5)]


def test_an_emptied_day_touches_only_its_own_partition(spark, scratch):
    path, first, last = f"{scratch}/facts", D(2025, 1, 1), D(2025, 1, 4)
    writers.store_days(_rows(spark, [(D(2025, 1, d), "a", d) for d in (1, 2, 3, 4)]), path, "day")
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=*/*.parquet")}
    stored = writers.store_days(_rows(spark, [(D(2025, 1, 3), "a", 30)]), path, "day", D(2025, 1, 2), D(2025, 1, 3))
    assert sorted(tuple(r) for r in stored.collect()) == [(first, "a", 1), (D(2025, 1, 3), "a", 30), (last, "a", 4)]
    for f, changed in before.items():
        assert (os.path.exists(f) and os.stat(f).st_mtime_ns == changed) == (f"day={first}" in f or f"day={last}" in f)


def test_each_site_restates_its_own_days(spark, scratch):
    path = f"{scratch}/facts"
    days = [D(2025, 1, d) for d in (1, 2, 3)]
    writers.store_days(_rows(spark, [(d, site, 1) for d in days for site in "ab"]), path, "day", per="site")
    again = _rows(spark, [(days[0], "a", 2), (days[2], "a", 2), (days[1], "c", 3)])
    for _ in range(2):
        stored = writers.store_days(again, path, "day", per="site")
        assert sorted(tuple(r) for r in stored.collect()) == sorted(
            [(days[0], "a", 2), (days[2], "a", 2), (days[1], "c", 3), *[(d, "b", 1) for d in days]])


def test_tables_are_laid_out_empty_and_sorted_by_their_cluster_columns(spark, scratch):
    assert set(create_tables(spark, scratch)) == set(TABLES) and create_tables(spark, scratch) == []
    for name, spec in TABLES.items():
        table = read_table(spark, scratch, name)
        assert table.count() == 0 and set(table.columns) == set(spark.createDataFrame([], spec.columns).columns)
    row = {"date_start": D(2025, 1, 1), "ad_group_id": 1}
    rows = spark.createDataFrame([row | {"campaign_id": c} for c in (3, 1, 2)], "date_start date, campaign_id bigint, ad_group_id bigint")
    full = read_table(spark, scratch, "search_daily").limit(0).unionByName(rows, allowMissingColumns=True)
    assert [r["campaign_id"] for r in store(full, "search_daily", scratch).collect()] == [1, 2, 3]


def test_reload_windows_leave_out_incomplete_days():
    today = D(2025, 1, 10)
    assert reload_window("shop_orders", today) == (D(2025, 1, 7), today)
    assert reload_window("search_daily", today) == (D(2025, 1, 7), D(2025, 1, 9))
    assert reload_window("organic_search", today) == (D(2025, 1, 5), D(2025, 1, 7))


def test_an_empty_snapshot_keeps_the_old_rows(spark, scratch):
    path = f"{scratch}/snapshot"
    writers.store_whole(_rows(spark, [(D(2025, 1, 1), "a", 1)]), path)
    assert writers.store_whole(_rows(spark, []), path).count() == 1


def test_append_new_keeps_one_row_per_key_also_over_split_days(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 10)
    rows = spark.range(100).selectExpr("DATE'2025-01-02' AS day", "CAST(id % 40 AS string) AS row_key", "id % 40 AS n")
    assert [writers.append_new(rows, f"{scratch}/events", "day", "row_key") for _ in range(2)] == [40, 0]
    assert spark.read.parquet(f"{scratch}/events").selectExpr("sum(n)").first()[0] == sum(range(40))


def test_append_new_gives_every_task_a_bounded_share_of_the_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 100)
    rows = spark.range(3000).selectExpr("date_add(DATE'2025-01-01', CAST(sqrt(id) / 10 AS int)) AS day", "CAST(id AS string) AS row_key")
    assert writers.append_new(rows, f"{scratch}/events", "day", "row_key") == 3000
    by_task = spark.read.parquet(f"{scratch}/events").groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count()
    assert max(r["count"] for r in by_task.collect()) < 150


def test_append_new_shuffles_digests_as_bytes_and_stores_them_as_they_were(spark, scratch, monkeypatch):
    shuffled, deal = [], writers.deal_by_day
    monkeypatch.setattr(writers, "deal_by_day", lambda rows, *a: shuffled.append(dict(rows.dtypes)["row_key"]) or deal(rows, *a))
    rows = spark.range(60).selectExpr("DATE'2025-01-02' AS day", "md5(CAST(id % 40 AS string)) AS row_key")
    more = rows.unionByName(spark.sql("SELECT DATE'2025-01-02' AS day, md5('new') AS row_key"))
    assert [writers.append_new(r, f"{scratch}/events", "day", "row_key", hex_key=True) for r in (rows, rows, more)] == [40, 0, 1]
    assert set(shuffled) == {"binary"}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/events").select("row_key").collect()} == {tuple(r) for r in more.select("row_key").collect()}


def test_append_new_writes_a_new_table_without_staging(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "staged", None)
    rows = spark.createDataFrame([(D(2025, 1, 2), "a"), (D(2025, 1, 2), "a")], "day date, row_key string")
    assert writers.append_new(rows, f"{scratch}/events", "day", "row_key") == 1
