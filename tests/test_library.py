"""The copy library on made-up audit replies."""

from __future__ import annotations

import datetime as dt

from marketlens.operators.ranking import placed
from marketlens.plans import library

NOW = dt.datetime(2025, 3, 1, 8)
AUDIT = "Notes\n## Components\n```\nTYPE,TEXT,SCORE,AD\nhook,\"Go, \"\"light\"\"\",8.5,x\nBODY,Dry all day,?,x\nheadline,no,9\nhook,short\n```\n## Next\nhook,after,9\n"


def _library(spark):
    replies = spark.createDataFrame([(2, 20, AUDIT), (1, 10, AUDIT.replace("light", "far")), (3, 30, "sorry")], "run_id long, text_id long, text string")
    return library.build_library(library.extract_components(replies), NOW)


def test_components_are_numbered_per_type_in_reply_order(spark):
    found = sorted((r["component_id"], r["text"], r["score"]) for r in _library(spark).collect())
    assert found == [("B001", "Dry all day", 5.0), ("B002", "Dry all day", 5.0), ("H001", 'Go, "far"', 8.5), ("H002", 'Go, "light"', 8.5)]
    assert [(r["component_id"], r["rank"]) for r in library.top_components(_library(spark)).orderBy("rank").collect()] == [("H001", 1), ("H002", 2)]


def test_live_copy_joins_the_library_once(spark):
    ads = spark.createDataFrame([("12", "Go far", ""), ("3", " go FAR", "Stays dry"), ("x", None, None)], "creative_id string, title string, body string")
    found = {(r["component_type"], r["text"], r["text_id"]) for r in library.creative_components(ads).collect()}
    assert found == {("hook", " go FAR", 3), ("body", "Stays dry", 3)}


def test_matching_ads_score_and_retire_components(spark):
    ads = spark.createDataFrame(
        [("a", 10.0, 1, 3.0, 0.1, 10.0, 9, ' GO, "FAR" ', "dry all day"), ("b", 30.0, 1, 0.1, 0.1, 30.0, 9, None, "Dry all day"), ("c", 9.0, 9, 9.0, 0.1, 1.0, 2, 'Go, "light"', None)],
        "ad_id string, spend double, purchases long, roas double, ctr double, cpa double, active_days long, title string, body string")
    built = _library(spark)
    scores = library.component_scores(built, ads)
    assert {r["component_id"]: r["ads_using"] for r in scores.collect()} == {"H001": 1, "B001": 2, "B002": 2}
    rescored = {r["component_id"]: (r["score"], r["status"]) for r in library.rescore_library(built, scores, NOW).collect()}
    assert rescored == {"H001": (10.0, "proven"), "H002": (8.5, "active"), "B001": (3.0, "active"), "B002": (3.0, "active")}


def test_library_survives_a_csv_file_and_copy_is_cut_to_fit(spark, scratch):
    built = _library(spark)
    back = library.copy_csv_roundtrip(built, f"{scratch}/csv", 6.0).collect()
    assert {(r["component_id"], r["component_type"], r["text"]) for r in back} == {("H001", "hook", 'Go, "far"'), ("H002", "hook", 'Go, "light"')}
    copy = spark.createDataFrame([(1, 1, f'TYPE,ID,TEXT\nhook,H1,"{"a" * 50}"\nbody,B1,fits\ncta,C1,no')], "run_id long, text_id long, text string")
    assert {r["component_id"]: len(r["text"]) for r in library.fit_ad_copy(copy, "google").collect()} == {"H1": 30, "B1": 4}


def test_places_leave_no_gap_in_any_group(spark):
    rows = placed(spark.range(3000).selectExpr("id % 7 % 3 as g", "(id * 37) % 1009 as v", "id"), "g", ["v", "id"]).collect()
    for g in range(3):
        own = sorted((r["place"], r["v"], r["id"], r["n"]) for r in rows if r["g"] == g)
        assert [r[0] for r in own] == list(range(len(own))) and own == sorted(own, key=lambda r: r[1:3]) and {r[3] for r in own} == {len(own)}
