"""Report cuts and table profiles over a small landing folder."""

from __future__ import annotations

import os
import shutil

import pytest

from marketlens.plans.kpis import REPORT_PRESETS, profile_tables_at, report_slice_at


@pytest.mark.parametrize("preset", REPORT_PRESETS)
def test_every_preset_gives_its_rows_in_order(spark, data_root, preset):
    frame = report_slice_at(spark, os.path.join(data_root, "sf0.01"), preset)
    rows = frame.collect()
    assert rows and rows == frame.collect()
    limits = {"funnel_of_the_day": 10, "viewed_products": 15, "best_sellers": 15, "keyword_health": 20, "wasted_terms": 15, "opportunities": 15, "content_gaps": 15}
    assert len(rows) <= limits.get(preset, len(rows))


def test_damaged_and_missing_files_count_as_unreadable(spark, small, scratch):
    shutil.copy(f"{small}/sku_costs.parquet", scratch)
    with open(os.path.join(scratch, "shop_orders.parquet"), "wb") as f:
        f.write(b"PAR1 not really PAR1")
    found = {r["table_name"]: r["row_count"] for r in profile_tables_at(spark, scratch).collect()}
    assert found.pop("sku_costs") > 0 and found == {"shop_orders": -1, "catalog_products": -1}
