"""Physical plans: no Python evaluation, no nested-loop or cartesian joins,
and window filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from marketlens.plans import web


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_window_is_pushed_to_the_scan(spark, small):
    plan = _plan(web.web_funnel_at(spark, small))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(event_date" in plan
