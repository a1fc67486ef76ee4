"""Comparison of a Spark result with a DuckDB query over the same extracts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

EXTRACTS = ["shop_orders", "web_hits", "social_ads", "social_creatives", "social_ad_daily",
            "search_ad_daily", "ad_keywords", "search_term_daily", "organic_search_daily",
            "catalog_products", "sku_costs", "pages"]


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in EXTRACTS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer, float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.itertuples(index=False)]


def mismatches(spark_df, folder: str, sql: str) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the DuckDB result,
    comparing numbers with a relative tolerance."""
    a = spark_df.toPandas()
    b = duck_frame(folder, sql)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    left, right = _rows(a), _rows(b)
    common = Counter(map(repr, left)) & Counter(map(repr, right))
    only_l, only_r = _minus(left, common), _minus(right, common)
    unmatched = list(only_r)
    still = []
    for row in only_l:
        for i, other in enumerate(unmatched):
            if _close(row, other):
                unmatched.pop(i)
                break
        else:
            still.append(row)
    return still, unmatched


def _minus(rows: list[tuple], common: Counter) -> list[tuple]:
    left = Counter(common)
    out = []
    for r in rows:
        k = repr(r)
        if left[k] > 0:
            left[k] -= 1
        else:
            out.append(r)
    return out
