"""Reporting periods derived from the reporting day.

Jobs never read the clock: every window is anchored on ``as_of``, which a
scheduler passes in. When it is left out, the latest shop-local order day of
the extract is used, so a rerun over the same data gives the same answer.
"""

from __future__ import annotations

import datetime as dt


def to_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def days_back(as_of: dt.date, n: int) -> dt.date:
    """The first day of "the last n days": ``as_of - n`` (no upper bound)."""
    return as_of - dt.timedelta(days=n)


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def previous_full_month(as_of: dt.date) -> str:
    """The last month that ended before ``as_of``'s month, as yyyy-MM."""
    return add_months(month_start(as_of), -1).strftime("%Y-%m")


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of ``month`` (yyyy-MM) and first day of the next month."""
    first = dt.date.fromisoformat(f"{month}-01")
    return first, add_months(first, 1)


def prior_month(month: str) -> str:
    first, _ = month_bounds(month)
    return add_months(first, -1).strftime("%Y-%m")


def week_monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def last_full_week(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the last finished week before ``as_of``'s week."""
    start = week_monday(as_of) - dt.timedelta(days=7)
    return start, start + dt.timedelta(days=6)


def recent_days(as_of: dt.date, n: int = 7) -> list[dt.date]:
    """The n days ending with ``as_of``."""
    return [as_of - dt.timedelta(days=i) for i in range(n - 1, -1, -1)]
