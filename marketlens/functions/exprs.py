"""Scalar column expressions shared by all jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally signed, with nothing else around it.
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when the denominator is 0 or NULL."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def money(c: str | Column) -> Column:
    """A decimal string as double; NULL, empty or unreadable text gives 0."""
    return F.coalesce(col(c).try_cast("double"), F.lit(0.0))


def lenient_double(c: str | Column) -> Column:
    """Text as double; unreadable text gives NULL, never an error."""
    return col(c).try_cast("double")


def lenient_long(c: str | Column) -> Column:
    """Text as bigint when it is a whole number, else NULL (so '1.5' is NULL)."""
    c = col(c)
    return F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast("bigint"))


def truncated_long(c: str | Column) -> Column:
    """A numeric string as bigint, truncating any fraction toward zero."""
    return lenient_double(c).cast("bigint")


# Nudge applied before rounding so that a value meant to be an exact half but
# stored a hair below it (binary floating point) still rounds away from zero.
HALF_NUDGE = 1e-9


def round_half_up(c: str | Column, places: int) -> Column:
    """Round halves away from zero, as SQL ROUND does."""
    x = col(c).cast("double")
    return F.round(x + F.signum(x) * HALF_NUDGE, places)


def non_empty(c: str | Column) -> Column:
    """NULL for NULL or empty text, else the text itself."""
    return F.nullif(col(c), F.lit(""))


def first_non_empty(*cols: str | Column) -> Column:
    return F.coalesce(*[non_empty(c) for c in cols])


def nulls_as_zero(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def ymd(c: str | Column) -> Column:
    """A yyyyMMdd string as a date, NULL when unreadable."""
    return F.try_to_date(col(c), "yyyyMMdd")


def iso_date(c: str | Column) -> Column:
    """A yyyy-MM-dd string (or the first 10 characters of a longer one) as a date."""
    return F.try_to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd")


def offset_timestamp(c: str | Column) -> Column:
    """ISO-8601 local time with an offset (``-06:00`` or ``-0600``) as a UTC
    timestamp at whole seconds; NULL on anything unreadable."""
    c = col(c)
    parsed = F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXX")),
    )
    return F.date_trunc("second", parsed)


def month_label(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def week_start(c: str | Column) -> Column:
    """The Monday of the date's week."""
    return F.trunc(col(c), "week")
