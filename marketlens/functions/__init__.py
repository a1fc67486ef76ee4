"""Column expressions shared by the jobs."""

from marketlens.functions.exprs import (
    first_non_empty,
    iso_date,
    lenient_double,
    lenient_long,
    money,
    month_label,
    non_empty,
    offset_timestamp,
    ratio,
    ratio_or_zero,
    round_half_up,
    truncated_long,
    week_start,
    ymd,
)
from marketlens.functions.urls import site_name, utm_columns

__all__ = [
    "first_non_empty", "iso_date", "lenient_double", "lenient_long", "money",
    "month_label", "non_empty", "offset_timestamp", "ratio", "ratio_or_zero",
    "round_half_up", "truncated_long", "week_start", "ymd", "site_name", "utm_columns",
]
