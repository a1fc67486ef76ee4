"""Campaign tags and hosts from URLs, as column expressions.

``parse_url`` throws on junk and ``try_parse_url`` neither decodes values nor
skips blank ones, so the query string is taken apart by hand: the text after
the first ``?`` and before ``#`` is split on ``&``, each pair at its first
``=``. Pairs without ``=`` or with an empty raw value are skipped, keys are
case-sensitive, and ``+`` / ``%xx`` are decoded as UTF-8. A ``%`` that does
not start a valid escape is kept as text. The first remaining value per key
wins. NULL, empty, relative and junk input never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exprs import col

# Campaign tag keys read from landing URLs, in output order.
UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]

_QUERY = r"^[^?#]*\\?([^#]*)"
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def unescape_sql(x: str) -> str:
    """SQL decoding ``+`` and ``%xx``; a stray ``%`` stays as it is."""
    return f"coalesce(try_url_decode(regexp_replace({x}, '{_STRAY_PERCENT}', '%25')), {x})"


def query_pairs_sql(url: str) -> str:
    """SQL for the array of decoded (k, v) pairs with a non-blank raw value."""
    query = f"regexp_extract(coalesce({url}, ''), '{_QUERY}', 1)"
    kept = f"filter(split({query}, '&'), p -> instr(p, '=') > 0 AND length(p) > instr(p, '='))"
    key = unescape_sql("substring_index(p, '=', 1)")
    value = unescape_sql("substr(p, instr(p, '=') + 1)")
    return f"transform({kept}, p -> named_struct('k', {key}, 'v', {value}))"


def query_value_sql(pairs: str, key: str) -> str:
    """SQL for the first value of ``key`` among decoded pairs."""
    return f"get(filter({pairs}, kv -> kv.k = '{key}'), 0).v"


def url_unescape(c: Column) -> Column:
    """Decode ``+`` and ``%xx``; a stray ``%`` stays as it is."""
    escaped = F.regexp_replace(c, _STRAY_PERCENT, "%25")
    return F.coalesce(F.try_url_decode(escaped), c)


def query_pairs(url: str) -> Column:
    """Array of (k, v) structs for the non-blank pairs of the URL's query."""
    return F.expr(query_pairs_sql(url))


def utm_columns(url: str) -> list[Column]:
    """The five campaign tag columns of a landing URL. Computing the pairs in
    a projection of their own keeps the decoding to once per row."""
    pairs = query_pairs_sql(url)
    return [F.expr(query_value_sql(pairs, k)).alias(k) for k in UTM_KEYS]


def with_utm_columns(df: DataFrame, url: str, drop: bool = True) -> DataFrame:
    """``df`` plus the five campaign tag columns of its ``url`` column."""
    staged = df.selectExpr("*", f"{query_pairs_sql(url)} AS _utm_pairs")
    tags = [f"{query_value_sql('_utm_pairs', k)} AS {k}" for k in UTM_KEYS]
    out = staged.selectExpr("*", *tags).drop("_utm_pairs")
    return out.drop(url) if drop else out


def site_name(site_url: str | Column) -> Column:
    """Search property name: text after ``sc-domain:``, else the URL's host,
    else the input itself."""
    s = col(site_url)
    host = F.regexp_extract(s, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)", 2)
    return (
        F.when(s.startswith("sc-domain:"), F.regexp_replace(s, "^sc-domain:", ""))
        .when(host != "", host)
        .otherwise(s)
    )
