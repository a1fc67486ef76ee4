"""Campaign tags from landing URLs."""

from __future__ import annotations

from urllib.parse import parse_qs, urlparse

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions.urls import UTM_KEYS, site_name, utm_columns

# Hand cases: full, partial, no query, NULL, empty, junk, relative, encoded,
# plus repeated and blank keys, upper-case keys, a fragment and a bad escape.
CASES = [
    ("https://example.com/p?utm_source=facebook&utm_medium=cpc&utm_campaign=c1"
     "&utm_content=v1&utm_term=red+shoes", ["facebook", "cpc", "c1", "v1", "red shoes"]),
    ("https://example.com/p?utm_source=google&utm_medium=organic",
     ["google", "organic", None, None, None]),
    ("https://example.com/all", [None] * 5),
    (None, [None] * 5),
    ("", [None] * 5),
    ("just some words", [None] * 5),
    ("/p?utm_source=meta&utm_campaign=c2", ["meta", None, "c2", None, None]),
    ("https://example.com/?utm_source=facebook&utm_campaign=big%20sale",
     ["facebook", None, "big sale", None, None]),
    ("/p?utm_source=&utm_source=google&UTM_SOURCE=shouty", ["google", None, None, None, None]),
    ("/p?utm_medium=cpc#utm_source=frag", [None, "cpc", None, None, None]),
    ("/p?utm_campaign=50%off&utm_term=caf%C3%A9", [None, None, "50%off", None, "café"]),
    ("/p?utm_source", [None] * 5),
]


def _tags(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    return [list(r) for r in df.select(*utm_columns("u")).collect()]


def test_hand_cases(spark):
    got = _tags(spark, [u for u, _ in CASES])
    for (url, want), row in zip(CASES, got):
        assert row == want, url


def _python_tags(url):
    if not url:
        return [None] * 5
    params = parse_qs(urlparse(url).query)
    return [params[k][0] if params.get(k) else None for k in UTM_KEYS]


_PART = st.sampled_from(["utm_source", "utm_medium", "utm_campaign", "x", "UTM_TERM",
                         "utm_term", "utm_content"])
_VALUE = st.text(alphabet="abcXYZ019 +-_.%=", max_size=6)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(_PART, _VALUE), max_size=5), st.sampled_from(["", "#frag"]))
def test_agrees_with_python_parser(spark, pairs, tail):
    query = "&".join(f"{k}={v}" for k, v in pairs if "&" not in v and "#" not in v)
    url = f"https://shop.example/p?{query}{tail}"
    assert _tags(spark, [url])[0] == _python_tags(url)


def test_site_names(spark):
    df = spark.createDataFrame(
        [("sc-domain:example-shop.test",), ("https://www.example-shop.test/",), ("plain",)],
        "s string")
    got = [r[0] for r in df.select(site_name("s")).collect()]
    assert got == ["example-shop.test", "www.example-shop.test", "plain"]
