"""URL filters with redirect equivalence.

Addresses that lead to one another are aliases: a page that redirects, or that
names another address as its canonical one, shares the fate of that address.
Redirects and canonical links are edges of a graph; its connected components,
found with distributed joins, carry decisions from address to address.

Rules name a host with its subdomains and the start of a path. The longest
rule that fits decides about its own address. An address without a rule takes
the decision of its aliases: allowed if a rule allows any of them, else
blocked if a rule blocks any, else allowed.

Defined cases: a null address or one without ``://`` has an empty host and
path, no aliases and no rule, and is allowed; repeated rows get equal verdicts;
pages without HTML have no edges; an empty table gives an empty result. Only
the id, url and html columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components

#: (verdict, host and start of the path).
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'>\s]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'>\s]+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """Host, path and query: what names a resource, whatever the scheme and fragment."""
    return F.concat(host_of(url), path_of(url), F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*(\?[^#]*)", 1))


def resolved(link: Column, url: Column) -> Column:
    """The link as a full address, seen from the page at ``url``."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link) \
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link)) \
        .when(link.startswith("/"), F.concat(site, link)) \
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source`` and ``target`` of the redirects and canonical links that pages state."""
    links = F.concat(*[F.regexp_extract_all(html_col, F.lit(p), 1) for p in (_CANONICAL, _REFRESH)])
    return pages.where(F.col(url_col).contains("://")).select(F.col(url_col).alias("source"), F.explode(links).alias("link")) \
        .select("source", resolved(F.regexp_replace("link", "&amp;", "&"), F.col("source")).alias("target"))


def ruled(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Distinct ``host`` and ``path`` of the urls that a rule fits, with the longest such ``rule`` and its ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A host meets a rule on the
    end of its labels; only ends as long as the longest rule's host are formed.
    """
    rules = rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
    labels = rules.agg(F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("n")).first()["n"]
    places = urls.select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")).where("host <> ''").distinct()
    parts = F.split(F.substring_index("host", ".", -max(labels, 1)), r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.concat_ws(".", F.slice(parts, -k, k)))
    fits = places.withColumn("rule_host", F.explode(ends)).join(rules, "rule_host").where(F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def url_verdicts(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None,
                 id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: ``host``, ``path``, the ``rule`` that fits it (null if none) and the ``verdict``.

    ``links`` adds redirects seen while crawling, as full addresses ``source`` and ``target``.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    edges = page_links(pages)
    if links is not None:
        edges = edges.unionByName(links.select("source", "target"))
    linked = components(edges.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
                        .where("a <> '' and b <> ''"))
    linked = linked.union(linked.select("component", "component").distinct())
    known = ruled(pages.select("url").union(linked.select(F.concat(F.lit("://"), "id"))), rules)
    member = linked.withColumn("url", F.concat(F.lit("://"), "id")) \
        .select("id", "component", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fate = member.join(known, ["host", "path"]).groupBy("component") \
        .agg(F.min("verdict").alias("inherited"))  # "allow" sorts before "block"
    inherited = linked.join(fate, "component").select(F.col("id").alias("address"), "inherited")
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         address_of(F.col("url")).alias("address"))
    return found.join(known, ["host", "path"], "left").join(inherited, "address", "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Rules written as ``host/path`` as a table."""
    rows = [(verdict, *place.partition("/")) for verdict, place in rules]
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(s + p).alias("path")) for v, h, s, p in rows])))


def url_filter_at(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages of a landing folder."""
    return url_verdicts(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark))
