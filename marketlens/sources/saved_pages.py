"""Reader for saved API answers: one JSON text per page, its records in a list.

Each source keeps the list in its own place (its envelope). Pages are files
``<folder>/source=<source>/page=<number>/*``, read whole. A page that is not
valid JSON, such as a download that broke off, or that holds no list is set
apart with its text, and costs no other page anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where each source keeps its records; an empty place means that the page is the list itself.
ENVELOPES = {
    "shop_orders": "orders",
    "shop_customers": "customers",
    "catalog_products": "data.products.nodes",
    "social_ads": "data",
    "ad_objects": "results",
    "organic_search_daily": "rows",
    "shop_articles": "articles",
    "site_posts": "",
}


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The saved pages of a folder: ``source``, ``page`` and ``text``."""
    pages = spark.read.schema("value string, source string, page bigint").text(folder, wholetext=True)
    return pages.select("source", "page", F.col("value").alias("text"))


def _records(text: Column, envelope: str) -> tuple[Column, Column]:
    """The records of a page as JSON texts, and whether the page can't be read."""
    place = ["page", *filter(None, envelope.split("."))]
    kind = "array<string>"
    for name in reversed(place[1:]):
        kind = f"struct<`{name}`: {kind}>"
    # A page is parsed as the only field of an object, which tells when it is broken.
    parsed = F.from_json(F.concat(F.lit('{"page":'), text, F.lit("}")), f"`page` {kind}, `_broken` string",
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})
    records = parsed
    for name in place:
        records = records[name]
    return records, parsed["_broken"].isNotNull() | records.isNull()


def page_records(pages: DataFrame, envelopes: Mapping[str, str] = ENVELOPES) -> tuple[DataFrame, DataFrame]:
    """(records, broken pages). Records are one row each, with their page, their
    place in it (from 1), their id and their JSON text."""
    records, broken = F.lit(None).cast("array<string>"), F.lit(True)
    for source, envelope in envelopes.items():
        found, unreadable = _records(F.col("text"), envelope)
        own = F.col("source") == source
        records, broken = F.when(own, found).otherwise(records), F.when(own, unreadable).otherwise(broken)
    read = pages.select("source", "page", "text", records.alias("records"), broken.alias("broken"))
    rows = read.where(~F.col("broken")).select("source", "page", F.posexplode("records").alias("at", "record"))
    return rows.select("source", "page", (F.col("at") + 1).cast("bigint").alias("position"),
                       F.get_json_object("record", "$.id").alias("record_id"), "record"), \
        read.where("broken").select("source", "page", "text")


def load_saved_pages(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """The records of all pages in ``folder``; broken pages are written to ``rejects``."""
    records, broken = page_records(read_pages(spark, folder))
    broken.write.mode("overwrite").parquet(rejects)
    return records
