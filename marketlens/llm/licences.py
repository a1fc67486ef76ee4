"""Licence scan: find texts that are, as a whole, a known licence or notice.

Every known text and every candidate goes through the same normalisation:
lines that only state a copyright are dropped, case and punctuation go, and
words with several accepted spellings take one of them. The digest of what is
left is looked up among the digests of the known texts with a hash join.

Candidates are whole documents and, since a notice mostly stands on a line of
its own inside another text, each of their lines. Only the lines that match
travel further; the texts themselves are read once and never shuffled.

Defined cases: a null or empty document, or one without letters or digits,
matches nothing; repeated rows, which share an id, each get what was found for
that id; an empty table gives an empty result. Other columns are never read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.licence_texts import NOTICES, TEXTS, TITLES, extents
from marketlens.llm.row_keys import ROW_KEY, with_row_key

#: Lines that state who holds a copyright, unlike sentences that speak of copyright and list items marked (c).
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n(©]*(copyright(?! *(notice|holder|owner|law|statement|disclaimer|doctrine|interest|treaty|rights|permission|able|ed *(\p{L}|$)|s for|the (software|library),|--)"
    r"| *(licen[cs]e|line|and|or|on|if|of|are|also|like|more|those|then|including|resulting|patent)\b| *[.,;\"')]+ *(\p{L}|$)| *$)"
    r"|\(c\)(?! *(you must|the licen[cs]es granted|representations|under patent))|©|all rights reserved).*$")

#: Accepted spellings and the one that stands for them, applied to lower-case words.
SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
    (r"(?<=[a-z]{3})is(?=(e|ed|es|er|ing|ation)\b)", "iz"),
    (r"(?<=[a-z]{2})our\b", "or"),
)

#: Names and addresses that differ between copies of one licence, applied to whole texts.
HOLDERS = (
    (r"neither the names? of .{1,100}? nor the names? of (its |their |any |other )*contributors", "neither the holder nor contributors"),
    (r"provided by .{1,100}? as is\b", "provided by the holder as is"),
    (r"in no event shall .{1,100}? be liable", "in no event shall the holder be liable"),
    (r"everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed", " "),
    (r"(675 mass ave|59 temple place|51 franklin st)(reet)?( suite 330| fifth floor)? (boston|cambridge) ma [0-9 ]+(usa)?|http fsf org", " "),
)


def normalised(text: Column) -> Column:
    """The text in lower-case words parted by one space, line by line, without copyright lines."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return text


def _whole(lines: Column) -> Column:
    text = F.regexp_replace(lines, r"\s+", " ")
    for pattern, name in HOLDERS:
        text = F.regexp_replace(text, pattern, name)
    return F.trim(F.regexp_replace(text, " +", " "))


def known_texts(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences and notices that come with this package."""
    texts = [*TEXTS.items(), *((name, title + TEXTS[name][TEXTS[name].index("\n"):]) for name, titles in TITLES.items() for title in titles)]
    rows = [(name, text, extents(text)) for name, text in texts]
    rows += [(name, plain, extents(plain)) for name, text in texts if (plain := re.sub(r"(?m)^\d\. ", "", text)) != text]
    rows += [(name, text, [(0, len(text))]) for name, texts in NOTICES.items() for text in texts]
    known = F.array(*[F.struct(
        F.lit(name).alias("licence"), F.lit(text).alias("text"),
        F.expr("array(" + ",".join(f"named_struct('begin', {b + 1}, 'size', {n})" for b, n in parts) + ")").alias("parts")) for name, text, parts in rows])
    return spark.range(1).select(F.inline(known)).select("licence", "text", F.explode("parts").alias("part")) \
        .select("licence", F.substring("text", F.col("part.begin"), F.col("part.size")).alias("text"))


def licence_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``text_licence``, the licence that its whole text is (null
    if none), and ``line_licences``, those that lines of it state."""
    digests = known.select("licence", F.sha2(_whole(normalised(F.col("text"))), 256).alias("digest")) \
        .groupBy("digest").agg(F.min("licence").alias("licence"))
    docs = with_row_key(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    lines = docs.select(F.col(ROW_KEY).alias("id"), normalised(F.col("text")).alias("words"))
    candidates = lines.select("id", F.explode(F.concat(
        F.array(F.struct(_whole(F.col("words")).alias("text"), F.lit(True).alias("whole"))),
        F.transform(F.split("words", "\n"), lambda line: F.struct(F.trim(line).alias("text"), F.lit(False).alias("whole"))))).alias("c"))
    found = candidates.where("c.text <> ''").select("id", "c.whole", F.sha2("c.text", 256).alias("digest")) \
        .join(digests, "digest").groupBy("id").agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"))
    return docs.select("doc_id", F.col(ROW_KEY).alias("id")).join(found, "id", "left").select(
        "doc_id", "text_licence", F.coalesce("line_licences", F.array().cast("array<string>")).alias("line_licences"))


def licence_scan_at(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in all documents of a landing folder."""
    return licence_matches(spark.read.parquet(f"{folder}/documents.parquet"), known_texts(spark))
