"""Ad copy library: components read from audit replies, numbered into a
library, scored by the results of ads whose headline or body matches them,
rescored, and fitted to each platform's length limits.

Replies are parsed inside their own rows (split into lines, CSV-parsed);
library and creative texts meet in one equi-join on (type, folded text)
after the creatives are unpivoted, instead of an OR join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import ratio
from marketlens.operators.ranking import placed, top_k_per_group
from marketlens.plans.ads import creative_performance
from marketlens.plans.loads import Tables
from marketlens.sources.writers import new_table_path, store_whole

# Component types and the id prefix of each.
TYPE_PREFIX = {"hook": "H", "body": "B", "cta": "C"}
# Length limits (headline, body) per platform; unknown platforms use the first.
COPY_LIMITS = {"meta": (40, 125), "google": (30, 90)}
_COMMAS_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _section_lines(text: Column, heading: str) -> Column:
    """Lines after ``heading`` up to the next '## ' heading."""
    after = F.regexp_extract(text, rf"(?s){heading}[^\n]*\n(.*)", 1)
    block = F.regexp_extract(after, r"(?s)^(.*?)(?:\n## |$)", 1)
    return F.split(block, "\n")


def extract_components(replies: DataFrame) -> DataFrame:
    """(run_id, text_id, position, component_type, text, score) from CSV lines
    under a '## Components' heading: at least three fields, a known type in any
    case; an unreadable score is 5."""
    lines = replies.select("run_id", "text_id", F.posexplode(_section_lines(F.col("text"), "## Components"))
                           .alias("position", "line"))
    line = F.trim(F.col("line"))
    fields = F.from_csv(line, "type string, text string, score string", {"escape": '"'})
    usable = lines.where((line != "") & ~line.startswith("```")
                         & (F.regexp_count(line, F.lit(_COMMAS_OUTSIDE_QUOTES)) >= 2)) \
        .withColumn("f", fields)
    kind = F.lower(F.trim(F.col("f.type")))
    return usable.where(kind.isin(list(TYPE_PREFIX))).select(
        "run_id", "text_id", "position", kind.alias("component_type"), F.col("f.text").alias("text"),
        F.coalesce(F.col("f.score").try_cast("double"), F.lit(5.0)).alias("score"))


def creative_components(creatives: DataFrame) -> DataFrame:
    """The headlines (hooks) and bodies of live ads as components, each text
    once, so that copy which already runs is scored along with new ideas."""
    texts = creatives.select(F.col("creative_id").try_cast("bigint").alias("text_id"), F.posexplode(F.array(
        F.struct(F.lit("hook").alias("component_type"), F.col("title").alias("text")),
        F.struct(F.lit("body").alias("component_type"), F.col("body").alias("text")))).alias("position", "c")).select("text_id", "position", "c.*")
    first = texts.where(F.trim("text") != "").groupBy("component_type", _fold(F.col("text")).alias("_k")).agg(
        F.min(F.struct("text_id", "position", "text")).alias("_first"))
    return first.select(F.lit(None).cast("bigint").alias("run_id"), "_first.text_id", "_first.position", "component_type", "_first.text", F.lit(5.0).alias("score"))


def build_library(components: DataFrame, now: dt.datetime) -> DataFrame:
    """Numbered per type in input order (H001, B001, C001), active."""
    prefix = F.create_map(*[F.lit(x) for kv in TYPE_PREFIX.items() for x in kv])
    return placed(components, "component_type", ["run_id", "text_id", "position"]).select(
        F.format_string("%s%03d", prefix[F.col("component_type")], F.col("place") + 1).alias("component_id"),
        "component_type", "text", F.lit("audit").alias("source"),
        F.lit(None).cast("string").alias("source_ad_id"), "score",
        F.lit("active").alias("status"), F.lit(now).cast("timestamp").alias("created_at"),
        F.lit(now).cast("timestamp").alias("updated_at"))


def top_components(library: DataFrame, k: int = 10, min_score: float = 7.0) -> DataFrame:
    good = library.where(F.col("status").isin("active", "proven") & (F.col("score") >= min_score))
    return top_k_per_group(good, k, ["component_type"], [F.col("score").desc(), F.col("component_id")])


def _fold(c: Column) -> Column:
    return F.lower(F.trim(c))


def component_scores(library: DataFrame, creative_perf: DataFrame, min_days: int = 7) -> DataFrame:
    """Library components scored by the ads whose headline (hook) or body
    (body) matches them, over ads active at least ``min_days``."""
    ads = creative_perf.where(F.col("active_days") >= min_days)
    texts = ads.select("ad_id", "spend", "purchases", "roas", "ctr", "cpa", "active_days",
                       F.explode(F.array(
                           F.struct(F.lit("hook").alias("t"), F.col("title").alias("x")),
                           F.struct(F.lit("body").alias("t"), F.col("body").alias("x")))).alias("c"))
    keyed = texts.where(F.col("c.x").isNotNull()).select(
        "*", F.col("c.t").alias("component_type"), _fold(F.col("c.x")).alias("k")).drop("c")
    lib = library.select("component_id", "component_type", "text", _fold(F.col("text")).alias("k"))
    matched = lib.join(keyed, ["component_type", "k"])
    return matched.groupBy("component_id", "component_type", "text").agg(
        F.countDistinct("ad_id").alias("ads_using"), F.sum("spend").alias("total_spend"),
        F.sum("purchases").alias("total_purchases"),
        ratio(F.sum(F.col("purchases") * F.col("roas") * F.col("spend")), F.sum("spend"))
        .alias("weighted_roas"),
        F.avg("ctr").alias("avg_ctr"), F.avg("cpa").alias("avg_cpa"),
        F.max("active_days").alias("max_days_active"))


def rescore_library(library: DataFrame, scores: DataFrame, now: dt.datetime) -> DataFrame:
    """Matched components: score = ROAS x 3.33 rounded half to even, kept in
    1..10; ROAS >= 2.5 makes them proven, < 0.5 retired unless proven.
    Unmatched components without a score get 5."""
    s = scores.select("component_id", F.coalesce(F.col("weighted_roas"), F.lit(0.0)).alias("r"),
                      F.lit(True).alias("_m"))
    j = library.join(s, "component_id", "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    score = F.when(matched, F.least(F.lit(10.0), F.greatest(F.lit(1.0),
                                                            F.bround(F.col("r") * 3.33, 0))))\
        .when(F.coalesce(F.col("score"), F.lit(0.0)) == 0, F.lit(5.0)).otherwise(F.col("score"))
    status = (F.when(matched & (F.col("r") >= 2.5), F.lit("proven"))
              .when(matched & (F.col("r") < 0.5) & (F.col("status") != "proven"), F.lit("retired"))
              .otherwise(F.col("status")))
    changed = ~F.coalesce((score == F.col("score")) & (status == F.col("status")), F.lit(False))
    return j.select(*[score.alias(c) if c == "score" else status.alias(c) if c == "status"
                      else F.when(changed, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c)
                      if c == "updated_at" else F.col(c) for c in library.columns])


def fit_ad_copy(replies: DataFrame, platform: str = "meta") -> DataFrame:
    """(type, id, text) CSV lines of replies: hooks and bodies cut to the
    platform's headline and body limits."""
    head, body = COPY_LIMITS.get(platform, COPY_LIMITS["meta"])
    lines = replies.select("run_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    fields = F.from_csv(F.trim(F.col("line")), "type string, id string, text string",
                        {"escape": '"'})
    rows = lines.withColumn("f", fields).withColumn("component_type", F.lower(F.col("f.type"))) \
        .where(F.col("component_type").isin("hook", "body"))
    limit = F.when(F.col("component_type") == "hook", F.lit(head)).otherwise(F.lit(body))
    return rows.select("run_id", "position", "component_type",
                       F.col("f.id").alias("component_id"),
                       F.substring(F.col("f.text"), F.lit(1), limit).alias("text"),
                       F.lit(platform).alias("platform"))


def copy_csv_roundtrip(library: DataFrame, path: str, min_score: float = 0.0) -> DataFrame:
    """Write the library as CSV per component type and read it back, keeping
    components at or above ``min_score`` (an unreadable score counts as 0)."""
    library.write.mode("overwrite").partitionBy("component_type") \
        .option("header", True).option("escape", '"').csv(path)
    back = library.sparkSession.read.option("header", True).option("escape", '"') \
        .option("multiLine", True).csv(path)
    score = F.coalesce(F.col("score").try_cast("double"), F.lit(0.0))
    return back.withColumn("score", score).where(F.col("score") >= min_score)


# ---------------------------------------------------------------- jobs over a landing folder

def _replies(t: Tables, job: str) -> DataFrame:
    return t.raw("landed_texts").where(F.col("job") == job).select("run_id", "text_id", "text")


def _now(t: Tables) -> dt.datetime:
    return dt.datetime.combine(t.as_of(), dt.time(8, 0))


def _performance(t: Tables) -> DataFrame:
    return creative_performance(t.creatives(), t.social_daily())


def _built(t: Tables) -> DataFrame:
    audited = extract_components(_replies(t, "copy_audit"))
    return build_library(creative_components(t.creatives()).unionByName(audited), _now(t))


def extract_components_at(spark: SparkSession, path: str) -> DataFrame:
    return extract_components(_replies(Tables.at(spark, path), "copy_audit"))


def build_library_at(spark: SparkSession, path: str, tables: str | None = None) -> DataFrame:
    """Replaces the stored library with the copy of all live ads and the components of all audit replies."""
    return store_whole(_built(Tables.at(spark, path)), f"{tables}/copy_library" if tables else new_table_path(spark, "copy_library"))


def top_components_at(spark: SparkSession, path: str) -> DataFrame:
    return top_components(_built(Tables.at(spark, path)))


def component_scores_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    return component_scores(_built(t), _performance(t))


def rescore_library_at(spark: SparkSession, path: str) -> DataFrame:
    t = Tables.at(spark, path)
    library = _built(t)
    return rescore_library(library, component_scores(library, _performance(t)), _now(t) + dt.timedelta(hours=1))


def fit_ad_copy_at(spark: SparkSession, path: str, platform: str = "google") -> DataFrame:
    return fit_ad_copy(_replies(Tables.at(spark, path), "ad_copy"), platform)


def copy_csv_roundtrip_at(spark: SparkSession, path: str, min_score: float = 5.0) -> DataFrame:
    return copy_csv_roundtrip(_built(Tables.at(spark, path)), new_table_path(spark, "copy_csv"), min_score)
