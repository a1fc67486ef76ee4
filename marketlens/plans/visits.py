"""Visits stitched from web events, and the visits that purchases are credited to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.plans.loads import Tables, web_events_split

NO_TRANSACTION = ("", "(not set)")


def _transaction() -> Column:
    """The transaction id of a purchase event that names one."""
    named = (F.col("event_name") == "purchase") & ~F.col("transaction_id").isin(*NO_TRANSACTION)
    return F.when(named, F.col("transaction_id"))


def web_sessions(events: DataFrame) -> DataFrame:
    """One row per visitor and session. Repeated purchase events of one
    transaction count once, with their greatest revenue."""
    page = F.regexp_extract("page_location", r"^[^?#]*", 0)
    located = F.col("page_location").isNotNull()
    time = F.unix_micros("event_time")
    # A first sum per transaction keeps its repeated events apart; the second is over few rows.
    parts = events.where("session_id is not null").groupBy("user_pseudo_id", "session_id", _transaction().alias("transaction")).agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.min(F.when(located, F.struct(time.alias("at"), page.alias("page")))).alias("landing"),
        F.min(F.when(located, F.struct((-time).alias("at"), page.alias("page")))).alias("exit"),
        F.min(F.struct("event_time", "source", "medium")).alias("first"), F.max("purchase_revenue").alias("revenue"))
    sold = F.col("transaction").isNotNull()
    return parts.groupBy("user_pseudo_id", "session_id").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"), F.sum("page_views").alias("page_views"),
        F.min("landing").alias("landing"), F.min("exit").alias("exit"), F.min("first").alias("first"),
        F.count_if(sold).alias("purchases"), F.sum(F.when(sold, F.coalesce("revenue", F.lit(0.0))).otherwise(0.0)).alias("revenue")).select(
        "user_pseudo_id", "session_id", "started_at", "ended_at", "events", "page_views", F.col("landing.page").alias("landing_page"),
        F.col("exit.page").alias("exit_page"), "first.source", "first.medium", "purchases", "revenue")


def attribution_models(events: DataFrame, days: int = 30) -> DataFrame:
    """Revenue per source and medium, credited to the first, the last or all
    visits in the ``days`` before a purchase, the moment of purchase included.

    Visits and purchases never meet in pairs. Time is cut into spans of
    ``days``, so the visits behind a purchase are the end of one span and the
    start of the next; running counts over each give how many there were, and
    the first and last of them. A visitor's years are so spread over many tasks."""
    span = days * 86_400_000_000
    channel = ["source", "medium"]
    at = F.unix_micros("event_time")
    sales = events.withColumn("transaction", _transaction()).where("transaction is not null").groupBy("transaction").agg(
        F.min(F.struct(at.alias("at"), "user_pseudo_id")).alias("_first"), F.coalesce(F.max("purchase_revenue"), F.lit(0.0)).alias("revenue")) \
        .select("transaction", "revenue", "_first.*")
    touches = events.where("event_name = 'session_start'").select(
        "user_pseudo_id", at.alias("at"), F.coalesce(F.lower("source"), F.lit("(direct)")).alias("source"),
        F.coalesce(F.lower("medium"), F.lit("(none)")).alias("medium")) \
        .join(sales.select("user_pseudo_id").distinct(), "user_pseudo_id", "left_semi") \
        .withColumn("span", F.floor(F.col("at") / span))
    cells = touches.select("user_pseudo_id", "span", *channel).distinct()

    def counted(back: int) -> DataFrame:
        """Visits per sale and channel in the sale's own span (up to the sale) or in the one before (from its end minus ``days``)."""
        probes = sales.select("transaction", "user_pseudo_id", (F.col("at") - back * span).alias("at"), F.floor(F.col("at") / span - back).alias("span")) \
            .join(cells, ["user_pseudo_id", "span"])
        rows = touches.unionByName(probes, allowMissingColumns=True)
        order = F.col("at").desc() if back else F.col("at").asc()
        # Of equal times, visits stand before sales: both ends of the window count.
        upto = Window.partitionBy("user_pseudo_id", "span", *channel).orderBy(order, F.col("transaction").asc_nulls_first()) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        visit = F.when(F.col("transaction").isNull(), F.col("at"))
        return rows.select("transaction", *channel, F.count(visit).over(upto).alias("n"), F.min(visit).over(upto).alias("first"),
                           F.max(visit).over(upto).alias("last")).where("transaction is not null and n > 0")

    per_channel = counted(0).unionByName(counted(1)).groupBy("transaction", *channel).agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    paths = per_channel.groupBy("transaction").agg(
        F.sum("n").alias("touches"), F.min(F.struct("first", *channel)).alias("_first"), F.max(F.struct("last", *channel)).alias("_last"))
    # A sale without visits is credited to one direct visit.
    credited = sales.select("transaction", "revenue").join(paths, "transaction", "left").join(per_channel, "transaction", "left").select(
        F.coalesce("source", F.lit("(direct)")).alias("source"), F.coalesce("medium", F.lit("(none)")).alias("medium"), "revenue",
        (F.coalesce("n", F.lit(1)) / F.coalesce("touches", F.lit(1))).alias("share"),
        *[F.coalesce((F.col(f"{end}.source") == F.col("source")) & (F.col(f"{end}.medium") == F.col("medium")), F.lit(True)).alias(end) for end in ("_first", "_last")])
    return credited.groupBy(*channel).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.when(F.col("_first"), F.col("revenue")).otherwise(0.0)).alias("first_revenue"),
        F.sum(F.when(F.col("_last"), F.col("revenue")).otherwise(0.0)).alias("last_revenue"),
        F.sum(F.col("revenue") * F.col("share")).alias("linear_revenue"))


# ---------------------------------------------------------------- jobs over a landing folder

def _events(spark: SparkSession, path: str, together: Sequence[str] = ()) -> DataFrame:
    return web_events_split(Tables.at(spark, path).raw("web_hits"), together)[0]


def web_sessions_at(spark: SparkSession, path: str) -> DataFrame:
    return web_sessions(_events(spark, path, together=["user_pseudo_id", "session_id"]))


def attribution_models_at(spark: SparkSession, path: str, days: int = 30) -> DataFrame:
    return attribution_models(_events(spark, path), days)
