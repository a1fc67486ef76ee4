"""Daily alert checks, the combined feed and its digest.

Every dated check takes a set of days, so a backfill over many days is one
job. Look-back windows ("the 7 days before D", "rows in [D - 8, D]") are
expressed by exploding each fact row to the report days whose window holds
it and then grouping by (day, entity): an equi-grouping instead of a range
join, with each fact row copied at most window-length times.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import ratio
from marketlens.operators.ranking import top_k, top_k_per_group
from marketlens.plans import calendar
from marketlens.plans.ads import roas_trends, true_roas
from marketlens.plans.loads import Tables
from marketlens.plans.search import seo_trends
from marketlens.plans.web import enhanced_for, web_funnel
from marketlens.sources.writers import new_table_path, replace_partitions, staged, stored

#: The places of the checks on the current state (quality scores, rankings) in the feed.
STANDING_CHECKS = (7, 8)
ALERT_COLUMNS = ["alert_type", "severity", "day", "entity", "value", "threshold"]


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds. Percent settings above 1 are read as percents."""

    roas_floor: float = 1.5
    cpa_ceiling: float = 50.0
    spend_anomaly: float = 0.3
    funnel_drop: float = 0.2
    ctr_decline_days: int = 7
    keyword_waste: float = 20.0
    quality_score: int = 5
    ranking_drop: float = 5.0
    ranking_min_impressions: int = 50

    def fraction(self, value: float) -> float:
        return value / 100 if value > 1 else value


def _alert(df: DataFrame, kind: str, severity: str, day: Column, entity: Column, value: Column,
           threshold: Column | float) -> DataFrame:
    threshold = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return df.select(
        F.lit(kind).alias("alert_type"), F.lit(severity).alias("severity"),
        day.cast("date").alias("day"), entity.cast("string").alias("entity"),
        value.cast("double").alias("value"), threshold.cast("double").alias("threshold"),
    )


def _on_days(c: str, days: list[dt.date]) -> Column:
    return F.col(c).isin([F.lit(d) for d in days])


def _report_days_of(date_col: str, span: int, days: list[dt.date]) -> Column:
    """The report days D with date <= D <= date + span, among ``days``."""
    candidates = F.sequence(F.col(date_col), F.date_add(F.col(date_col), span))
    wanted = F.array(*[F.lit(d) for d in days])
    return F.explode(F.array_intersect(candidates, wanted))


def alert_roas_floor(er: DataFrame, days: list[dt.date], rules: AlertRules) -> DataFrame:
    hits = er.where(_on_days("date", days) & (F.col("spend") > 0)
                    & (F.col("roas") < rules.roas_floor))
    return _alert(hits, "ROAS_FLOOR_BREACH", "high", F.col("date"), F.col("channel"),
                  F.col("roas"), rules.roas_floor)


def alert_cpa_ceiling(er: DataFrame, days: list[dt.date], rules: AlertRules) -> DataFrame:
    cpa = ratio("spend", "orders")
    hits = er.where(_on_days("date", days) & (F.col("spend") > 0) & (F.col("orders") > 0)
                    & (cpa > rules.cpa_ceiling))
    return _alert(hits, "CPA_CEILING_BREACH", "high", F.col("date"), F.col("channel"), cpa,
                  rules.cpa_ceiling)


def alert_spend_anomaly(trends: DataFrame, days: list[dt.date], rules: AlertRules) -> DataFrame:
    pct = rules.fraction(rules.spend_anomaly)
    dev = ratio(F.abs(F.col("meta_spend") - F.col("spend_7d")), "spend_7d")
    hits = trends.where(_on_days("date", days) & (F.col("spend_7d") > 0) & (dev > pct))
    return _alert(hits, "SPEND_ANOMALY", "medium", F.col("date"), F.lit("meta"),
                  ratio("meta_spend", "spend_7d") - 1, pct)


def alert_funnel_drop(funnel: DataFrame, days: list[dt.date], rules: AlertRules) -> DataFrame:
    """Daily conversion rate against the mean daily rate of the 7 calendar
    days before. The range window runs over one row per day."""
    daily = funnel.where(F.col("sessions") > 0).groupBy("day").agg(
        ratio(F.sum("purchases"), F.sum("sessions")).alias("cvr"))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    with_base = daily.withColumn("baseline", F.avg("cvr").over(w))
    keep = 1 - rules.fraction(rules.funnel_drop)
    hits = with_base.where(_on_days("day", days) & (F.col("baseline") > 0)
                           & (F.col("cvr") < F.col("baseline") * keep))
    return _alert(hits, "FUNNEL_DROP", "medium", F.col("day"), F.lit("site"), F.col("cvr"),
                  F.col("baseline") * keep)


def alert_ctr_decline(social: DataFrame, days: list[dt.date], rules: AlertRules) -> DataFrame:
    """Ads whose CTR fell from one row to the next at least n times among
    their rows in [D - n - 1, D]."""
    n = rules.ctr_decline_days
    first = min(days) - dt.timedelta(days=n + 1)
    rows = social.where(F.col("ad_name").isNotNull() & (F.col("impressions") >= 100)
                        & (F.col("date_start") >= F.lit(first))
                        & (F.col("date_start") <= F.lit(max(days))))
    per_day = rows.select("ad_id", "date_start", "ctr",
                          _report_days_of("date_start", n + 1, days).alias("report_day"))
    w = Window.partitionBy("report_day", "ad_id").orderBy("date_start")
    steps = per_day.withColumn("fell", F.col("ctr") < F.lag("ctr").over(w))
    counted = steps.groupBy("report_day", "ad_id").agg(
        F.count_if("fell").alias("falls"), F.min("ctr").alias("lowest"))
    hits = counted.where(F.col("falls") >= n)
    return _alert(hits, "CTR_DECLINE", "medium", F.col("report_day"), F.col("ad_id"),
                  F.col("lowest"), float(n))


def alert_keyword_waste(terms: DataFrame, days: list[dt.date], rules: AlertRules,
                        k: int = 10) -> DataFrame:
    first = min(days) - dt.timedelta(days=6)
    rows = terms.where((F.col("conversions") == 0) & (F.col("date_start") >= F.lit(first))
                       & (F.col("date_start") <= F.lit(max(days))))
    per_day = rows.select("search_term", "spend",
                          _report_days_of("date_start", 6, days).alias("report_day"))
    waste = per_day.groupBy("report_day", "search_term").agg(F.sum("spend").alias("wasted")) \
        .where(F.col("wasted") >= rules.keyword_waste)
    top = top_k_per_group(waste, k, ["report_day"],
                          [F.col("wasted").desc(), F.col("search_term").asc()])
    return _alert(top, "KEYWORD_WASTE", "medium", F.col("report_day"), F.col("search_term"),
                  F.col("wasted"), rules.keyword_waste)


def alert_quality_score(keywords: DataFrame, rules: AlertRules, k: int = 10) -> DataFrame:
    low = keywords.where((F.col("status") == "ENABLED") & (F.col("quality_score") > 0)
                         & (F.col("quality_score") < rules.quality_score))
    per = low.groupBy("keyword_text").agg(F.min("quality_score").alias("score"))
    top = top_k(per, k, [F.col("score").asc(), F.col("keyword_text").asc_nulls_first()])
    return _alert(top, "QUALITY_SCORE_LOW", "medium", F.lit(None), F.col("keyword_text"),
                  F.col("score"), float(rules.quality_score))


def alert_ranking_drop(trends: DataFrame, rules: AlertRules, k: int = 5) -> DataFrame:
    drops = trends.where((F.col("change") >= rules.ranking_drop)
                         & (F.col("impressions") >= rules.ranking_min_impressions))
    top = top_k(drops, k, [F.col("change").desc(), F.col("site").asc(), F.col("query").asc(),
                           F.col("page").asc(), F.col("week").asc()])
    entity = F.concat_ws(" ", F.col("site"), F.col("query"), F.col("page"))
    return _alert(top, "RANKING_DROP", "medium", F.col("week"), entity, F.col("change"),
                  rules.ranking_drop)


def alert_feed(checks: list[DataFrame]) -> DataFrame:
    """The checks in order, numbered 1.. as ``check_order``."""
    feed = None
    for i, df in enumerate(checks, start=1):
        part = df.withColumn("check_order", F.lit(i).cast("bigint"))
        feed = part if feed is None else feed.unionByName(part)
    return feed


def alert_digest(feed: DataFrame, keep: int = 3) -> DataFrame:
    """Distinct (type, entity, value) alerts, the first ``keep`` per type by
    first appearance, with repeat and overflow counts."""
    distinct = feed.groupBy("alert_type", "entity", "value").agg(
        F.min(F.struct("check_order", "day", "entity")).alias("_first"),
        (F.count(F.lit(1)) - 1).alias("repeats"))
    ranked = distinct.withColumn(
        "_n", F.row_number().over(Window.partitionBy("alert_type").orderBy("_first")))
    sizes = distinct.groupBy("alert_type").agg(
        F.greatest(F.count(F.lit(1)) - keep, F.lit(0)).alias("overflow"))
    kept = ranked.where(F.col("_n") <= keep).join(sizes, "alert_type")
    return kept.select("alert_type", "entity", "value", "repeats", "overflow")


# ---------------------------------------------------------------- jobs over a landing folder

class AlertInputs:
    """The views the checks read, built once for one landing folder."""

    def __init__(self, spark: SparkSession, path: str, as_of=None,
                 days: list[dt.date] | None = None, rules: AlertRules | None = None):
        self.t = Tables.at(spark, path)
        self.as_of = calendar.to_date(as_of) or self.t.as_of()
        self.days = days or calendar.recent_days(self.as_of, 7)
        self.rules = rules or AlertRules()

    @property
    def since(self) -> dt.date:
        """The earliest day that the checks of ``days`` look back to."""
        return calendar.days_back(min(self.days), max(7, self.rules.ctr_decline_days + 1))

    @property
    def reach(self) -> int:
        """Days of web events to read: ninety, or more when earlier days are checked."""
        return max(90, (self.as_of - self.since).days)

    def enhanced(self) -> DataFrame:
        return enhanced_for(self.t, self.as_of, self.reach)

    def trends(self) -> DataFrame:
        t = self.t
        return roas_trends(true_roas(t.social_daily(), t.search_daily(), t.orders()))

    def funnel(self) -> DataFrame:
        return web_funnel(self.t.raw("web_hits"), self.as_of, self.reach)

    def seo(self) -> DataFrame:
        return seo_trends(self.t.organic(calendar.days_back(self.as_of, 28)), self.as_of)

    def checks(self) -> list[DataFrame]:
        t, days, r = self.t, self.days, self.rules
        enhanced = self.enhanced()
        return [
            alert_roas_floor(enhanced, days, r),
            alert_cpa_ceiling(enhanced, days, r),
            alert_spend_anomaly(self.trends(), days, r),
            alert_funnel_drop(self.funnel(), days, r),
            alert_ctr_decline(t.social_daily(self.since), days, r),
            alert_keyword_waste(t.search_terms(self.since), days, r),
            alert_quality_score(t.keywords(), r),
            alert_ranking_drop(self.seo(), r),
        ]


def alert_roas_floor_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    a = AlertInputs(spark, path, as_of)
    return alert_roas_floor(a.enhanced(), a.days, a.rules)


def alert_cpa_ceiling_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    a = AlertInputs(spark, path, as_of)
    return alert_cpa_ceiling(a.enhanced(), a.days, a.rules)


def alert_spend_anomaly_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    a = AlertInputs(spark, path, as_of)
    return alert_spend_anomaly(a.trends(), a.days, a.rules)


def alert_funnel_drop_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    a = AlertInputs(spark, path, as_of)
    return alert_funnel_drop(a.funnel(), a.days, a.rules)


def alert_ctr_decline_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    a = AlertInputs(spark, path, as_of)
    return alert_ctr_decline(a.t.social_daily(a.since), a.days, a.rules)


def alert_keyword_waste_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    a = AlertInputs(spark, path, as_of)
    return alert_keyword_waste(a.t.search_terms(a.since), a.days, a.rules)


def alert_quality_score_at(spark: SparkSession, path: str) -> DataFrame:
    a = AlertInputs(spark, path)
    return alert_quality_score(a.t.keywords(), a.rules)


def alert_ranking_drop_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    a = AlertInputs(spark, path, as_of)
    return alert_ranking_drop(a.seo(), a.rules)


def store_alerts(feed: DataFrame, table: str, days: list[dt.date], as_of: dt.date) -> DataFrame:
    """Replace the alerts of ``days`` in the stored table, also when there are
    none any more, and return the table. Checks of the current state have no
    day of their own and are kept per ``as_of``, so that a rerun replaces them."""
    standing = F.col("check_order").isin(*STANDING_CHECKS)
    report = F.when(standing, F.lit(f"{as_of}-standing")).otherwise(F.col("day").cast("string"))
    with staged(feed.withColumn("report", report)) as rows:
        replace_partitions(rows, table, "report", [f"{as_of}-standing", *map(str, days)])
    return stored(feed.sparkSession, table, feed)


def alert_feed_at(spark: SparkSession, path: str, as_of=None, table: str | None = None) -> DataFrame:
    """Runs all checks and stores their alerts in ``table`` (a new one by default)."""
    inputs = AlertInputs(spark, path, as_of)
    return store_alerts(alert_feed(inputs.checks()), table or new_table_path(spark, "alerts"), inputs.days, inputs.as_of)


def alert_digest_at(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return alert_digest(alert_feed(AlertInputs(spark, path, as_of).checks()))
