"""Reference SQL (DuckDB dialect) for the alert checks, feed and digest.

The report days are the seven days ending with the reporting day.
"""

from __future__ import annotations

from marketlens.plans import ads_sql, search_sql, web_sql
from marketlens.plans.loads_sql import _cte, with_ctes

# The checks read views whose reference SQL lives with those views.
VIEW_SQL = (ads_sql.TRUE_ROAS_SQL, web_sql.ENHANCED_ROAS_SQL, search_sql.SEO_TRENDS_SQL)

_cte("report_days", ["params"], """
    SELECT (as_of - i::INTEGER)::DATE AS d FROM params, range(0, 7) t(i)
""")

_COLS = "alert_type, severity, day, entity, value, threshold"

_cte("a_roas_floor", ["enhanced_roas", "report_days"], """
    SELECT 'ROAS_FLOOR_BREACH' AS alert_type, 'high' AS severity, date AS day,
           channel AS entity, roas AS value, 1.5 AS threshold
    FROM enhanced_roas WHERE date IN (SELECT d FROM report_days) AND spend > 0 AND roas < 1.5
""")

_cte("a_cpa_ceiling", ["enhanced_roas", "report_days"], """
    SELECT 'CPA_CEILING_BREACH', 'high', date, channel, spend / orders, 50.0
    FROM enhanced_roas
    WHERE date IN (SELECT d FROM report_days) AND spend > 0 AND orders > 0
      AND spend / orders > 50
""")

_cte("roas_trends", ["true_roas"], """
    SELECT date, meta_spend,
           avg(meta_spend) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
               AS spend_7d
    FROM true_roas
""")

_cte("a_spend_anomaly", ["roas_trends", "report_days"], """
    SELECT 'SPEND_ANOMALY', 'medium', date, 'meta', meta_spend / spend_7d - 1, 0.3
    FROM roas_trends
    WHERE date IN (SELECT d FROM report_days) AND spend_7d > 0
      AND abs(meta_spend - spend_7d) / spend_7d > 0.3
""")

_cte("a_funnel_drop", ["web_funnel", "report_days"], """
    SELECT 'FUNNEL_DROP', 'medium', c.day, 'site', c.cvr, 0.8 * b.baseline
    FROM (SELECT day, sum(purchases) / sum(sessions) AS cvr FROM web_funnel
          WHERE sessions > 0 GROUP BY day) c
    JOIN LATERAL (SELECT avg(p.cvr) AS baseline FROM (
              SELECT day, sum(purchases) / sum(sessions) AS cvr FROM web_funnel
              WHERE sessions > 0 GROUP BY day) p
          WHERE p.day BETWEEN c.day - 7 AND c.day - 1) b ON true
    WHERE c.day IN (SELECT d FROM report_days) AND b.baseline > 0 AND c.cvr < 0.8 * b.baseline
""")

_cte("a_ctr_decline", ["social_daily", "report_days"], """
    SELECT 'CTR_DECLINE', 'medium', d, ad_id, lowest, 7.0 FROM (
        SELECT d, ad_id, count(*) FILTER (WHERE fell) AS falls, min(ctr) AS lowest FROM (
            SELECT r.d, s.ad_id, s.ctr,
                   s.ctr < lag(s.ctr) OVER (PARTITION BY r.d, s.ad_id ORDER BY s.date_start)
                       AS fell
            FROM social_daily s JOIN report_days r
              ON s.date_start BETWEEN r.d - 8 AND r.d
            WHERE s.ad_name IS NOT NULL AND s.impressions >= 100
        ) GROUP BY d, ad_id
    ) WHERE falls >= 7
""")

_cte("a_keyword_waste", ["search_terms", "report_days"], """
    SELECT 'KEYWORD_WASTE', 'medium', d, search_term, wasted, 20.0 FROM (
        SELECT *, row_number() OVER (PARTITION BY d ORDER BY wasted DESC, search_term) AS rn
        FROM (
            SELECT r.d, t.search_term, sum(t.spend) AS wasted
            FROM search_terms t JOIN report_days r ON t.date_start BETWEEN r.d - 6 AND r.d
            WHERE t.conversions = 0 GROUP BY 1, 2
        ) WHERE wasted >= 20
    ) WHERE rn <= 10
""")

_cte("a_quality_score", ["keywords"], """
    SELECT 'QUALITY_SCORE_LOW', 'medium', NULL::DATE, keyword_text, score::DOUBLE, 5.0 FROM (
        SELECT keyword_text, min(quality_score) AS score FROM keywords
        WHERE status = 'ENABLED' AND quality_score > 0 AND quality_score < 5
        GROUP BY keyword_text ORDER BY score, keyword_text NULLS FIRST LIMIT 10
    )
""")

_cte("a_ranking_drop", ["seo_trends"], """
    SELECT 'RANKING_DROP', 'medium', week, concat_ws(' ', site, query, page), change, 5.0
    FROM (SELECT * FROM seo_trends WHERE change >= 5 AND impressions >= 50
          ORDER BY change DESC, site, query, page, week LIMIT 5)
""")

_CHECKS = ["a_roas_floor", "a_cpa_ceiling", "a_spend_anomaly", "a_funnel_drop", "a_ctr_decline",
           "a_keyword_waste", "a_quality_score", "a_ranking_drop"]

_cte("alert_feed", _CHECKS, " UNION ALL ".join(
    f"SELECT *, {i}::BIGINT AS check_order FROM (SELECT * FROM {c}) "
    f"t{i}({_COLS})" for i, c in enumerate(_CHECKS, start=1)))


def _check_sql(name: str) -> str:
    return with_ctes([name], f"SELECT * FROM {name} t({_COLS})")


ALERT_ROAS_FLOOR_SQL = _check_sql("a_roas_floor")
ALERT_CPA_CEILING_SQL = _check_sql("a_cpa_ceiling")
ALERT_SPEND_ANOMALY_SQL = _check_sql("a_spend_anomaly")
ALERT_FUNNEL_DROP_SQL = _check_sql("a_funnel_drop")
ALERT_CTR_DECLINE_SQL = _check_sql("a_ctr_decline")
ALERT_KEYWORD_WASTE_SQL = _check_sql("a_keyword_waste")
ALERT_QUALITY_SCORE_SQL = _check_sql("a_quality_score")
ALERT_RANKING_DROP_SQL = _check_sql("a_ranking_drop")
ALERT_FEED_SQL = with_ctes(["alert_feed"], "SELECT * FROM alert_feed")

ALERT_DIGEST_SQL = with_ctes(["alert_feed"], """
    SELECT alert_type, entity, value, repeats, overflow FROM (
        SELECT *, row_number() OVER (PARTITION BY alert_type
                                     ORDER BY first_order, first_day NULLS FIRST,
                                              first_entity) AS n,
               greatest(count(*) OVER (PARTITION BY alert_type) - 3, 0) AS overflow
        FROM (
            SELECT alert_type, entity, value, count(*) - 1 AS repeats,
                   arg_min(check_order, (check_order, day, entity)) AS first_order,
                   arg_min(day, (check_order, day, entity)) AS first_day,
                   arg_min(entity, (check_order, day, entity)) AS first_entity
            FROM alert_feed GROUP BY alert_type, entity, value
        )
    ) WHERE n <= 3
""")
