"""Reference SQL (DuckDB dialect) for the ad views and reports.

Each constant is a complete query over the raw extracts; tests compare it
with the Spark job of the same name. Reporting periods are derived from the
latest order day exactly as the jobs derive them.
"""

from __future__ import annotations

from marketlens.plans.loads_sql import _cte, with_ctes

_cte("true_roas", ["social_daily", "search_daily", "orders"], """
    SELECT d.date, m.meta_spend, m.meta_reported_revenue, mo.meta_shop_revenue, mo.meta_orders,
           g.google_spend, g.google_reported_revenue, go.google_shop_revenue, go.google_orders,
           CASE WHEN m.meta_spend <> 0 THEN mo.meta_shop_revenue / m.meta_spend END AS meta_roas,
           CASE WHEN m.meta_spend <> 0 THEN m.meta_reported_revenue / m.meta_spend END
               AS meta_reported_roas,
           CASE WHEN g.google_spend <> 0 THEN go.google_shop_revenue / g.google_spend END
               AS google_roas,
           coalesce(m.meta_reported_revenue, 0) - coalesce(mo.meta_shop_revenue, 0) AS revenue_gap,
           CASE WHEN coalesce(m.meta_spend, 0) + coalesce(g.google_spend, 0) <> 0
                THEN (coalesce(mo.meta_shop_revenue, 0) + coalesce(go.google_shop_revenue, 0))
                     / (coalesce(m.meta_spend, 0) + coalesce(g.google_spend, 0)) END
               AS blended_roas
    FROM (
        SELECT date_start AS date FROM social_daily UNION SELECT date_start FROM search_daily
        UNION SELECT order_date FROM orders
        WHERE financial_status IS NOT NULL AND financial_status NOT IN ('refunded', 'voided')
          AND (lower(utm_source) IN ('facebook', 'fb', 'ig', 'instagram', 'meta')
               OR (lower(utm_source) = 'google' AND lower(utm_medium) IN ('cpc', 'ppc', 'paid')))
    ) d
    LEFT JOIN (SELECT date_start, sum(spend) AS meta_spend,
                      sum(purchase_value) AS meta_reported_revenue
               FROM social_daily GROUP BY 1) m ON m.date_start = d.date
    LEFT JOIN (SELECT date_start, sum(spend) AS google_spend,
                      sum(conversion_value) AS google_reported_revenue
               FROM search_daily GROUP BY 1) g ON g.date_start = d.date
    LEFT JOIN (SELECT order_date, sum(total_price) AS meta_shop_revenue,
                      count(*) AS meta_orders
               FROM orders
               WHERE financial_status IS NOT NULL
                 AND financial_status NOT IN ('refunded', 'voided')
                 AND lower(utm_source) IN ('facebook', 'fb', 'ig', 'instagram', 'meta')
               GROUP BY 1) mo ON mo.order_date = d.date
    LEFT JOIN (SELECT order_date, sum(total_price) AS google_shop_revenue,
                      count(*) AS google_orders
               FROM orders
               WHERE financial_status IS NOT NULL
                 AND financial_status NOT IN ('refunded', 'voided')
                 AND lower(utm_source) = 'google' AND lower(utm_medium) IN ('cpc', 'ppc', 'paid')
               GROUP BY 1) go ON go.order_date = d.date
    WHERE d.date IS NOT NULL
""")

DAILY_PERFORMANCE_SQL = with_ctes(["social_daily", "search_daily"], """
    SELECT date_start AS date, 'meta' AS platform, campaign_id, campaign_name, adset_id,
           adset_name, ad_id, ad_name, impressions, clicks, spend, ctr,
           purchases::DOUBLE AS conversions, purchase_value AS conversion_value
    FROM social_daily
    UNION ALL
    SELECT date_start, 'google_ads', campaign_id::VARCHAR, campaign_name, ad_group_id::VARCHAR,
           ad_group_name, NULL, NULL, impressions, clicks, spend, ctr, conversions,
           conversion_value
    FROM search_daily
""")

TRUE_ROAS_SQL = with_ctes(["true_roas"], "SELECT * FROM true_roas")

ROAS_TRENDS_SQL = with_ctes(["true_roas"], """
    SELECT date, meta_spend, meta_shop_revenue,
           avg(meta_spend) OVER w7 AS spend_7d, avg(meta_shop_revenue) OVER w7 AS revenue_7d,
           avg(meta_orders) OVER w7 AS orders_7d, avg(blended_roas) OVER w7 AS roas_7d,
           avg(meta_spend) OVER w30 AS spend_30d, avg(meta_shop_revenue) OVER w30 AS revenue_30d,
           avg(blended_roas) OVER w30 AS roas_30d,
           meta_spend - lag(meta_spend, 1) OVER w AS spend_change_1d,
           meta_spend - lag(meta_spend, 7) OVER w AS spend_change_7d,
           meta_shop_revenue - lag(meta_shop_revenue, 1) OVER w AS revenue_change_1d,
           meta_shop_revenue - lag(meta_shop_revenue, 7) OVER w AS revenue_change_7d
    FROM true_roas
    WINDOW w AS (ORDER BY date),
           w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
""")

_cte("creatives", [], """
    SELECT c.id AS creative_id, a.ad_id, a.ad_name,
           coalesce(nullif(c.title, ''), nullif(c.object_story_spec.video_data.title, ''),
                    CASE WHEN coalesce(nullif(c.body, ''),
                                       nullif(c.object_story_spec.video_data.message, ''))
                              IS NULL THEN nullif(c.object_story_spec.link_data.name, '') END,
                    CASE WHEN coalesce(nullif(c.body, ''),
                                       nullif(c.object_story_spec.video_data.message, ''),
                                       nullif(c.object_story_spec.link_data.message, ''))
                              IS NULL THEN nullif(c.object_story_spec.photo_data.caption, '') END)
               AS title,
           coalesce(nullif(c.body, ''), nullif(c.object_story_spec.video_data.message, ''),
                    nullif(c.object_story_spec.link_data.message, ''),
                    nullif(c.object_story_spec.photo_data.message, '')) AS body,
           coalesce(nullif(c.image_url, ''), nullif(c.object_story_spec.video_data.image_url, ''),
                    CASE WHEN coalesce(nullif(c.body, ''),
                                       nullif(c.object_story_spec.video_data.message, ''))
                              IS NULL THEN nullif(c.object_story_spec.link_data.picture, '') END,
                    nullif(c.object_story_spec.photo_data.url, '')) AS image_url,
           coalesce(nullif(c.object_story_spec.video_data.call_to_action.type, ''),
                    nullif(c.object_story_spec.link_data.call_to_action.type, ''),
                    nullif(c.call_to_action_type, '')) AS cta_type,
           c.object_type
    FROM social_creatives c
    LEFT JOIN (SELECT creative.id AS cid, max(id) AS ad_id, arg_max(name, id) AS ad_name
               FROM social_ads WHERE creative.id IS NOT NULL GROUP BY 1) a ON a.cid = c.id
""")

LOAD_SOCIAL_CREATIVES_SQL = with_ctes(["creatives"], "SELECT * FROM creatives")

LOAD_SOCIAL_ADS_SQL = """
    SELECT id AS ad_id, name AS ad_name, adset_id, campaign_id, status, creative.id AS creative_id,
           (try_strptime(created_time, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC') AS created_time,
           (try_strptime(updated_time, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC') AS updated_time
    FROM social_ads
"""

_cte("creative_performance", ["creatives", "social_daily"], """
    SELECT c.creative_id, c.ad_id, p.ad_name, c.title, c.body, p.spend, p.impressions, p.clicks,
           p.purchases, p.purchase_value, p.roas, p.ctr, p.cpa, p.first_day, p.last_day,
           p.active_days,
           CASE WHEN p.roas >= 3 THEN 'top_performer' WHEN p.roas >= 2 THEN 'good'
                WHEN p.roas >= 1 THEN 'marginal' ELSE 'underperformer' END AS tier,
           CASE WHEN p.active_days >= 14 AND p.ctr < 1 THEN 'possible_fatigue'
                WHEN p.roas < 0.5 AND p.spend > 50 THEN 'cut_candidate' ELSE 'healthy' END
               AS health
    FROM creatives c
    LEFT JOIN (
        SELECT ad_id, ad_name, sum(spend) AS spend, sum(impressions) AS impressions,
               sum(clicks) AS clicks, sum(purchases) AS purchases,
               sum(purchase_value) AS purchase_value,
               CASE WHEN sum(spend) <> 0 THEN sum(purchase_value) / sum(spend) END AS roas,
               CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) * 100 END
                   AS ctr,
               CASE WHEN sum(purchases) <> 0 THEN sum(spend) / sum(purchases) END AS cpa,
               min(date_start) AS first_day, max(date_start) AS last_day,
               count(DISTINCT date_start) AS active_days
        FROM social_daily WHERE spend > 0 GROUP BY ad_id, ad_name
    ) p ON p.ad_id = c.ad_id
""")

CREATIVE_PERFORMANCE_SQL = with_ctes(["creative_performance"], "SELECT * FROM creative_performance")

CREATIVE_FLAGS_SQL = with_ctes(["creative_performance"], """
    SELECT creative_id, ad_name, active_days > 30 AS long_running,
           impressions >= 1000 AND purchases >= 10 AS ready_to_judge, roas < 0.5 AS pause_candidate
    FROM creative_performance WHERE spend IS NOT NULL
""")

KEYWORD_PERFORMANCE_SQL = with_ctes(["search_terms", "keywords"], """
    SELECT t.keyword_text, t.match_type, t.campaign_id, t.campaign_name, t.ad_group_id,
           impressions, clicks, spend, conversions, conversion_value,
           CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
           CASE WHEN conversions <> 0 THEN spend / conversions END AS cpa,
           CASE WHEN spend <> 0 THEN conversion_value / spend END AS roas,
           active_days, k.quality_score, k.expected_ctr, k.ad_relevance,
           k.landing_page_experience,
           CASE WHEN spend <> 0 AND conversion_value / spend >= 3 AND conversions >= 3
                    THEN 'top_performer'
                WHEN spend <> 0 AND conversion_value / spend >= 2 AND conversions >= 1 THEN 'good'
                WHEN spend <> 0 AND conversion_value / spend >= 1 THEN 'marginal'
                WHEN spend > 10 AND conversions = 0 THEN 'wasted_spend'
                ELSE 'underperformer' END AS tier
    FROM (
        SELECT keyword_text, match_type, campaign_id, campaign_name, ad_group_id,
               sum(impressions) AS impressions, sum(clicks) AS clicks, sum(spend) AS spend,
               sum(conversions) AS conversions, sum(conversion_value) AS conversion_value,
               count(DISTINCT date_start) AS active_days
        FROM search_terms GROUP BY 1, 2, 3, 4, 5
    ) t
    LEFT JOIN keywords k ON k.keyword_text = t.keyword_text AND k.ad_group_id = t.ad_group_id
""")

SEARCH_TERM_WASTE_SQL = with_ctes(["search_terms"], """
    SELECT search_term, spend, impressions, clicks,
           CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
           days_seen, campaigns, keywords
    FROM (
        SELECT search_term, sum(spend) AS spend, sum(impressions) AS impressions,
               sum(clicks) AS clicks, sum(conversions) AS conversions,
               count(DISTINCT date_start) AS days_seen, count(DISTINCT campaign_id) AS campaigns,
               coalesce(list_sort(list_distinct(
                   list(keyword_text) FILTER (WHERE keyword_text <> ''))), []) AS keywords
        FROM search_terms WHERE spend > 0 GROUP BY search_term
    ) WHERE conversions = 0 AND spend >= 5
""")

_DP = "daily_performance_full"
_cte(_DP, ["social_daily", "search_daily"], """
    SELECT date_start AS date, 'meta' AS platform, campaign_id, campaign_name, adset_id, ad_id,
           ad_name, impressions, clicks, spend, ctr, purchases::DOUBLE AS conversions,
           purchase_value AS conversion_value
    FROM social_daily
    UNION ALL
    SELECT date_start, 'google_ads', campaign_id::VARCHAR, campaign_name, ad_group_id::VARCHAR,
           NULL, NULL, impressions, clicks, spend, ctr, conversions, conversion_value
    FROM search_daily
""")

TOP_ADS_DAILY_SQL = with_ctes([_DP, "params"], f"""
    SELECT row_number() OVER (ORDER BY conversion_value DESC NULLS LAST, platform NULLS FIRST,
                              adset_id NULLS FIRST, ad_id NULLS FIRST) AS rank,
           platform, campaign_name, adset_id, ad_id, ad_name, spend, conversion_value,
           CASE WHEN spend <> 0 THEN conversion_value / spend END AS roas
    FROM {_DP}, params WHERE date = as_of AND spend > 0
    ORDER BY rank LIMIT 10
""")

TOP_ADS_WEEKLY_SQL = with_ctes([_DP, "params"], f"""
    SELECT row_number() OVER (ORDER BY conversion_value DESC NULLS LAST,
                              campaign_name NULLS FIRST, ad_name NULLS FIRST) AS rank, *
    FROM (
        SELECT ad_name, campaign_name, sum(spend) AS spend, sum(impressions) AS impressions,
               sum(clicks) AS clicks, sum(conversions) AS conversions,
               sum(conversion_value) AS conversion_value,
               CASE WHEN sum(spend) <> 0 THEN sum(conversion_value) / sum(spend) END AS roas,
               CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) * 100 END
                   AS ctr
        FROM {_DP}, params
        WHERE spend > 0
          AND date BETWEEN date_trunc('week', as_of)::DATE - 7 AND date_trunc('week', as_of)::DATE - 1
        GROUP BY ad_name, campaign_name
    ) ORDER BY rank LIMIT 15
""")

ROAS_RECONCILIATION_SQL = with_ctes(["true_roas"], """
    SELECT date, meta_spend, meta_reported_revenue, meta_shop_revenue, revenue_gap,
           meta_reported_roas, meta_roas
    FROM true_roas WHERE meta_spend > 0 ORDER BY date DESC LIMIT 14
""")

CAMPAIGN_EFFICIENCY_SQL = with_ctes([_DP, "params"], f"""
    SELECT platform, campaign_id, campaign_name, sum(spend) AS spend,
           sum(impressions) AS impressions, sum(clicks) AS clicks,
           sum(conversions) AS conversions, sum(conversion_value) AS conversion_value,
           CASE WHEN sum(spend) <> 0 THEN sum(conversion_value) / sum(spend) END AS roas,
           CASE WHEN sum(conversions) <> 0 THEN sum(spend) / sum(conversions) END AS cpa,
           count(DISTINCT date) AS active_days
    FROM {_DP}, params WHERE date >= as_of - 30 AND spend > 0
    GROUP BY platform, campaign_id, campaign_name
""")

WEEKDAY_PATTERN_SQL = with_ctes([_DP, "params"], f"""
    SELECT dayofweek(date) + 1 AS weekday_number, dayname(date) AS weekday,
           avg(spend) AS avg_spend, avg(conversion_value) AS avg_revenue,
           avg(CASE WHEN spend <> 0 THEN conversion_value / spend END) AS avg_roas,
           sum(conversions) AS conversions
    FROM {_DP}, params WHERE date >= as_of - 30 AND spend > 0
    GROUP BY 1, 2
""")

CAMPAIGN_SPEND_CHANGE_SQL = with_ctes(["search_daily", "params"], """
    SELECT campaign_id, campaign_name, recent, previous,
           CASE WHEN previous <> 0 THEN (recent - previous) / previous END AS change
    FROM (
        SELECT campaign_id, arg_max(campaign_name, date_start) AS campaign_name,
               coalesce(sum(spend) FILTER (WHERE date_start >= as_of - 7), 0) AS recent,
               coalesce(sum(spend) FILTER (WHERE date_start >= as_of - 14
                                            AND date_start < as_of - 7), 0) AS previous
        FROM search_daily, params GROUP BY campaign_id
    )
""")

KILL_SWITCH_SQL = with_ctes(["true_roas", "params"], """
    SELECT spend, revenue, CASE WHEN spend <> 0 THEN revenue / spend END AS efficiency,
           coalesce(CASE WHEN spend <> 0 THEN revenue / spend END < 1.0, false) AS pause
    FROM (
        SELECT coalesce(sum(coalesce(meta_spend, 0) + coalesce(google_spend, 0)), 0) AS spend,
               coalesce(sum(coalesce(meta_shop_revenue, 0) + coalesce(google_shop_revenue, 0)), 0)
                   AS revenue
        FROM true_roas, params WHERE date >= as_of - 14
    )
""")

KEYWORD_EXPANSION_SQL = with_ctes(["search_terms", "keywords"], """
    SELECT row_number() OVER (ORDER BY conversion_value DESC NULLS LAST, search_term) AS rank, *
    FROM (
        SELECT search_term, sum(spend) AS spend, sum(clicks) AS clicks,
               sum(conversions) AS conversions, sum(conversion_value) AS conversion_value,
               CASE WHEN sum(spend) <> 0 THEN sum(conversion_value) / sum(spend) END AS roas
        FROM search_terms WHERE conversions > 0 GROUP BY search_term
    ) t
    WHERE NOT EXISTS (SELECT 1 FROM keywords k WHERE k.status = 'ENABLED'
                      AND lower(k.keyword_text) = lower(t.search_term))
    ORDER BY rank LIMIT 20
""")

RECENT_TERMS_SQL = with_ctes(["search_terms", "params"], """
    SELECT row_number() OVER (ORDER BY spend DESC NULLS LAST, search_term, campaign_name) AS rank, *
    FROM (
        SELECT search_term, campaign_name, sum(impressions) AS impressions,
               sum(clicks) AS clicks, sum(spend) AS spend, sum(conversions) AS conversions,
               sum(conversion_value) AS conversion_value,
               CASE WHEN sum(spend) <> 0 THEN sum(conversion_value) / sum(spend) END AS roas,
               count(DISTINCT date_start) AS days_seen
        FROM search_terms, params WHERE date_start >= as_of - 14
        GROUP BY search_term, campaign_name
    ) ORDER BY rank LIMIT 50
""")
