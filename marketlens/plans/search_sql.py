"""Reference SQL (DuckDB dialect) for the organic search views."""

from __future__ import annotations

from marketlens.plans.loads_sql import _cte, round_sql, with_ctes


def _round(x: str, places: int) -> str:
    return round_sql(x, places)


_cte("seo_opportunities", ["organic", "params"], f"""
    SELECT site, query, page, impressions, clicks,
           CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr, avg_position,
           {round_sql('impressions * (1.0 / avg_position) * 10', 2)} AS score
    FROM (
        SELECT site, query, page, sum(impressions) AS impressions, sum(clicks) AS clicks,
               (sum(round(position * 100)) / (count(position) * 100.0)) AS avg_position
        FROM organic, params WHERE query_date >= as_of - 30 GROUP BY 1, 2, 3
    ) WHERE avg_position BETWEEN 5 AND 20 AND impressions >= 100
""")

SEO_OPPORTUNITIES_SQL = with_ctes(["seo_opportunities"], "SELECT * FROM seo_opportunities")

SEO_CONTENT_GAPS_SQL = with_ctes(["organic", "params"], """
    SELECT site, page, impressions, clicks, ctr, avg_position, queries,
           CASE WHEN avg_position <= 5 THEN 'optimize_title'
                WHEN avg_position <= 10 AND ctr < 0.03 THEN 'optimize_meta'
                WHEN avg_position > 10 AND ctr < 0.02 THEN 'review_content'
                ELSE 'monitor' END AS action
    FROM (
        SELECT site, page, sum(impressions) AS impressions, sum(clicks) AS clicks,
               CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr,
               (sum(round(position * 100)) / (count(position) * 100.0)) AS avg_position, count(DISTINCT query) AS queries
        FROM organic, params WHERE query_date >= as_of - 30 GROUP BY 1, 2
    ) WHERE impressions >= 200 AND ctr < 0.05
""")

_cte("seo_trends", ["organic", "params"], f"""
    SELECT site, query, page, week, {_round('avg_position', 2)} AS avg_position,
           {_round('prev_position', 2)} AS prev_position,
           {_round('avg_position - prev_position', 2)} AS change, impressions, clicks,
           CASE WHEN avg_position - prev_position <= -1 THEN 'improving'
                WHEN avg_position - prev_position >= 1 THEN 'declining' ELSE 'stable' END
               AS trend
    FROM (
        SELECT *, lag(avg_position) OVER (PARTITION BY site, query, page ORDER BY week)
                   AS prev_position
        FROM (
            SELECT site, query, page, date_trunc('week', query_date)::DATE AS week,
                   (sum(round(position * 100)) / (count(position) * 100.0)) AS avg_position, sum(impressions) AS impressions,
                   sum(clicks) AS clicks
            FROM organic, params WHERE query_date >= as_of - 28 GROUP BY 1, 2, 3, 4
        )
    ) WHERE prev_position IS NOT NULL
""")

SEO_TRENDS_SQL = with_ctes(["seo_trends"], "SELECT * FROM seo_trends")

_METRICS = f"""sum(clicks) AS clicks, sum(impressions) AS impressions,
           {_round('100.0 * sum(clicks) / nullif(sum(impressions), 0)', 1)} AS ctr,
           {_round('(sum(round(position * 100)) / (count(position) * 100.0))', 1)} AS position"""
_SITE = "site = 'example-shop.test' AND query_date >= as_of - 90"

TOP_PAGES_SQL = with_ctes(["organic", "params"], f"""
    SELECT row_number() OVER (ORDER BY clicks DESC NULLS LAST, page) AS rank, *
    FROM (SELECT page, {_METRICS}, count(DISTINCT query) AS queries
          FROM organic, params WHERE {_SITE} GROUP BY page)
    WHERE impressions > 100 ORDER BY rank LIMIT 30
""")

LOW_CTR_PAGES_SQL = with_ctes(["organic", "params"], f"""
    SELECT row_number() OVER (ORDER BY impressions DESC NULLS LAST, page) AS rank, *
    FROM (SELECT page, {_METRICS} FROM organic, params WHERE {_SITE} GROUP BY page)
    WHERE impressions > 1000 AND ctr < 3 ORDER BY rank LIMIT 20
""")

WEAK_QUERIES_SQL = with_ctes(["organic", "params"], f"""
    SELECT row_number() OVER (ORDER BY impressions DESC NULLS LAST, query) AS rank, *
    FROM (SELECT query, {_METRICS}, count(DISTINCT page) AS pages
          FROM organic, params WHERE {_SITE} GROUP BY query)
    WHERE impressions > 500 AND position > 10 ORDER BY rank LIMIT 30
""")

_PRODUCT_WORDS = ["tent", "backpack", "bottle", "jacket", "sleeping", "stool", "headlamp",
                  "hammock", "poles", "beanie"]
_ANY_WORD = " OR ".join(f"contains(lower(query), '{w}')" for w in _PRODUCT_WORDS)

INTENT_QUERIES_SQL = with_ctes(["organic", "params"], f"""
    SELECT row_number() OVER (ORDER BY impressions DESC NULLS LAST, query) AS rank, *
    FROM (SELECT query, {_METRICS} FROM organic, params
          WHERE {_SITE} AND ({_ANY_WORD}) GROUP BY query)
    WHERE impressions > 20 ORDER BY rank LIMIT 30
""")

SITE_TOTALS_SQL = with_ctes(["organic", "params"], f"""
    SELECT {_METRICS}, count(DISTINCT query) AS queries, count(DISTINCT page) AS pages
    FROM organic, params WHERE {_SITE}
""")

CTR_GAP_SQL = with_ctes(["seo_opportunities", "organic", "params"], f"""
    SELECT m.page, m.impressions, m.clicks, m.position, m.ctr,
           coalesce(b.benchmark, 0.01) AS benchmark_ctr,
           {round_sql('(coalesce(b.benchmark, 0.01) - m.ctr) * m.impressions')}::BIGINT AS missed_clicks,
           q.top_queries
    FROM (
        SELECT page, sum(impressions) AS impressions, sum(clicks) AS clicks,
               {_round('(sum(round(position * 100)) / (count(position) * 100.0))', 1)} AS position,
               {_round('sum(clicks) / nullif(sum(impressions), 0)', 4)} AS ctr
        FROM organic, params
        WHERE query_date >= as_of - 30 AND NOT contains(site, 'shop')
        GROUP BY page HAVING sum(impressions) >= 200
    ) m
    LEFT JOIN (SELECT {round_sql('avg_position')}::BIGINT AS bucket, avg(ctr) AS benchmark
               FROM seo_opportunities GROUP BY 1) b ON {round_sql('m.position')}::BIGINT = b.bucket
    LEFT JOIN (
        SELECT page, list(query ORDER BY impressions DESC, query) AS top_queries FROM (
            SELECT page, query, impressions,
                   row_number() OVER (PARTITION BY page ORDER BY impressions DESC, query) AS rn
            FROM organic, params
            WHERE query_date >= as_of - 30 AND NOT contains(site, 'shop')
        ) WHERE rn <= 3 GROUP BY page
    ) q ON q.page = m.page
    WHERE coalesce(b.benchmark, 0.01) > m.ctr
""")
