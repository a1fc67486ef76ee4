"""Reference SQL (DuckDB dialect) for the monthly KPI views with fixed output."""

from __future__ import annotations

from marketlens.plans.loads_sql import with_ctes

_CHANNEL = """
    CASE WHEN lower(utm_medium) = 'cpc' AND lower(utm_campaign) = 'brand' THEN 'Search Brand'
         WHEN lower(utm_medium) = 'cpc' AND starts_with(lower(utm_campaign), 'shopping')
             THEN 'Shopping'
         WHEN lower(utm_medium) = 'cpc' THEN 'Search Non-Brand'
         WHEN lower(utm_source) = 'ig' OR contains(lower(utm_source), 'facebook')
              OR contains(lower(utm_source), 'instagram') OR lower(utm_medium) = 'paid_social'
             THEN 'Meta'
         WHEN lower(utm_source) = 'klaviyo' OR lower(utm_medium) = 'email' THEN 'Email'
         ELSE 'Other' END
"""

_PERIOD = """
    CASE WHEN f.first_day >= date_trunc('month', p.as_of)::DATE - INTERVAL 1 MONTH
              AND f.first_day < date_trunc('month', p.as_of)::DATE THEN 'target'
         WHEN f.first_day >= date_trunc('month', p.as_of)::DATE - INTERVAL 2 MONTH
              AND f.first_day < date_trunc('month', p.as_of)::DATE - INTERVAL 1 MONTH
             THEN 'prior' END
"""

NEW_CUSTOMERS_BY_CHANNEL_SQL = with_ctes(["orders", "params"], f"""
    SELECT g.period, g.channel, coalesce(c.n, 0)::BIGINT AS new_customers
    FROM (SELECT * FROM (VALUES ('target'), ('prior')) a(period),
                        (VALUES ('Search Brand'), ('Shopping'), ('Search Non-Brand'), ('Meta'),
                                ('Email'), ('Other'), ('Total')) b(channel)) g
    LEFT JOIN (
        SELECT period, channel, count(DISTINCT customer_id) AS n FROM (
            SELECT {_PERIOD} AS period, {_CHANNEL} AS channel, o.customer_id
            FROM orders o
            JOIN (SELECT customer_id, min(order_date) AS first_day FROM orders
                  WHERE customer_id IS NOT NULL GROUP BY 1) f
              ON f.customer_id = o.customer_id AND o.order_date = f.first_day, params p
        ) WHERE period IS NOT NULL GROUP BY 1, 2
        UNION ALL
        SELECT period, 'Total', count(DISTINCT customer_id) FROM (
            SELECT {_PERIOD} AS period, f.customer_id
            FROM (SELECT customer_id, min(order_date) AS first_day FROM orders
                  WHERE customer_id IS NOT NULL GROUP BY 1) f, params p
        ) WHERE period IS NOT NULL GROUP BY 1
    ) c ON c.period = g.period AND c.channel = g.channel
""")
