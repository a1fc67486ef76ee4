"""Reference SQL (DuckDB dialect) for product sales, profit and money views."""

from __future__ import annotations

from marketlens.plans import web_sql
from marketlens.plans.loads_sql import _cte, round_sql, with_ctes

# The money views read the channel summary defined with the web views.
CHANNEL_SUMMARY_SQL = web_sql.CHANNEL_SUMMARY_SQL

_cte("unit_costs", [], """
    SELECT lower(trim(sku)) AS sku_key, avg(cogs) AS unit_cost
    FROM sku_costs WHERE sku IS NOT NULL GROUP BY 1
""")

_PROFIT = """
    CASE WHEN coalesce(contains({title}, 'Partnership'), false) THEN 0.4 * {net} ELSE {net} END
        AS net_after_share,
    CASE WHEN coalesce(contains({title}, 'Partnership'), false) THEN 0.0
         WHEN c.unit_cost IS NOT NULL THEN c.unit_cost * {units}
         ELSE 0.4 * {net} END AS cogs
"""

_cte("profitability", ["lines", "unit_costs"], f"""
    SELECT sku, title, day, units, gross, discounts, net, net_after_share, cogs,
           net_after_share - cogs AS profit,
           CASE WHEN net_after_share <> 0 THEN (net_after_share - cogs) / net_after_share END
               AS margin,
           has_actual_cogs
    FROM (
        SELECT p.*, {_PROFIT.format(title='p.title', net='p.net', units='p.units')},
               c.unit_cost IS NOT NULL AS has_actual_cogs
        FROM (
            SELECT coalesce(nullif(sku, ''), 'NO_SKU_' || replace(title, ' ', '_')) AS sku,
                   title,
                   (strptime(created_at, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC')::DATE AS day,
                   sum(quantity) AS units, sum(price * quantity) AS gross,
                   sum(total_discount) AS discounts,
                   sum(price * quantity) - sum(total_discount) AS net
            FROM lines GROUP BY 1, 2, 3
        ) p
        LEFT JOIN unit_costs c ON lower(trim(p.sku)) = c.sku_key
    )
""")

PRODUCT_PROFITABILITY_SQL = with_ctes(["profitability"], "SELECT * FROM profitability")

PRODUCT_PERFORMANCE_SQL = with_ctes(["lines", "orders", "catalog_products_t"], """
    SELECT l.product_id, coalesce(p.product_title, l.title) AS title, p.product_type,
           coalesce(o.utm_source, 'direct') AS source, coalesce(o.utm_medium, 'none') AS medium,
           o.utm_campaign AS campaign, count(DISTINCT l.order_id) AS orders,
           sum(l.quantity) AS units, sum(l.price * l.quantity) AS gross,
           sum(l.total_discount) AS discounts,
           sum(l.price * l.quantity) - sum(l.total_discount) AS net, avg(l.price) AS avg_price
    FROM lines l JOIN orders o ON o.order_id = l.order_id
    LEFT JOIN catalog_products_t p ON p.product_id = l.product_id
    WHERE o.financial_status IS NOT NULL AND o.financial_status NOT IN ('refunded', 'voided')
    GROUP BY 1, 2, 3, 4, 5, 6
""")

SKU_PROFIT_RANKING_SQL = with_ctes(["profitability", "params"], """
    SELECT row_number() OVER (ORDER BY profit DESC NULLS LAST, sku, title) AS rank, *
    FROM (
        SELECT sku, title, sum(units) AS units, sum(net_after_share) AS revenue,
               sum(cogs) AS cogs, sum(profit) AS profit,
               CASE WHEN sum(net_after_share) <> 0 THEN sum(profit) / sum(net_after_share) END
                   AS margin,
               bool_or(has_actual_cogs) AS any_actual_cogs
        FROM profitability, params WHERE day >= as_of - 30 GROUP BY sku, title
    ) ORDER BY rank LIMIT 15
""")

PRODUCT_MARGINS_SQL = with_ctes(["profitability", "params"], """
    SELECT row_number() OVER (ORDER BY profit DESC NULLS LAST, title) AS rank, *
    FROM (
        SELECT title, sum(units) AS units, sum(net_after_share) AS net, sum(profit) AS profit,
               avg(margin) AS avg_margin
        FROM profitability, params WHERE day >= as_of - 30 GROUP BY title
    ) ORDER BY rank LIMIT 15
""")

SKU_SALES_SQL = with_ctes(["lines"], """
    SELECT sku, count(DISTINCT order_id) AS orders, sum(price * quantity) AS revenue,
           sum(quantity) AS units
    FROM lines WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku
""")

REVENUE_COVERAGE_SQL = with_ctes(["lines"], """
    SELECT sum(rev) AS total_revenue, sum(rev) FILTER (WHERE hit) AS matched_revenue,
           100 * (sum(rev) FILTER (WHERE hit)) / nullif(sum(rev), 0) AS coverage_pct,
           avg(cogs) FILTER (WHERE hit) AS avg_cost
    FROM (
        SELECT l.price * l.quantity AS rev, c.k IS NOT NULL AS hit, c.cogs
        FROM lines l
        LEFT JOIN (SELECT lower(trim(sku)) AS k, cogs FROM sku_costs WHERE sku IS NOT NULL) c
          ON c.k = lower(trim(l.sku))
        WHERE l.sku IS NOT NULL AND l.sku <> ''
    )
""")

JOIN_KEY_COVERAGE_SQL = with_ctes(["lines"], """
    SELECT 'sku' AS candidate, shop_keys, candidate_keys, exact_pairs, folded_pairs,
           100.0 * folded_pairs / nullif(shop_keys, 0) AS coverage_pct,
           CASE WHEN 100.0 * folded_pairs / nullif(shop_keys, 0) >= 50 THEN 'good'
                WHEN 100.0 * folded_pairs / nullif(shop_keys, 0) > 0 THEN 'partial'
                ELSE 'no_match' END AS verdict
    FROM (
        SELECT (SELECT count(DISTINCT sku) FROM lines WHERE sku <> '') AS shop_keys,
               (SELECT count(DISTINCT sku) FROM sku_costs) AS candidate_keys,
               (SELECT count(*) FROM (SELECT DISTINCT sku FROM lines WHERE sku <> '') a
                JOIN (SELECT DISTINCT sku FROM sku_costs WHERE sku IS NOT NULL) b
                  ON a.sku = b.sku) AS exact_pairs,
               (SELECT count(*) FROM (SELECT DISTINCT sku FROM lines WHERE sku <> '') a
                JOIN (SELECT DISTINCT sku FROM sku_costs WHERE sku IS NOT NULL) b
                  ON lower(trim(a.sku)) = lower(trim(b.sku))) AS folded_pairs
    )
""")

_cte("customer_first", ["settled_orders"], """
    SELECT customer.id AS customer_id, min(try_cast(substr(created_at, 1, 10) AS DATE)) AS first_day
    FROM settled_orders WHERE customer.id IS NOT NULL GROUP BY 1
""")

_cte("cohort_ltv", ["customer_first", "lines", "settled_orders", "unit_costs", "params"], f"""
    SELECT s.cohort, s.cohort_size, coalesce(p.total, 0) AS total_gross_profit_6mo,
           coalesce(p.total, 0) / s.cohort_size AS profit_per_customer
    FROM (
        SELECT strftime(first_day, '%Y-%m') AS cohort, count(DISTINCT customer_id) AS cohort_size
        FROM customer_first, params
        WHERE last_day(first_day) + INTERVAL 6 MONTH <= as_of GROUP BY 1
    ) s
    LEFT JOIN (
        SELECT cohort, sum(net_after_share - cogs) AS total FROM (
            SELECT strftime(f.first_day, '%Y-%m') AS cohort,
                   {_PROFIT.format(title='l.title', net='(l.price * l.quantity - l.total_discount)',
                                   units='l.quantity')}
            FROM lines l
            JOIN settled_orders o ON o.order_id = l.order_id
            JOIN customer_first f ON f.customer_id = o.customer.id
            LEFT JOIN unit_costs c
              ON c.sku_key = lower(trim(coalesce(nullif(l.sku, ''),
                                                 'NO_SKU_' || replace(l.title, ' ', '_'))))
            , params
            WHERE last_day(f.first_day) + INTERVAL 6 MONTH <= as_of
              AND l.order_date < f.first_day + INTERVAL 6 MONTH
        ) GROUP BY cohort
    ) p ON p.cohort = s.cohort
""")

COHORT_LTV_SQL = with_ctes(["cohort_ltv"], "SELECT * FROM cohort_ltv")

AVERAGE_LTV_SQL = with_ctes(["cohort_ltv"], f"""
    SELECT coalesce({round_sql('sum(total_gross_profit_6mo) / nullif(sum(cohort_size), 0)', 2)}, 0)
               AS avg_ltv
    FROM cohort_ltv
""")

MONTHLY_PNL_SQL = with_ctes(["profitability", "channel_summary"], f"""
    SELECT month, net, cogs, gross_profit, ad_spend, 3000.0 AS fee,
           {round_sql('gross_profit - ad_spend - 3000', 2)} AS bottom_line,
           CASE WHEN net <> 0 THEN gross_profit / net END AS gross_margin,
           CASE WHEN net <> 0 THEN (gross_profit - ad_spend) / net END AS after_ads_margin,
           CASE WHEN net <> 0 THEN {round_sql('gross_profit - ad_spend - 3000', 2)} / net END
               AS bottom_margin
    FROM (
        SELECT p.month, p.net, p.cogs, p.gross_profit, coalesce(s.ad_spend, 0) AS ad_spend
        FROM (SELECT strftime(day, '%Y-%m') AS month, {round_sql('sum(net_after_share)', 2)} AS net,
                     {round_sql('sum(cogs)', 2)} AS cogs, {round_sql('sum(profit)', 2)} AS gross_profit
              FROM profitability GROUP BY 1) p
        LEFT JOIN (SELECT strftime(date, '%Y-%m') AS month, {round_sql('sum(spend)', 2)} AS ad_spend
                   FROM channel_summary GROUP BY 1) s ON s.month = p.month
    )
""")

REVENUE_AOV_TREND_SQL = with_ctes(["channel_summary", "params"], """
    SELECT strftime(date, '%Y-%m') AS month, sum(revenue) AS revenue,
           sum(orders)::BIGINT AS orders,
           coalesce(sum(revenue) / nullif(sum(orders), 0), 0) AS aov
    FROM channel_summary, params
    WHERE date >= date_trunc('month', as_of)::DATE - INTERVAL 5 MONTH
    GROUP BY 1
""")

WEEKLY_SPEND_REVENUE_SQL = with_ctes(["channel_summary", "params"], """
    SELECT date_trunc('week', date)::DATE AS week, sum(spend) AS spend, sum(revenue) AS revenue
    FROM channel_summary, params
    WHERE date >= date_trunc('week', as_of)::DATE - 91
    GROUP BY 1
""")

CHANNEL_EFFICIENCY_SQL = with_ctes(["channel_summary", "params"], """
    SELECT channel, sum(spend) AS spend, sum(revenue) AS revenue, sum(conversions) AS conversions,
           sum(revenue) / nullif(sum(spend), 0) AS roas,
           sum(spend) / nullif(sum(conversions), 0) AS cost_per_order,
           count(DISTINCT date) AS days
    FROM channel_summary, params WHERE date >= as_of - 30 AND spend > 0
    GROUP BY channel
""")

PRODUCT_LOOKUP_SQL = with_ctes(["catalog_products_t", "catalog_variants"], """
    SELECT p.product_id, p.product_title, p.handle, p.status, v.variant_id, v.variant_title,
           v.sku, v.price
    FROM (SELECT * FROM catalog_products_t WHERE status = 'ACTIVE'
          ORDER BY product_id LIMIT 50) p
    LEFT JOIN catalog_variants v ON v.product_id = p.product_id
""")
