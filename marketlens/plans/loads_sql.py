"""Reference SQL (DuckDB dialect) for the settled tables.

These common table expressions restate the loaders' rules in plain SQL over
the raw extracts, registered as views under their own names. Tests run them
in DuckDB and compare with the Spark jobs; every query's reference SQL is
``with_ctes(...)`` of the pieces it needs plus its own ``SELECT``.
"""

from __future__ import annotations


def _decode(x: str) -> str:
    """Decode + and %xx, keeping a % that starts no valid escape."""
    marked = f"regexp_replace({x}, '%([0-9A-Fa-f]{{2}})', chr(1) || '\\1', 'g')"
    escaped = f"replace(replace({marked}, '%', '%25'), chr(1), '%')"
    return f"coalesce(try(url_decode(replace({escaped}, '+', ' '))), {x})"


_PAIRS = (
    "list_transform(list_filter(string_split(regexp_extract(coalesce(landing_site, ''), "
    "'^[^?#]*\\?([^#]*)', 1), '&'), lambda p: instr(p, '=') > 0 AND length(p) > instr(p, '=')), "
    f"lambda p: {{'k': {_decode('split_part(p, ' + chr(39) + '=' + chr(39) + ', 1)')}, "
    f"'v': {_decode('substr(p, instr(p, ' + chr(39) + '=' + chr(39) + ') + 1)')}}})"
)


def _utm(key: str) -> str:
    return f"(list_filter(pairs, lambda kv: kv.k = '{key}'))[1].v AS {key}"


def round_sql(x: str, places: int = 0) -> str:
    """Round halves away from zero after a tiny nudge away from zero, so a
    value meant as an exact half rounds the same in every engine."""
    return f"round(({x}) + sign({x}) * 1e-9, {places})"


def _money(x: str) -> str:
    return f"coalesce(try_cast({x} AS DOUBLE), 0.0)"


def _ts(x: str) -> str:
    return (f"coalesce(try_strptime({x}, '%Y-%m-%dT%H:%M:%S%z'), "
            f"try_strptime({x}, '%Y-%m-%dT%H:%M:%S%z'))::TIMESTAMPTZ")


CTES: dict[str, tuple[list[str], str]] = {}


def _cte(name: str, deps: list[str], sql: str) -> None:
    CTES[name] = (deps, sql)


_cte("params", [], """
    SELECT max(try_cast(substr(created_at, 1, 10) AS DATE)) AS as_of FROM shop_orders
""")

_cte("settled_orders", [], f"""
    SELECT order_id, r.* FROM (
        SELECT order_id, arg_max(o, (o.pulled_at,
               coalesce({_ts('o.updated_at')}, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
               try_cast(o.total_price AS DOUBLE) IS NOT NULL,
               try_cast(o.total_discounts AS DOUBLE) IS NOT NULL,
               try_cast(o.total_shipping_price_set.shop_money.amount AS DOUBLE) IS NOT NULL,
               o.financial_status IS NOT NULL,
               coalesce(o.financial_status, ''), coalesce(o.total_price, ''),
               coalesce(o.subtotal_price, ''), coalesce(o.total_tax, ''),
               coalesce(o.total_discounts, ''),
               coalesce(o.total_shipping_price_set.shop_money.amount, ''))) AS r
        FROM shop_orders o GROUP BY order_id
    )
""")

_cte("orders", ["settled_orders"], f"""
    SELECT order_id, order_date, created_at_utc, financial_status, total_price, subtotal_price,
           total_tax, total_discounts, total_shipping, customer_id, customer_email, source_name,
           {_utm('utm_source')}, {_utm('utm_medium')}, {_utm('utm_campaign')},
           {_utm('utm_content')}, {_utm('utm_term')}
    FROM (
        SELECT order_id,
               try_cast(substr(created_at, 1, 10) AS DATE) AS order_date,
               (date_trunc('second', {_ts('created_at')}) AT TIME ZONE 'UTC') AS created_at_utc,
               financial_status,
               {_money('total_price')} AS total_price,
               {_money('subtotal_price')} AS subtotal_price,
               {_money('total_tax')} AS total_tax,
               {_money('total_discounts')} AS total_discounts,
               {_money('total_shipping_price_set.shop_money.amount')} AS total_shipping,
               customer.id AS customer_id, customer.email AS customer_email, source_name,
               {_PAIRS} AS pairs
        FROM settled_orders
    )
""")

_cte("lines", ["settled_orders"], f"""
    SELECT li.id AS line_item_id, order_id, order_date, li.product_id AS product_id,
           li.variant_id AS variant_id, li.title AS title, li.variant_title AS variant_title,
           li.sku AS sku, li.quantity AS quantity, {_money('li.price')} AS price,
           {_money('li.total_discount')} AS total_discount, financial_status, created_at
    FROM (
        SELECT order_id, try_cast(substr(created_at, 1, 10) AS DATE) AS order_date,
               financial_status, created_at, unnest(line_items) AS li
        FROM settled_orders
    )
""")


def _action(col: str, aliases: list[str]) -> str:
    arms = " ".join(
        f"WHEN len(list_filter({col}, lambda a: a.action_type = '{al}')) > 0 "
        f"THEN (list_filter({col}, lambda a: a.action_type = '{al}'))[-1].value"
        for al in aliases
    )
    return f"(CASE {arms} END)"


_WHOLE = "'^\\s*[+-]?[0-9]+\\s*$'"


def _lenient_long(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_WHOLE}) THEN try_cast(trim({x}) AS BIGINT) END)"


_PURCHASE = ["omni_purchase", "purchase", "offsite_conversion.fb_pixel_purchase"]
_CART = ["omni_add_to_cart", "add_to_cart", "offsite_conversion.fb_pixel_add_to_cart"]
_CHECKOUT = ["omni_initiated_checkout", "initiate_checkout"]

_cte("social_daily", [], f"""
    SELECT date_start, ad_id, ad_name, adset_id, campaign_id, campaign_name, impressions, clicks,
           spend, reach, frequency,
           CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions * 100 END AS ctr,
           purchases, purchase_value, add_to_cart, add_to_cart_value, initiate_checkout,
           landing_page_views, link_clicks, pulled_at, adset_name
    FROM (
        SELECT try_cast(substr(r.date_start, 1, 10) AS DATE) AS date_start, ad_id,
               r.ad_name, r.adset_id, r.adset_name, r.campaign_id, r.campaign_name,
               {_lenient_long('r.impressions')} AS impressions,
               {_lenient_long('r.clicks')} AS clicks,
               try_cast(r.spend AS DOUBLE) AS spend,
               {_lenient_long('r.reach')} AS reach,
               try_cast(r.frequency AS DOUBLE) AS frequency,
               trunc(try_cast({_action('r.actions', _PURCHASE)} AS DOUBLE))::BIGINT AS purchases,
               try_cast({_action('r.action_values', _PURCHASE)} AS DOUBLE) AS purchase_value,
               trunc(try_cast({_action('r.actions', _CART)} AS DOUBLE))::BIGINT AS add_to_cart,
               try_cast({_action('r.action_values', _CART)} AS DOUBLE) AS add_to_cart_value,
               trunc(try_cast({_action('r.actions', _CHECKOUT)} AS DOUBLE))::BIGINT
                   AS initiate_checkout,
               trunc(try_cast({_action('r.actions', ['landing_page_view'])} AS DOUBLE))::BIGINT
                   AS landing_page_views,
               trunc(try_cast({_action('r.actions', ['link_click'])} AS DOUBLE))::BIGINT
                   AS link_clicks,
               r.pulled_at AS pulled_at
        FROM (
            SELECT date_start AS ds, ad_id, arg_max(s, s.pulled_at) AS r
            FROM social_ad_daily s GROUP BY date_start, ad_id
        )
    )
""")

_cte("search_daily", [], """
    SELECT try_cast(segments_date AS DATE) AS date_start, campaign_id, campaign_name,
           campaign_type, ad_group_id, ad_group_name, impressions, clicks,
           cost_micros / 1000000.0 AS spend,
           CASE WHEN clicks <> 0 THEN cost_micros / 1000000.0 / clicks END AS cpc,
           CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS ctr,
           conversions, conversions_value AS conversion_value,
           CASE WHEN conversions <> 0 THEN cost_micros / 1000000.0 / conversions END
               AS cost_per_conversion,
           nullif(search_impression_share, 0) AS search_impression_share
    FROM (
        SELECT segments_date, ad_group_id, r.* EXCLUDE (segments_date, ad_group_id) FROM (
            SELECT segments_date, ad_group_id, arg_max(s, s.pulled_at) AS r
            FROM search_ad_daily s GROUP BY segments_date, ad_group_id
        )
    )
    WHERE coalesce(campaign_status, '') <> 'REMOVED'
      AND coalesce(ad_group_status, '') <> 'REMOVED'
      AND coalesce(impressions, 0) <> 0
""")

_cte("search_terms", [], """
    SELECT try_cast(segments_date AS DATE) AS date_start, search_term, campaign_id,
           campaign_name, ad_group_id, ad_group_name, coalesce(keyword_text, '') AS keyword_text,
           coalesce(match_type, '') AS match_type, impressions, clicks,
           cost_micros / 1000000.0 AS spend, conversions, conversions_value AS conversion_value
    FROM search_term_daily WHERE impressions > 0
""")

_cte("keywords", [], """
    SELECT criterion_id, ad_group_id, campaign_id, keyword_text, match_type, status,
           nullif(quality_score, 0) AS quality_score, expected_ctr, ad_relevance,
           landing_page_experience
    FROM ad_keywords WHERE coalesce(status, '') <> 'REMOVED'
""")

_cte("organic", [], f"""
    SELECT query_date, site, query, page, country, device,
           coalesce(r.clicks, 0)::BIGINT AS clicks, coalesce(r.impressions, 0)::BIGINT
               AS impressions,
           round(CAST(r.ctr AS DECIMAL(20, 17)), 6)::DOUBLE AS ctr, {round_sql('r.position', 2)} AS position
    FROM (
        SELECT site, query_date, query, page, country, device, arg_max(o, o.pulled_at) AS r
        FROM (
            SELECT CASE WHEN starts_with(site_url, 'sc-domain:') THEN substr(site_url, 11)
                        WHEN regexp_extract(site_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)', 2) <> ''
                        THEN regexp_extract(site_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)', 2)
                        ELSE site_url END AS site,
                   try_cast(keys[1] AS DATE) AS query_date, keys[2] AS query, keys[3] AS page,
                   keys[4] AS country, keys[5] AS device, clicks, impressions, ctr, position,
                   pulled_at
            FROM organic_search_daily WHERE len(keys) >= 5
        ) o
        GROUP BY site, query_date, query, page, country, device
    )
""")

_cte("events", [], """
    SELECT try_strptime(event_date, '%Y%m%d')::DATE AS day, event_timestamp, event_name,
           user_pseudo_id,
           coalesce(collected_traffic_source.manual_source, traffic_source.source) AS source,
           coalesce(collected_traffic_source.manual_medium, traffic_source.medium) AS medium,
           coalesce(collected_traffic_source.manual_campaign_name, traffic_source.name)
               AS campaign,
           ecommerce.transaction_id AS transaction_id,
           ecommerce.purchase_revenue AS purchase_revenue
    FROM web_hits
""")

_cte("catalog_variants", [], """
    SELECT try_cast(split_part(v.id, '/', -1) AS BIGINT) AS variant_id, product_id,
           product_title, handle, product_type, status, tags, v.title AS variant_title,
           v.sku AS sku, try_cast(v.price AS DOUBLE) AS price,
           try_cast(v.compareAtPrice AS DOUBLE) AS compare_at_price,
           v.inventoryQuantity AS inventory_quantity
    FROM (
        SELECT try_cast(split_part(id, '/', -1) AS BIGINT) AS product_id, title AS product_title,
               handle, productType AS product_type, status,
               coalesce(array_to_string(tags, ', '), '') AS tags, unnest(variants) AS v
        FROM catalog_products
    )
""")

_cte("catalog_products_t", [], """
    SELECT try_cast(split_part(id, '/', -1) AS BIGINT) AS product_id, title AS product_title,
           handle, productType AS product_type, status
    FROM catalog_products
""")


def with_ctes(names: list[str], body: str) -> str:
    """``WITH`` clause holding ``names`` and their dependencies, then ``body``."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        if n in ordered:
            return
        for d in CTES[n][0]:
            visit(d)
        ordered.append(n)

    for n in names:
        visit(n)
    parts = ",\n".join(f"{n} AS ({CTES[n][1]})" for n in ordered)
    return f"WITH {parts}\n{body}"


LOAD_SHOP_ORDERS_SQL = with_ctes(["orders"], "SELECT * FROM orders")
LOAD_ORDER_LINES_SQL = with_ctes(
    ["lines"],
    "SELECT line_item_id, order_id, order_date, product_id, variant_id, title, variant_title, "
    "sku, quantity, price, total_discount FROM lines",
)
LOAD_SOCIAL_DAILY_SQL = with_ctes(["social_daily"], "SELECT * EXCLUDE (pulled_at, adset_name) FROM social_daily")
LOAD_SEARCH_DAILY_SQL = with_ctes(["search_daily"], "SELECT * FROM search_daily")
LOAD_SEARCH_TERMS_SQL = with_ctes(["search_terms"], "SELECT * FROM search_terms")
LOAD_KEYWORDS_SQL = with_ctes(["keywords"], "SELECT * FROM keywords")
LOAD_ORGANIC_SEARCH_SQL = with_ctes(["organic"], "SELECT * FROM organic")
LOAD_CATALOG_SQL = with_ctes(["catalog_variants"], "SELECT * FROM catalog_variants")

LOAD_WEB_EVENTS_SQL = """
    SELECT day AS event_day, make_timestamp(event_timestamp) AS event_time, event_name,
           user_pseudo_id,
           coalesce(collected_traffic_source.manual_source, traffic_source.source) AS source,
           coalesce(collected_traffic_source.manual_medium, traffic_source.medium) AS medium,
           coalesce(collected_traffic_source.manual_campaign_name, traffic_source.name)
               AS campaign,
           (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value
               AS page_location,
           ecommerce.transaction_id AS transaction_id,
           ecommerce.purchase_revenue AS purchase_revenue
    FROM (SELECT *, try_strptime(event_date, '%Y%m%d')::DATE AS day
          FROM (SELECT DISTINCT * FROM web_hits))
    WHERE day IS NOT NULL
      AND abs(date_diff('day', make_timestamp(event_timestamp)::DATE, day)) <= 3
"""

STREAM_RESTATE_SOCIAL_DAILY_SQL = with_ctes(
    ["social_daily"],
    "SELECT date_start, ad_id, impressions, clicks, spend, purchases, purchase_value, pulled_at "
    "FROM social_daily",
)
