"""Declared schemas of the landed extracts.

Every extract is read with its declared schema and never inferred, so a
missing or renamed field fails loudly at the reader instead of silently
changing a result. Columns are listed in the order the loaders land them.
"""

from __future__ import annotations

_LINE_ITEM = (
    "struct<id: bigint, product_id: bigint, variant_id: bigint, title: string, "
    "variant_title: string, sku: string, quantity: bigint, price: string, total_discount: string>"
)

_ACTION = "array<struct<action_type: string, value: string>>"

EXTRACT_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id bigint, order_number bigint, created_at string, updated_at string, "
        "financial_status string, fulfillment_status string, currency string, "
        "subtotal_price string, total_tax string, total_discounts string, total_price string, "
        "total_shipping_price_set struct<shop_money: struct<amount: string, currency_code: string>>, "
        "customer struct<id: bigint, email: string>, landing_site string, referring_site string, "
        "source_name string, tags string, note string, cancelled_at string, cancel_reason string, "
        f"line_items array<{_LINE_ITEM}>, pulled_at timestamp"
    ),
    "web_hits": (
        "event_date string, event_timestamp bigint, event_name string, user_pseudo_id string, "
        "ecommerce struct<transaction_id: string, purchase_revenue: double>, "
        "traffic_source struct<source: string, medium: string, name: string>, "
        "collected_traffic_source struct<manual_source: string, manual_medium: string, "
        "manual_campaign_name: string>, "
        "items array<struct<item_id: string, item_name: string, price: double, quantity: bigint>>, "
        "event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>"
    ),
    "social_ads": (
        "id string, name string, adset_id string, campaign_id string, status string, "
        "creative struct<id: string>, created_time string, updated_time string, pulled_at timestamp"
    ),
    "social_creatives": (
        "id string, name string, title string, body string, image_url string, "
        "call_to_action_type string, object_type string, "
        "object_story_spec struct<page_id: string, instagram_actor_id: string, "
        "video_data: struct<title: string, message: string, image_url: string, "
        "call_to_action: struct<type: string>>, "
        "link_data: struct<name: string, message: string, picture: string, "
        "call_to_action: struct<type: string>>, "
        "photo_data: struct<caption: string, message: string, url: string>>, pulled_at timestamp"
    ),
    "social_ad_daily": (
        "date_start string, date_stop string, campaign_id string, campaign_name string, "
        "adset_id string, adset_name string, ad_id string, ad_name string, impressions string, "
        "clicks string, spend string, reach string, frequency string, "
        f"actions {_ACTION}, action_values {_ACTION}, pulled_at timestamp"
    ),
    "search_ad_daily": (
        "segments_date string, campaign_id bigint, campaign_name string, campaign_type string, "
        "campaign_status string, ad_group_id bigint, ad_group_name string, ad_group_status string, "
        "impressions bigint, clicks bigint, cost_micros bigint, conversions double, "
        "conversions_value double, search_impression_share double, pulled_at timestamp"
    ),
    "ad_keywords": (
        "criterion_id bigint, ad_group_id bigint, campaign_id bigint, keyword_text string, "
        "match_type string, status string, quality_score bigint, expected_ctr string, "
        "ad_relevance string, landing_page_experience string, pulled_at timestamp"
    ),
    "search_term_daily": (
        "segments_date string, search_term string, campaign_id bigint, campaign_name string, "
        "ad_group_id bigint, ad_group_name string, keyword_text string, match_type string, "
        "impressions bigint, clicks bigint, cost_micros bigint, conversions double, "
        "conversions_value double, pulled_at timestamp"
    ),
    "organic_search_daily": (
        "site_url string, keys array<string>, clicks double, impressions double, ctr double, "
        "position double, pulled_at timestamp"
    ),
    "catalog_products": (
        "id string, title string, handle string, productType string, vendor string, status string, "
        "tags array<string>, createdAt string, updatedAt string, "
        "variants array<struct<id: string, title: string, sku: string, price: string, "
        "compareAtPrice: string, inventoryQuantity: bigint>>, pulled_at timestamp"
    ),
    "sku_costs": "sku string, cogs double",
    "pages": "page_id bigint, url string, html string",
    "site_posts": (
        "id bigint, type string, status string, slug string, link string, date string, "
        "title struct<rendered: string>, content struct<rendered: string>, "
        "meta struct<seo_title: string, seo_description: string>, "
        "head struct<title: string, description: string>, pulled_at timestamp"
    ),
    "shop_articles": (
        "id bigint, title string, handle string, body_html string, created_at string, "
        "published_at string, pulled_at timestamp"
    ),
    "landed_texts": (
        "text_id bigint, job string, run_id bigint, target_keyword string, content_type string, "
        "site string, text string, saved_at timestamp"
    ),
    "shop_customers": (
        "id bigint, email string, orders_count bigint, total_spent string, created_at string, "
        "updated_at string, state string, accepts_marketing boolean, "
        "default_address struct<city: string, province: string, country: string>, tags string, "
        "pulled_at timestamp"
    ),
    "ad_objects": (
        "id bigint, kind string, status string, name string, campaign_id bigint, "
        "channel_type string, bidding_strategy_type string, budget_id bigint, amount_micros bigint, "
        "type string, cpc_bid_micros bigint, ad_group_id bigint, ad_id bigint, asset_type string, "
        "asset_text string, performance_label string, objective string, daily_budget string, "
        "lifetime_budget string, targeting struct<geo_locations: struct<countries: array<string>>>, "
        "optimization_goal string, billing_event string, created_time string, updated_time string, "
        "pulled_at timestamp"
    ),
}
