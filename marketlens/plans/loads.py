"""Raw extracts to typed, settled tables.

Each ``*_table`` function is a pure DataFrame transformation of one landed
extract. Extracts overlap (a day or an order is pulled again while its
numbers settle), so the fact tables keep the newest pull per business key
with ``latest_per_key``, a map-side-combined aggregate.

``Tables`` memoizes the settled tables of one landing folder so that a job
that needs the same table twice builds one plan fragment for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exprs import (
    iso_date,
    money,
    offset_timestamp,
    ratio,
    round_half_up,
    ymd,
)
from marketlens.functions.urls import site_name, with_utm_columns
from marketlens.operators.latest import latest_per_key
from marketlens.sources.extracts import Extracts
from marketlens.sources.tables import store
from marketlens.sources.writers import append_new, deal_by_day, new_table_path, stored

# ---------------------------------------------------------------- scan windows

def day_window(raw: DataFrame, column: str, since: dt.date | None,
               until: dt.date | None = None) -> DataFrame:
    """Rows whose yyyy-MM-dd text lies in [since, until]. The text comparison
    reaches the Parquet scan, so a report over a few days reads only those."""
    if since is not None:
        raw = raw.where(F.col(column) >= since.isoformat())
    if until is not None:
        raw = raw.where(F.col(column) < (until + dt.timedelta(days=1)).isoformat())
    return raw


def pulled_since(raw: DataFrame, since: dt.date | None) -> DataFrame:
    """Leaves out pulls from before ``since``: a pull cannot hold later days.
    Two days of margin cover any time zone; callers still filter exactly."""
    if since is None:
        return raw
    return raw.where(F.col("pulled_at") >= F.lit(since - dt.timedelta(days=2)).cast("timestamp"))


# ---------------------------------------------------------------- shop orders

ORDER_COLUMNS = [
    "order_id", "order_date", "created_at_utc", "financial_status", "total_price",
    "subtotal_price", "total_tax", "total_discounts", "total_shipping", "customer_id",
    "customer_email", "source_name", "utm_source", "utm_medium", "utm_campaign",
    "utm_content", "utm_term",
]

LINE_COLUMNS = [
    "line_item_id", "order_id", "order_date", "product_id", "variant_id", "title",
    "variant_title", "sku", "quantity", "price", "total_discount",
]

_ORDER_RAW = [
    "created_at", "financial_status", "total_price", "subtotal_price", "total_tax",
    "total_discounts", "total_shipping_price_set", "customer", "landing_site", "source_name",
]


_LOCAL_TS = ("date_trunc('second', coalesce(try_to_timestamp({c}, \"yyyy-MM-dd'T'HH:mm:ssXXX\"), "
             "try_to_timestamp({c}, \"yyyy-MM-dd'T'HH:mm:ssXX\")))")


# Newest pull first, then the latest update. Of pulls tied on both, the one whose
# money can be read goes first, then the one with a status; the texts themselves
# come last, so that the pick never depends on file order.
def order_pull_order() -> list[str]:
    money = ["total_price", "total_discounts", "total_shipping_price_set.shop_money.amount"]
    return [
        "pulled_at",
        f"coalesce({_LOCAL_TS.format(c='updated_at')}, TIMESTAMP'1970-01-01 00:00:00')",
        *[f"try_cast({c} AS double) IS NOT NULL" for c in money],
        "financial_status IS NOT NULL",
        *[f"coalesce({c}, '')" for c in ("financial_status", "total_price", "subtotal_price", "total_tax", *money[1:])],
    ]


def settled_order_rows(raw: DataFrame, with_lines: bool = False) -> DataFrame:
    """The newest pull of each order (ties: the latest ``updated_at``).

    Only the columns the order table needs are carried through the shuffle;
    ``with_lines`` adds the line list for jobs that explode it.
    """
    carried = _ORDER_RAW + (["line_items"] if with_lines else [])
    return latest_per_key(raw, ["order_id"], order_pull_order(), carried)


def _money_sql(c: str) -> str:
    return f"coalesce(try_cast({c} AS DOUBLE), 0D)"


def orders_table(settled: DataFrame) -> DataFrame:
    """Typed order rows with campaign tags from the landing URL."""
    extra = ["line_items"] if "line_items" in settled.columns else []
    typed = settled.selectExpr(
        "order_id",
        "try_to_date(substring(created_at, 1, 10), 'yyyy-MM-dd') AS order_date",
        f"{_LOCAL_TS.format(c='created_at')} AS created_at_utc",
        "financial_status",
        f"{_money_sql('total_price')} AS total_price",
        f"{_money_sql('subtotal_price')} AS subtotal_price",
        f"{_money_sql('total_tax')} AS total_tax",
        f"{_money_sql('total_discounts')} AS total_discounts",
        f"{_money_sql('total_shipping_price_set.shop_money.amount')} AS total_shipping",
        "customer.id AS customer_id",
        "customer.email AS customer_email",
        "source_name",
        "landing_site",
        *extra,
    )
    tagged = with_utm_columns(typed, "landing_site")
    return tagged.select(*ORDER_COLUMNS, *extra)


def lines_of(orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line of the settled orders (which carry ``line_items``);
    ``keep`` adds order columns to each line."""
    keep = [c for c in (keep or []) if c not in ("order_id", "order_date")]
    exploded = orders.select("order_id", "order_date", *keep,
                             F.explode("line_items").alias("li"))
    return exploded.select(
        F.col("li.id").alias("line_item_id"),
        "order_id",
        "order_date",
        F.col("li.product_id").alias("product_id"),
        F.col("li.variant_id").alias("variant_id"),
        F.col("li.title").alias("title"),
        F.col("li.variant_title").alias("variant_title"),
        F.col("li.sku").alias("sku"),
        F.col("li.quantity").alias("quantity"),
        money("li.price").alias("price"),
        money("li.total_discount").alias("total_discount"),
        *keep,
    )


def is_valid_order(status: str | Column = "financial_status") -> Column:
    """Orders that count as sales: a known status that is not refunded or voided."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin("refunded", "voided")


# ---------------------------------------------------------------- web events

def event_tags(raw: DataFrame) -> list[Column]:
    """source, medium, campaign: this visit's tags, else the first-touch ones."""
    cts, ts = F.col("collected_traffic_source"), F.col("traffic_source")
    return [
        F.coalesce(cts["manual_source"], ts["source"]).alias("source"),
        F.coalesce(cts["manual_medium"], ts["medium"]).alias("medium"),
        F.coalesce(cts["manual_campaign_name"], ts["name"]).alias("campaign"),
    ]


def page_location(params: str = "event_params") -> Column:
    """String value of the first page_location parameter."""
    return F.expr(f"get(filter({params}, p -> p.key = 'page_location'), 0).value.string_value")


def session_id(params: str = "event_params") -> Column:
    """Integer value of the first ga_session_id parameter."""
    return F.expr(f"get(filter({params}, p -> p.key = 'ga_session_id'), 0).value.int_value")


def days_since_filter(raw: DataFrame, since: dt.date) -> DataFrame:
    """Rows of the event export on or after ``since``. The text comparison on
    ``event_date`` reaches the Parquet scan as a pushed filter; the parsed
    comparison keeps the result exact."""
    return raw.where(
        (F.col("event_date") >= since.strftime("%Y%m%d")) & (ymd("event_date") >= F.lit(since))
    )


def web_events_split(raw: DataFrame, together: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine). Exact repeats collapse; rows whose day is
    unreadable or more than 3 days away from their timestamp's UTC day are
    quarantined. A job that groups events by some columns names them in
    ``together``, and then only the columns that it uses are shuffled."""
    if not together:
        return _split_usable(typed_web_events(raw.distinct()))
    events, quarantine = _split_usable(typed_web_events(comparable_hits(raw)))
    return _without_repeats(events, together), _without_repeats(quarantine, together)


def _without_repeats(typed: DataFrame, together: Sequence[str]) -> DataFrame:
    """One of each set of events that share their ``row_key``.

    Rows move before they are compared, so no task holds whole rows. Those of one
    group and hour meet in a task, where the job can sum them up; a group with a
    large share of all events is still spread over many tasks. Events of the same
    microsecond, name and group are told apart by a short hash of their key."""
    near = [*together, "_hour"]
    keyed = typed.withColumns({"_hour": F.date_trunc("hour", "event_time"), "_copy": F.xxhash64("row_key")})
    # The hash comes first, as numbers that seldom tie are the quickest to sort by.
    return keyed.repartition(*near).dropDuplicates(["_copy", "event_time", "event_name", *near]).select(*typed.columns)


def _plain_zero(value: Column) -> Column:
    return F.when(value == 0, F.lit(0.0)).otherwise(value)


def comparable_hits(raw: DataFrame) -> DataFrame:
    """Equal rows must give equal keys, so -0.0 becomes 0.0 before the key is taken."""
    return raw.withColumns({
        "ecommerce": F.col("ecommerce").withField("purchase_revenue", _plain_zero(F.col("ecommerce.purchase_revenue"))),
        "items": F.transform("items", lambda item: item.withField("price", _plain_zero(item["price"])))})


def typed_web_events(raw: DataFrame) -> DataFrame:
    """Typed event rows, repeats included. Rows that are equal in every landed
    column, and only those, share their ``row_key``."""
    day = ymd("event_date")
    time = F.timestamp_micros("event_timestamp")
    usable = day.isNotNull() & (F.abs(F.datediff(day, F.to_date(time))) <= 3)
    return raw.select(
        day.alias("event_day"),
        time.alias("event_time"),
        "event_name",
        "user_pseudo_id",
        *event_tags(raw),
        page_location().alias("page_location"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        session_id().alias("session_id"),
        "items",
        F.md5(F.to_json(F.struct("*"))).alias("row_key"),
        usable.alias("_usable"),
    )


def _split_usable(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    events = typed.where(F.col("_usable")).drop("_usable")
    quarantine = typed.where(~F.coalesce(F.col("_usable"), F.lit(False))).drop("_usable")
    return events, quarantine


WEB_EVENT_COLUMNS = [
    "event_day", "event_time", "event_name", "user_pseudo_id", "source", "medium",
    "campaign", "page_location", "transaction_id", "purchase_revenue",
]

# ---------------------------------------------------------------- social ads

# Conversion action types read from the action lists; the first alias present
# wins and aliases are never summed.
PURCHASE_ALIASES = ["omni_purchase", "purchase", "offsite_conversion.fb_pixel_purchase"]
CART_ALIASES = ["omni_add_to_cart", "add_to_cart", "offsite_conversion.fb_pixel_add_to_cart"]
CHECKOUT_ALIASES = ["omni_initiated_checkout", "initiate_checkout"]
LANDING_VIEW_ALIASES = ["landing_page_view"]
LINK_CLICK_ALIASES = ["link_click"]


def action_value_sql(actions: str, aliases: list[str]) -> str:
    """SQL for the value text of the first alias present in the list; a type
    repeated in one list counts its last entry."""
    arms = " ".join(
        f"WHEN exists({actions}, a -> a.action_type = '{alias}') "
        f"THEN element_at(filter({actions}, a -> a.action_type = '{alias}'), -1).value"
        for alias in aliases
    )
    return f"CASE {arms} END"


def _count_sql(text: str) -> str:
    return f"CAST(try_cast({text} AS DOUBLE) AS BIGINT)"


def _whole_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE '^\\\\s*[+-]?[0-9]+\\\\s*$' THEN try_cast(trim({c}) AS BIGINT) END"


def social_daily_table(raw: DataFrame) -> DataFrame:
    """One typed row per (day, ad): the newest pull, with action counts."""
    keep = ["campaign_id", "campaign_name", "adset_id", "adset_name", "ad_name", "impressions",
            "clicks", "spend", "reach", "frequency", "actions", "action_values"]
    settled = latest_per_key(raw, ["date_start", "ad_id"], ["pulled_at"], keep + ["pulled_at"])
    return social_daily_typed(settled)


def social_daily_typed(settled: DataFrame) -> DataFrame:
    """Lenient casts and the action pivot, written as SQL expressions."""
    acts, vals = "actions", "action_values"
    exprs = [
        "try_to_date(substring(date_start, 1, 10), 'yyyy-MM-dd') AS date_start",
        "ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name",
        f"{_whole_sql('impressions')} AS impressions",
        f"{_whole_sql('clicks')} AS clicks",
        "try_cast(spend AS DOUBLE) AS spend",
        f"{_whole_sql('reach')} AS reach",
        "try_cast(frequency AS DOUBLE) AS frequency",
        f"{_count_sql(action_value_sql(acts, PURCHASE_ALIASES))} AS purchases",
        f"try_cast({action_value_sql(vals, PURCHASE_ALIASES)} AS DOUBLE) AS purchase_value",
        f"{_count_sql(action_value_sql(acts, CART_ALIASES))} AS add_to_cart",
        f"try_cast({action_value_sql(vals, CART_ALIASES)} AS DOUBLE) AS add_to_cart_value",
        f"{_count_sql(action_value_sql(acts, CHECKOUT_ALIASES))} AS initiate_checkout",
        f"{_count_sql(action_value_sql(acts, LANDING_VIEW_ALIASES))} AS landing_page_views",
        f"{_count_sql(action_value_sql(acts, LINK_CLICK_ALIASES))} AS link_clicks",
    ]
    if "pulled_at" in settled.columns:
        exprs.append("pulled_at")
    typed = settled.selectExpr(*exprs)
    return typed.selectExpr("*", "try_divide(CAST(clicks AS DOUBLE), CAST(impressions AS DOUBLE))"
                                 " * 100 AS ctr")


SOCIAL_DAILY_COLUMNS = [
    "date_start", "ad_id", "ad_name", "adset_id", "campaign_id", "campaign_name", "impressions",
    "clicks", "spend", "reach", "frequency", "ctr", "purchases", "purchase_value", "add_to_cart",
    "add_to_cart_value", "initiate_checkout", "landing_page_views", "link_clicks",
]


def social_ads_table(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("ad_id"),
        F.col("name").alias("ad_name"),
        "adset_id", "campaign_id", "status",
        F.col("creative.id").alias("creative_id"),
        offset_timestamp("created_time").alias("created_time"),
        offset_timestamp("updated_time").alias("updated_time"),
    )


def creatives_table(creatives: DataFrame, ads: DataFrame) -> DataFrame:
    """Headline, body, image and call to action resolved from nested blocks,
    with the ad (greatest id) that uses the creative."""
    def ne(c: str) -> str:
        return f"nullif({c}, '')"

    oss = "object_story_spec"
    body_top_video = f"coalesce({ne('body')}, {ne(oss + '.video_data.message')})"
    body_through_link = f"coalesce({body_top_video}, {ne(oss + '.link_data.message')})"
    title = (f"coalesce({ne('title')}, {ne(oss + '.video_data.title')}, "
             f"CASE WHEN {body_top_video} IS NULL THEN {ne(oss + '.link_data.name')} END, "
             f"CASE WHEN {body_through_link} IS NULL THEN {ne(oss + '.photo_data.caption')} END)")
    body = f"coalesce({body_through_link}, {ne(oss + '.photo_data.message')})"
    image = (f"coalesce({ne('image_url')}, {ne(oss + '.video_data.image_url')}, "
             f"CASE WHEN {body_top_video} IS NULL THEN {ne(oss + '.link_data.picture')} END, "
             f"{ne(oss + '.photo_data.url')})")
    cta = (f"coalesce({ne(oss + '.video_data.call_to_action.type')}, "
           f"{ne(oss + '.link_data.call_to_action.type')}, {ne('call_to_action_type')})")
    resolved = creatives.selectExpr(
        "id AS creative_id", f"{title} AS title", f"{body} AS body", f"{image} AS image_url",
        f"{cta} AS cta_type", "object_type",
    )
    users = (
        ads.where(F.col("creative.id").isNotNull())
        .groupBy(F.col("creative.id").alias("creative_id"))
        .agg(F.max(F.struct(F.col("id").alias("ad_id"), F.col("name").alias("ad_name"))).alias("ad"))
        .select("creative_id", "ad.ad_id", "ad.ad_name")
    )
    joined = resolved.join(users, "creative_id", "left")
    return joined.select("creative_id", "ad_id", "ad_name", "title", "body", "image_url",
                         "cta_type", "object_type")


# ---------------------------------------------------------------- search ads

def search_daily_table(raw: DataFrame) -> DataFrame:
    """Newest pull per (day, ad group), without removed entities or empty days."""
    keep = ["campaign_id", "campaign_name", "campaign_type", "campaign_status", "ad_group_name",
            "ad_group_status", "impressions", "clicks", "cost_micros", "conversions",
            "conversions_value", "search_impression_share"]
    settled = latest_per_key(raw, ["segments_date", "ad_group_id"], ["pulled_at"], keep)
    live = settled.where(
        ~F.coalesce(F.col("campaign_status") == "REMOVED", F.lit(False))
        & ~F.coalesce(F.col("ad_group_status") == "REMOVED", F.lit(False))
        & (F.coalesce(F.col("impressions"), F.lit(0)) != 0)
    )
    spend = (F.col("cost_micros") / F.lit(1_000_000)).cast("double")
    return live.select(
        iso_date("segments_date").alias("date_start"),
        "campaign_id", "campaign_name", "campaign_type", "ad_group_id", "ad_group_name",
        "impressions", "clicks",
        spend.alias("spend"),
        ratio(spend, "clicks").alias("cpc"),
        ratio("clicks", "impressions").alias("ctr"),
        "conversions",
        F.col("conversions_value").alias("conversion_value"),
        ratio(spend, "conversions").alias("cost_per_conversion"),
        F.nullif(F.col("search_impression_share"), F.lit(0.0)).alias("search_impression_share"),
    )


def search_terms_table(raw: DataFrame) -> DataFrame:
    """Search term rows with impressions, spend in currency, keyword passed through."""
    return raw.where(F.col("impressions") > 0).select(
        iso_date("segments_date").alias("date_start"),
        "search_term", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
        F.coalesce(F.col("keyword_text"), F.lit("")).alias("keyword_text"),
        F.coalesce(F.col("match_type"), F.lit("")).alias("match_type"),
        "impressions", "clicks",
        (F.col("cost_micros") / F.lit(1_000_000)).cast("double").alias("spend"),
        "conversions",
        F.col("conversions_value").alias("conversion_value"),
    )


def keywords_table(raw: DataFrame) -> DataFrame:
    return raw.where(~F.coalesce(F.col("status") == "REMOVED", F.lit(False))).select(
        "criterion_id", "ad_group_id", "campaign_id", "keyword_text", "match_type", "status",
        F.nullif(F.col("quality_score"), F.lit(0)).alias("quality_score"),
        "expected_ctr", "ad_relevance", "landing_page_experience",
    )


# ---------------------------------------------------------------- organic search

ORGANIC_KEYS = ["site", "query_date", "query", "page", "country", "device"]

# At most about as many pulled rows go to one task of the load, which sorts them.
ORGANIC_ROWS_PER_TASK = 250_000


def organic_table(raw: DataFrame, dealt: bool = False, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Result keys spread into columns, newest pull per result row. With
    ``dealt``, the rows of the days from ``start`` to ``end`` are shuffled once,
    by day, and come sorted as their table stores them."""
    k = F.col("keys")
    spread = raw.where(F.size(k) >= 5).select(
        site_name("site_url").alias("site"),
        iso_date(k[0]).alias("query_date"),
        k[1].alias("query"), k[2].alias("page"), k[3].alias("country"), k[4].alias("device"),
        "clicks", "impressions", "ctr", "position", "pulled_at",
    )
    keys = ORGANIC_KEYS
    if dealt:
        first, last = [F.lit(d).cast("date") for d in (start, end)]
        day = F.col("query_date")
        window = spread.where((F.coalesce(first, day) <= day) & (day <= F.coalesce(last, day)))
        spread = deal_by_day(window, "query_date", ORGANIC_KEYS, ORGANIC_ROWS_PER_TASK)
        keys = ["query_date", *[k for k in ORGANIC_KEYS if k != "query_date"], "_task"]
    settled = latest_per_key(spread, keys, ["pulled_at"], ["clicks", "impressions", "ctr", "position"])
    return settled.select(
        "query_date", "site", "query", "page", "country", "device",
        F.coalesce(F.col("clicks"), F.lit(0.0)).cast("bigint").alias("clicks"),
        F.coalesce(F.col("impressions"), F.lit(0.0)).cast("bigint").alias("impressions"),
        F.round("ctr", 6).alias("ctr"),
        round_half_up("position", 2).alias("position"),
    )


def organic_since(raw: DataFrame, since: dt.date) -> DataFrame:
    """Settled organic rows with query_date on or after ``since``. The day
    filter runs before the settle so the shuffle only carries the window."""
    k = F.col("keys")
    windowed = pulled_since(raw, since).where((F.size(k) >= 5) & (iso_date(k[0]) >= F.lit(since)))
    return organic_table(windowed)


# ---------------------------------------------------------------- catalog

def products_table(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.substring_index("id", "/", -1).try_cast("bigint").alias("product_id"),
        F.col("title").alias("product_title"), "handle",
        F.col("productType").alias("product_type"), "vendor", "status",
        F.coalesce(F.array_join("tags", ", "), F.lit("")).alias("tags"),
    )


def variants_table(raw: DataFrame) -> DataFrame:
    exploded = raw.select(
        F.substring_index("id", "/", -1).try_cast("bigint").alias("product_id"),
        F.col("title").alias("product_title"), "handle",
        F.col("productType").alias("product_type"), "status",
        F.coalesce(F.array_join("tags", ", "), F.lit("")).alias("tags"),
        F.explode("variants").alias("v"),
    )
    return exploded.select(
        F.substring_index("v.id", "/", -1).try_cast("bigint").alias("variant_id"),
        "product_id", "product_title", "handle", "product_type", "status", "tags",
        F.col("v.title").alias("variant_title"),
        F.col("v.sku").alias("sku"),
        F.col("v.price").try_cast("double").alias("price"),
        F.col("v.compareAtPrice").try_cast("double").alias("compare_at_price"),
        F.col("v.inventoryQuantity").alias("inventory_quantity"),
    )


# ---------------------------------------------------------------- shared access

class Tables:
    """Settled tables of one landing folder, built once per job."""

    def __init__(self, extracts: Extracts):
        self.x = extracts
        self.spark = extracts.spark

    @classmethod
    def at(cls, spark, path: str) -> "Tables":
        return cls(Extracts(spark, path))

    def raw(self, name: str) -> DataFrame:
        return self.x.raw(name)

    def orders(self, since: dt.date | None = None) -> DataFrame:
        """Settled orders; with ``since``, all orders from that day on and some before it."""
        return self.x.memo(f"orders:{since}", lambda: orders_table(
            settled_order_rows(pulled_since(self.raw("shop_orders"), since))))

    def orders_with_lines(self, since: dt.date | None = None) -> DataFrame:
        return self.x.memo(f"orders_with_lines:{since}", lambda: orders_table(
            settled_order_rows(pulled_since(self.raw("shop_orders"), since), with_lines=True)))

    def lines(self, keep: list[str] | None = None, since: dt.date | None = None) -> DataFrame:
        return lines_of(self.orders_with_lines(since), keep)

    def social_daily(self, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
        return self.x.memo(f"social_daily:{since}:{until}", lambda: social_daily_table(
            day_window(self.raw("social_ad_daily"), "date_start", since, until)))

    def search_daily(self, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
        return self.x.memo(f"search_daily:{since}:{until}", lambda: search_daily_table(
            day_window(self.raw("search_ad_daily"), "segments_date", since, until)))

    def search_terms(self, since: dt.date | None = None) -> DataFrame:
        return self.x.memo(f"search_terms:{since}", lambda: search_terms_table(
            day_window(self.raw("search_term_daily"), "segments_date", since)))

    def keywords(self) -> DataFrame:
        return self.x.memo("keywords", lambda: keywords_table(self.raw("ad_keywords")))

    def organic(self, since: dt.date | None = None) -> DataFrame:
        if since is None:
            return self.x.memo("organic", lambda: organic_table(self.raw("organic_search_daily")))
        return self.x.memo(f"organic:{since}",
                           lambda: organic_since(self.raw("organic_search_daily"), since))

    def social_ads(self) -> DataFrame:
        return self.x.memo("social_ads", lambda: social_ads_table(self.raw("social_ads")))

    def creatives(self) -> DataFrame:
        return self.x.memo(
            "creatives", lambda: creatives_table(self.raw("social_creatives"), self.raw("social_ads"))
        )

    def products(self) -> DataFrame:
        return self.x.memo("products", lambda: products_table(self.raw("catalog_products")))

    def variants(self) -> DataFrame:
        return self.x.memo("variants", lambda: variants_table(self.raw("catalog_products")))

    def sku_costs(self) -> DataFrame:
        return self.raw("sku_costs")

    def as_of(self) -> dt.date:
        """Reporting day when none is given: the latest shop-local order day."""
        def latest():
            row = self.raw("shop_orders").agg(F.max(iso_date("created_at")).alias("d")).first()
            return row["d"]
        return self.x.memo("as_of", latest)


# ---------------------------------------------------------------- jobs over a landing folder

# Each load settles one extract, writes its table below the folder ``tables``
# (a new one by default) and returns the stored table.

def load_shop_orders_at(spark, path: str, tables: str | None = None, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Settled, typed orders with campaign tags; restates the days of the window."""
    return store(Tables.at(spark, path).orders().select(*ORDER_COLUMNS), "shop_orders", tables, start, end)


def load_order_lines_at(spark, path: str, tables: str | None = None, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """One typed row per line of each order's settled pull."""
    return store(Tables.at(spark, path).lines().select(*LINE_COLUMNS), "order_lines", tables, start, end)


def load_catalog_at(spark, path: str, tables: str | None = None) -> DataFrame:
    """Replaces the product and the variant table; returns the variants."""
    t = Tables.at(spark, path)
    store(t.products(), "products", tables)
    return store(t.variants(), "catalog", tables)


def load_social_ads_at(spark, path: str, tables: str | None = None) -> DataFrame:
    return store(Tables.at(spark, path).social_ads(), "social_ads", tables)


def load_social_creatives_at(spark, path: str, tables: str | None = None) -> DataFrame:
    return store(Tables.at(spark, path).creatives(), "social_creatives", tables)


def load_social_daily_at(spark, path: str, tables: str | None = None, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    return store(Tables.at(spark, path).social_daily().select(*SOCIAL_DAILY_COLUMNS), "social_daily", tables, start, end)


def load_search_daily_at(spark, path: str, tables: str | None = None, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    return store(Tables.at(spark, path).search_daily(), "search_daily", tables, start, end)


def load_search_terms_at(spark, path: str, tables: str | None = None, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    return store(Tables.at(spark, path).search_terms(), "search_terms", tables, start, end)


def load_keywords_at(spark, path: str, tables: str | None = None) -> DataFrame:
    return store(Tables.at(spark, path).keywords(), "keywords", tables)


def load_organic_search_at(spark, path: str, tables: str | None = None, start: dt.date | None = None,
                           end: dt.date | None = None) -> DataFrame:
    """Settled search results. Each site restates its own days; sites that the extract lacks keep theirs."""
    settled = organic_table(Tables.at(spark, path).raw("organic_search_daily"), True, start, end)
    return store(settled, "organic_search", tables, start, end, dealt=True)


def load_web_events_at(spark, path: str, tables: str | None = None, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Adds distinct, usable events to their own days, late ones too, and the
    unusable rows to a table apart. Rows stored before are not added again.
    With ``start`` and ``end``, only events of those days are added."""
    events, quarantine = _split_usable(typed_web_events(comparable_hits(Tables.at(spark, path).raw("web_hits"))))
    first, last = [F.lit(d).cast("date") for d in (start, end)]
    events = events.where((F.coalesce(first, "event_day") <= F.col("event_day")) & (F.col("event_day") <= F.coalesce(last, "event_day")))
    table = f"{tables}/web_events" if tables else new_table_path(spark, "web_events")
    append_new(events, table, "event_day", "row_key", hex_key=True)
    append_new(quarantine.withColumn("load_day", F.to_date("event_time")), f"{table}_unusable", "load_day", "row_key", hex_key=True)
    return stored(spark, table, events).select(*WEB_EVENT_COLUMNS)
