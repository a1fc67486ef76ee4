"""Channel classification rules.

Different reports group traffic differently, and the rules disagree on
purpose, so each set is kept apart. Every builder is one ``CASE WHEN`` chain
in which the first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.exprs import col

# Sources counted as the social ad platform.
SOCIAL_SOURCES = ["facebook", "fb", "ig", "instagram", "meta"]
# Mediums counted as paid social.
SOCIAL_MEDIUMS = ["paid_social", "paidsocial"]
# Mediums counted as paid search when the source is google.
SEARCH_MEDIUMS = ["cpc", "ppc", "paid"]


def is_social_order(source: str | Column) -> Column:
    """Order credited to the social platform by its lower-cased source tag."""
    return F.lower(col(source)).isin(SOCIAL_SOURCES)


def is_search_order(source: str | Column, medium: str | Column) -> Column:
    """Order credited to paid search: source google and a paid medium."""
    return (F.lower(col(source)) == "google") & F.lower(col(medium)).isin(SEARCH_MEDIUMS)


def marketing_channel(source: str | Column, medium: str | Column) -> Column:
    """meta, google_ads, organic, referral, direct or other (case-insensitive)."""
    s, m = F.lower(col(source)), F.lower(col(medium))
    return (
        F.when(s.isin(SOCIAL_SOURCES) | m.isin(SOCIAL_MEDIUMS), "meta")
        .when((s == "google") & m.isin(SEARCH_MEDIUMS), "google_ads")
        .when(m == "organic", "organic")
        .when(m == "referral", "referral")
        .when((s == "(direct)") | s.isNull(), "direct")
        .otherwise("other")
    )


def search_campaign_group(campaign: str | Column) -> Column:
    """Search Brand, Shopping or Search Non-Brand by campaign name."""
    c = col(campaign)
    return (
        F.when(c == "Brand", "Search Brand")
        .when(c.startswith("Shopping"), "Shopping")
        .otherwise("Search Non-Brand")
    )


def _is_meta_tag(s: Column, m: Column) -> Column:
    return (s == "ig") | s.contains("facebook") | s.contains("instagram") | (m == "paid_social")


def _is_email_tag(s: Column, m: Column) -> Column:
    return (s == "klaviyo") | (m == "email")


def acquisition_channel(source: str | Column, medium: str | Column,
                        campaign: str | Column) -> Column:
    """First-order channel: search campaign groups, Meta, Email or Other
    (lower-case comparisons)."""
    s, m, c = F.lower(col(source)), F.lower(col(medium)), F.lower(col(campaign))
    return (
        F.when((m == "cpc") & (c == "brand"), "Search Brand")
        .when((m == "cpc") & c.startswith("shopping"), "Shopping")
        .when(m == "cpc", "Search Non-Brand")
        .when(_is_meta_tag(s, m), "Meta")
        .when(_is_email_tag(s, m), "Email")
        .otherwise("Other")
    )


def traffic_group(source: str | Column, medium: str | Column) -> Column:
    """Session channel groups with exact-case comparisons."""
    s, m = col(source), col(medium)
    return (
        F.when((s == "google") & (m == "cpc"), "Google CPC (Paid)")
        .when((s == "google") & (m == "product_sync"), "Google Product Sync")
        .when((s == "google") & (m == "organic"), "Google Organic")
        .when(_is_meta_tag(s, m), "Meta")
        .when(_is_email_tag(s, m), "Email")
        .otherwise("Other")
    )


def source_type(source: str | Column, medium: str | Column, review_domain: str) -> Column:
    """Paid, Organic Search, Review Site, Email or Direct / Other."""
    s, m = F.lower(col(source)), F.lower(col(medium))
    return (
        F.when(m.isin("cpc", "paid_social") | s.isin("facebook", "ig") | s.contains("instagram"), "Paid")
        .when(m == "organic", "Organic Search")
        .when((m == "referral") & s.contains(review_domain.lower()), "Review Site")
        .when(_is_email_tag(s, m), "Email")
        .otherwise("Direct / Other")
    )
