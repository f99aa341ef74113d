"""Serialize, upsert and parse the key-value entries that the ad server reads.

A value nests a user's scores by page, campaign and offer. It looks like JSON but is not valid JSON::

    [{ 12: { 7: [ {30: 1.500000},{4: 0.000000} ] } } ]
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.ids import CONTENT_KEYS
from offerscore.operators.scoring import SCORE_DECIMALS
from offerscore.primitives.staging import repartition_by_keys


class Brackets(NamedTuple):
    opening: str
    closing: str


# Opening and closing delimiters for each nesting level: value, page and campaign.
VALUE_BRACKETS = Brackets("[{ ", " } ]")
PAGE_BRACKETS = Brackets(": { ", " }")
CAMPAIGN_BRACKETS = Brackets(": [ ", " ]")

# Regexes for the same format. Possessive quantifiers avoid recursive matching on long values.
ID_PATTERN = r"(?:0|[1-9][0-9]*+)"
OFFER_PATTERN = rf"\{{{ID_PATTERN}: [0-9]++\.[0-9]++(?:E-?[0-9]++)?\}}"
CAMPAIGN_PATTERN = rf"{ID_PATTERN}: \[ {OFFER_PATTERN}(?:,{OFFER_PATTERN})*+ \]"
PAGE_PATTERN = rf"{ID_PATTERN}: \{{ {CAMPAIGN_PATTERN}(?:,{CAMPAIGN_PATTERN})*+ \}}"
VALUE_PATTERN = rf"\[\{{ {PAGE_PATTERN}(?:,{PAGE_PATTERN})*+ \}} \]"


def store_key() -> Column:
    """Return the store key column: ``user_id`` cast to a string."""
    return F.col("user_id").cast("string").alias("store_key")


def serialize_entries(
    scores: DataFrame, published_at: datetime, ttl: timedelta
) -> DataFrame:
    """Serialize a score table to one entry per user, with members sorted lexicographically by id."""
    id_cols = [F.col(name).cast("string").alias(name) for name in CONTENT_KEYS]
    offer = F.struct(*id_cols, _format_fixed_point("score"))
    user_offers = scores.groupBy(store_key()).agg(
        F.sort_array(F.collect_list(offer)).alias("offers")
    )
    return user_offers.select(
        "store_key",
        _serialize_offers(F.col("offers")).alias("store_value"),
        F.lit(published_at + ttl).alias("expires_at"),
    )


def upsert_entries(
    store: DataFrame, entries: DataFrame, published_at: datetime
) -> DataFrame:
    """Upsert ``entries`` into the store, dropping existing entries expired as of ``published_at``."""
    unexpired = store.filter(
        F.isnull("expires_at") | (F.col("expires_at") > published_at)
    )
    entry = F.struct("store_value", "expires_at")
    joined = entries.select("store_key", entry.alias("new")).join(
        unexpired.select("store_key", entry.alias("old")), "store_key", "full"
    )
    return joined.withColumn("entry", F.coalesce("new", "old")).select(
        "store_key", "entry.*"
    )


def get_valid_entries(store: DataFrame) -> DataFrame:
    """Return the entries that pass format validation, with ``user_id`` parsed from the key."""
    return store.filter(_validation_error().isNull()).withColumn(
        "user_id", F.col("store_key").try_cast("long")
    )


def parse_entries(store: DataFrame) -> DataFrame:
    """Parse valid entries into one score per user and content, keeping the highest of duplicates."""
    valid_entries = get_valid_entries(store).select(
        "user_id", F.col("store_value").alias("text")
    )
    pages = _explode_members(
        repartition_by_keys(valid_entries, "user_id"), PAGE_PATTERN, "page_id"
    )
    campaigns = _explode_members(pages, CAMPAIGN_PATTERN, "campaign_id")
    offers = _explode_members(campaigns, OFFER_PATTERN, "offer_id")
    score = F.rtrim(F.substring_index("text", " ", -1), F.lit("}")).cast("double")
    return offers.groupBy("user_id", *CONTENT_KEYS).agg(F.max(score).alias("score"))


def get_invalid_entries(store: DataFrame) -> DataFrame:
    """Return the invalid entries that ``parse_entries`` skips, with the failure ``reason``."""
    return store.withColumn("reason", _validation_error()).filter(F.isnotnull("reason"))


def _format_fixed_point(col_name: str) -> Column:
    """Format a number in fixed-point notation at the published precision.

    The decimal cast is the fast path, with ``format_string`` as the fallback.
    """
    decimal_str = (
        F.col(col_name).try_cast(f"decimal(38, {SCORE_DECIMALS})").cast("string")
    )
    return F.coalesce(
        decimal_str, F.format_string(f"%.{SCORE_DECIMALS}f", col_name)
    ).alias(col_name)


def _serialize_offers(offers: Column) -> Column:
    """Serialize sorted offers, closing and opening brackets when the page or campaign changes."""

    def serialize_offer(offer: Column, index: Column) -> Column:
        previous = F.get(offers, index - 1)
        offer_parts = [
            F.lit("{"),
            offer["offer_id"],
            F.lit(": "),
            offer["score"],
            F.lit("}"),
        ]
        campaign_parts = [
            offer["campaign_id"],
            F.lit(CAMPAIGN_BRACKETS.opening),
            *offer_parts,
        ]
        page_parts = [offer["page_id"], F.lit(PAGE_BRACKETS.opening), *campaign_parts]
        is_new_page, is_new_campaign = (
            offer[key] != previous[key] for key in ("page_id", "campaign_id")
        )
        return (
            F.when(index == 0, F.concat(F.lit(VALUE_BRACKETS.opening), *page_parts))
            .when(
                is_new_page,
                F.concat(
                    F.lit(f"{CAMPAIGN_BRACKETS.closing}{PAGE_BRACKETS.closing},"),
                    *page_parts,
                ),
            )
            .when(
                is_new_campaign,
                F.concat(F.lit(f"{CAMPAIGN_BRACKETS.closing},"), *campaign_parts),
            )
            .otherwise(F.concat(F.lit(","), *offer_parts))
        )

    suffix = CAMPAIGN_BRACKETS.closing + PAGE_BRACKETS.closing + VALUE_BRACKETS.closing
    return F.concat(
        F.array_join(F.transform(offers, serialize_offer), ""), F.lit(suffix)
    )


def _explode_members(df: DataFrame, pattern: str, id_col: str) -> DataFrame:
    """Explode ``text`` into one row per ``pattern`` match, with its leading id in ``id_col``."""
    members = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    leading_id = F.ltrim(F.substring_index("text", ":", 1), F.lit("{")).cast("long")
    return df.withColumn("text", members).withColumn(id_col, leading_id)


def _validation_error() -> Column:
    key = F.col("store_key")
    value = F.col("store_value")
    long_ids = F.regexp_extract_all(value, F.lit(r"[{ ,]([0-9]{19,}+):"))
    return (
        F.when(
            ~key.rlike(rf"\A{ID_PATTERN}\z") | key.try_cast("long").isNull(),
            "foreign key",
        )
        .when(~value.rlike(rf"\A{VALUE_PATTERN}\z"), "malformed value")
        .when(
            F.exists(long_ids, lambda id_str: id_str.try_cast("long").isNull()),
            "id out of range",
        )
    )
