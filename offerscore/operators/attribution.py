"""Attribute clicks to recent impressions of the same user and offer."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    is_click_event,
    has_required_fields,
    is_impression_event,
)
from offerscore.functions.dates import to_microseconds
from offerscore.functions.ids import USER_OFFER_KEYS
from offerscore.primitives.staging import checkpoint
from offerscore.primitives.timeline import forward_range_join, time_bucket_start

# A click can be attributed to an impression with the same timestamp or up to this much earlier.
ATTRIBUTION_WINDOW_MICROS = to_microseconds(timedelta(minutes=30))


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Match each distinct click to the latest impression within the attribution window.

    Unmatched clicks get nulls. Timestamp ties are broken by the highest impression id.
    """
    valid_events = events.filter(has_required_fields())
    columns = ["event_id", *USER_OFFER_KEYS, "created_at"]
    clicks = checkpoint(
        valid_events.filter(is_click_event()).select(*columns).distinct()
    )
    impressions = filter_candidate_impressions(
        valid_events.filter(is_impression_event()).select(*columns), clicks
    )

    # Negate timestamps and ids so that the forward join's first match is the latest impression.
    negated_time = (-F.unix_micros("created_at")).alias("at")
    probes = clicks.select("*", negated_time)
    candidates = impressions.select(
        *USER_OFFER_KEYS, negated_time, F.bitwise_not("event_id").alias("id")
    )
    matches = forward_range_join(
        probes, candidates, USER_OFFER_KEYS, ATTRIBUTION_WINDOW_MICROS
    )
    return probes.join(matches, [*USER_OFFER_KEYS, "at"], "left").select(
        F.col("event_id").alias("click_id"),
        *USER_OFFER_KEYS,
        F.bitwise_not("first.id").alias("impression_id"),
        (F.col("first.at") - F.col("at")).alias("delay_micros"),
    )


def impression_outcomes(
    impressions: DataFrame, clicks: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each impression's click count and first click time within the attribution window.

    Both inputs must be deduplicated. One click may count toward several impressions.
    ``passthrough_cols`` lists additional impression columns to include in the output.
    """
    event_time = F.unix_micros("created_at").alias("at")
    probes = impressions.select(
        "event_id", *USER_OFFER_KEYS, "created_at", event_time, *passthrough_cols
    )
    candidates = clicks.select(
        *USER_OFFER_KEYS, event_time, F.col("event_id").alias("id")
    )
    matches = forward_range_join(
        filter_candidate_impressions(probes, clicks),
        candidates,
        USER_OFFER_KEYS,
        ATTRIBUTION_WINDOW_MICROS,
    )
    return probes.join(matches, [*USER_OFFER_KEYS, "at"], "left").select(
        F.col("event_id").alias("impression_id"),
        *USER_OFFER_KEYS,
        F.coalesce("marks", F.lit(0)).alias("clicks"),
        F.timestamp_micros("first.at").alias("first_click_at"),
        *passthrough_cols,
    )


def filter_candidate_impressions(
    impressions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Keep impressions whose user and offer have a click in the same or the next time bucket.

    Most impressions have no nearby click, so this prunes them before the exact range join.
    """
    bucket = time_bucket_start(F.unix_micros("created_at"), ATTRIBUTION_WINDOW_MICROS)
    click_buckets = clicks.select(
        *USER_OFFER_KEYS,
        F.explode(F.array(bucket, bucket - ATTRIBUTION_WINDOW_MICROS)).alias("slot"),
    )
    distinct_buckets = checkpoint(click_buckets.distinct())
    candidates = impressions.withColumn("slot", bucket).join(
        distinct_buckets, [*USER_OFFER_KEYS, "slot"], "left_semi"
    )
    return candidates.select(*impressions.columns)
