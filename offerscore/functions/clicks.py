"""Predicates and aggregations for click and impression events."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerscore.functions.columns import all_not_null
from offerscore.functions.dates import to_microseconds
from offerscore.functions.ids import USER_OFFER_KEYS

# Event types used to compute CTR. Values must match exactly.
CLICK = "click"
IMPRESSION = "impression"
# Count columns for those event types.
COUNT_COLUMNS = ["clicks", "impressions"]
# An event that takes longer than this to reach the collector is late.
ALLOWED_LATENESS = timedelta(hours=24)


def is_click_event() -> Column:
    return F.col("event_type") == CLICK


def is_impression_event() -> Column:
    return F.col("event_type") == IMPRESSION


def is_click_or_impression() -> Column:
    return F.col("event_type").isin(CLICK, IMPRESSION)


def has_required_fields() -> Column:
    """Check that an event's user id, offer keys and event time are all non-null."""
    return all_not_null(*USER_OFFER_KEYS, "created_at")


def is_late() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("created_at") > to_microseconds(
        ALLOWED_LATENESS
    )


def count_clicks_and_impressions() -> list[Column]:
    """Aggregate events into ``clicks`` and ``impressions``."""
    return [
        F.count_if(is_click_event()).alias("clicks"),
        F.count_if(is_impression_event()).alias("impressions"),
    ]


def sum_clicks_and_impressions() -> list[Column]:
    """Aggregate ``clicks`` and ``impressions`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def has_clicks_and_impressions() -> Column:
    return (F.col("clicks") > 0) & (F.col("impressions") > 0)


def ctr() -> Column:
    """Compute click-through rate, or null without impressions. Bot traffic can push it above 1."""
    return F.try_divide("clicks", "impressions").alias("ctr")
