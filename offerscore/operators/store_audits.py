"""Audits of the serving store and of how the ad server used it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    is_click_or_impression,
    has_required_fields,
    is_impression_event,
)
from offerscore.functions.dates import to_microseconds
from offerscore.functions.ids import CONTENT_KEYS, USER_OFFER_KEYS
from offerscore.operators.attribution import ATTRIBUTION_WINDOW_MICROS, attribute_clicks
from offerscore.operators.scoring import Scorer
from offerscore.operators.serving import parse_entries, get_valid_entries, store_key
from offerscore.primitives.staging import checkpoint


def audit_coverage(events: DataFrame, store: DataFrame, now: datetime) -> DataFrame:
    """Report the entry state of every key that belongs to an active user or exists in the store."""
    active_users = events.groupBy("user_id").agg(
        F.max("created_at").alias("last_event_at")
    )
    expiry = F.col("expires_at")
    state = (
        F.when(expiry.isNull(), "no_expiry")
        .when(expiry <= now, "lapsed")
        .otherwise("live")
    )
    return (
        active_users.select(store_key(), "last_event_at")
        .join(
            store.select("store_key", state.alias("entry_state")), "store_key", "full"
        )
        .select(
            "store_key",
            F.isnotnull("last_event_at").alias("is_active"),
            F.coalesce("entry_state", F.lit("missing")).alias("entry_state"),
            "last_event_at",
        )
    )


def drift(scorer: Scorer, profiles: DataFrame, store: DataFrame) -> DataFrame:
    """Compare fresh and stored scores for each user who has both.

    Reports the number of contents kept, added and dropped, and the mean and max absolute change.
    """
    join_condition = store_key() == F.col("store_key")
    stored = parse_entries(
        store.join(profiles.select("user_id"), join_condition, "left_semi")
    )
    fresh = scorer.score_by_user(
        profiles.join(store.select("store_key"), join_condition, "left_semi")
    )
    key_cols = ["user_id", *CONTENT_KEYS]
    combined = (
        fresh.select(*key_cols, F.col("score").alias("fresh"))
        .unionByName(
            stored.withColumnRenamed("score", "stored"), allowMissingColumns=True
        )
        .groupBy(*key_cols)
        .agg(F.max("fresh").alias("fresh"), F.max("stored").alias("stored"))
    )
    abs_change = F.abs(F.col("fresh") - F.col("stored"))
    user_drift = combined.groupBy("user_id").agg(
        F.count(abs_change).alias("kept"),
        F.count_if(F.isnull("stored")).alias("added"),
        F.count_if(F.isnull("fresh")).alias("dropped"),
        F.avg(abs_change).alias("mean_abs_change"),
        F.max(abs_change).alias("max_abs_change"),
    )
    return user_drift.filter(F.col("kept") + F.least("added", "dropped") > 0)


def replay_impressions(
    events: DataFrame, store: DataFrame, ttl: timedelta
) -> DataFrame:
    """Return impressions served while an entry was live, with the stored rank and a click flag.

    Events have no page id, so each offer is assigned to the page where it ranks highest.
    """
    expiry_micros = F.unix_micros("expires_at").alias("until")
    micros_since_expiry = F.unix_micros("created_at") - F.col("until")
    # Include events after expiry: a click may occur then, and may belong to a post-expiry impression.
    events_in_window = checkpoint(
        events.filter(has_required_fields() & is_click_or_impression())
        .join(get_valid_entries(store).select("user_id", expiry_micros), "user_id")
        .filter(
            micros_since_expiry.between(
                -to_microseconds(ttl), ATTRIBUTION_WINDOW_MICROS
            )
        )
        .select("event_id", *USER_OFFER_KEYS, "event_type", "created_at", "until")
        .distinct()
    )
    page_window = Window.partitionBy("user_id", "page_id").orderBy(F.desc("score"))
    ranked = parse_entries(store).withColumn("offer_rank", F.rank().over(page_window))
    best_rank = F.min(F.struct("offer_rank", "page_id", "score")).alias("best")
    clicked = attribute_clicks(events_in_window).select(
        "impression_id", F.lit(True).alias("clicked")
    )
    return (
        events_in_window.filter(is_impression_event() & (micros_since_expiry < 0))
        .withColumnRenamed("event_id", "impression_id")
        .join(
            checkpoint(ranked.groupBy(*USER_OFFER_KEYS).agg(best_rank)),
            USER_OFFER_KEYS,
            "left",
        )
        .join(clicked.distinct(), "impression_id", "left")
        .select(
            "impression_id",
            *USER_OFFER_KEYS,
            "best.page_id",
            "best.offer_rank",
            "best.score",
            "clicked"
        )
        .fillna(False, "clicked")
    )
