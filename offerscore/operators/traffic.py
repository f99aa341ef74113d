"""Event log reports: offer performance and data quality issues that could distort scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    CLICK,
    COUNT_COLUMNS,
    IMPRESSION,
    count_clicks_and_impressions,
    ctr,
    is_click_or_impression,
    has_required_fields,
    is_late,
    has_clicks_and_impressions,
    sum_clicks_and_impressions,
)
from offerscore.functions.dates import utc_day
from offerscore.functions.ids import OFFER_KEYS
from offerscore.functions.tags import standard_tag
from offerscore.primitives.staging import checkpoint, checkpoint_with_size

# A user with this many times the median number of events is probably a shared id.
HEAVY_USER_FACTOR = 20


def grain(*level_names: str) -> Column:
    """Label each rollup row with its grain, given level names from finest to grand total."""
    return F.array(*map(F.lit, level_names))[F.bit_count(F.grouping_id())].alias(
        "grain"
    )


def ctr_rollup(events: DataFrame) -> DataFrame:
    """Roll up clicks, impressions, distinct users and CTR by campaign, offer and day."""
    rollup_cols = [*OFFER_KEYS, "event_date"]
    user_counts = (
        events.filter(is_click_or_impression())
        .groupBy(*OFFER_KEYS, utc_day("created_at").alias("event_date"), "user_id")
        .agg(*count_clicks_and_impressions())
    )
    totals = user_counts.rollup(*rollup_cols).agg(
        grain("day", "offer", "campaign", "total"),
        *sum_clicks_and_impressions(),
        F.count_distinct("user_id").alias("users"),
    )
    return totals.select("grain", *rollup_cols, "clicks", "impressions", "users", ctr())


def ctr_bias_by_tag(event_counts: DataFrame, tags: DataFrame) -> DataFrame:
    """Compare each standardized tag's overall CTR with its CTR on clicked offers, which profiles use."""
    offer_tags = tags.filter(F.isnotnull("tag")).select(
        *OFFER_KEYS, standard_tag("tag").alias("tag")
    )
    offer_counts = event_counts.groupBy(
        *OFFER_KEYS, has_clicks_and_impressions().alias("was_clicked")
    ).agg(*sum_clicks_and_impressions())
    clicked_sums = [
        F.sum(F.when(F.col("was_clicked"), F.col(name))) for name in COUNT_COLUMNS
    ]
    return (
        offer_tags.distinct()
        .join(offer_counts, OFFER_KEYS, "left")
        .groupBy("tag")
        .agg(
            *sum_clicks_and_impressions(),
            F.try_divide(*clicked_sums).alias("clicked_ctr"),
        )
        .fillna(0, COUNT_COLUMNS)
        .select("tag", "clicks", "impressions", ctr().alias("plain_ctr"), "clicked_ctr")
    )


def quality_by_day(events: DataFrame) -> DataFrame:
    """Count total rows, duplicates and failures of each data quality check by received date."""
    event_type = F.col("event_type")
    checks = {
        "incomplete": ~has_required_fields(),
        "untyped": event_type.isNull() | (event_type == ""),
        "misspelt": ~is_click_or_impression()
        & F.lower(F.trim(event_type)).isin(CLICK, IMPRESSION),
        "late": is_late(),
        "ahead": F.col("created_at") > F.col("received_at"),
    }
    # Duplicates of an event fail the same checks. Pack the flags into a bitmask to reduce shuffle size.
    bitmask = sum(
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(checks.values())
    )
    deduplicated = events.groupBy(
        utc_day("received_at").alias("received_date"),
        "event_id",
        bitmask.alias("faults"),
    ).agg(F.count("*").alias("copies"))
    occurrences = F.col("copies")
    return deduplicated.groupBy("received_date").agg(
        F.sum(occurrences).alias("row_count"),
        F.sum(occurrences - 1).alias("repeats"),
        *[
            F.sum(occurrences * F.getbit("faults", F.lit(bit))).alias(name)
            for bit, name in enumerate(checks)
        ],
    )


def uncatalogued_traffic(
    events: DataFrame, past_catalog: DataFrame, live_catalog: DataFrame
) -> DataFrame:
    """Aggregate traffic for offers missing from all past snapshots, flagging those that are live."""
    known_offers = checkpoint_with_size(past_catalog.select(*OFFER_KEYS).distinct())
    live_offers = checkpoint_with_size(
        live_catalog.select(*OFFER_KEYS, F.lit(True).alias("is_new")).distinct()
    )
    return (
        events.join(known_offers.for_join(), OFFER_KEYS, "left_anti")
        .groupBy(*OFFER_KEYS)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
            *count_clicks_and_impressions(),
        )
        .join(live_offers.for_join(), OFFER_KEYS, "left")
        .fillna(False, ["is_new"])
    )


def find_suspicious_users(events: DataFrame) -> DataFrame:
    """Find users with far more events than the median, or with more clicks than impressions."""
    event_count = F.col("event_count")
    user_counts = checkpoint(
        events.groupBy("user_id").agg(
            F.count("*").alias("event_count"), *count_clicks_and_impressions()
        )
    )
    # Compute the exact median from a histogram: n events yield at most sqrt(2n) distinct counts.
    histogram = user_counts.groupBy("event_count").agg(F.count("*").alias("users"))
    median, total = histogram.agg(
        F.percentile(event_count, 0.5, F.col("users")),
        F.sum(event_count * F.col("users")),
    ).first()
    flagged = user_counts.withColumns(
        {
            "event_share": event_count / F.lit(total),
            "is_heavy": event_count >= F.lit(median) * HEAVY_USER_FACTOR,
            "is_overclicking": F.col("clicks") > F.col("impressions"),
        }
    )
    return flagged.filter(F.col("is_heavy") | F.col("is_overclicking"))
