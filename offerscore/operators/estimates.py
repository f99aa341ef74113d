"""Approximate metrics from mergeable sketches, with a constant shuffle size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.dates import utc_day
from offerscore.functions.ids import CONTENT_KEYS, OFFER_KEYS
from offerscore.operators.traffic import grain

# A HyperLogLog sketch with 2**bits registers has a standard error of 1.04 / sqrt(2**bits).
REACH_BITS = 14
MONTHLY_USER_BITS = 16
# A quantile's rank error is at most the number of scores divided by this value.
QUANTILE_ACCURACY = 1_000
LONGEST_MONTH_DAYS = 31


def reach(impressions: DataFrame) -> DataFrame:
    """Count impressions and estimate distinct users per offer, per campaign and in total."""
    per_offer = impressions.groupBy(*OFFER_KEYS).agg(
        F.count("*").alias("impressions"),
        F.hll_sketch_agg("user_id", REACH_BITS).alias("users"),
    )
    totals = per_offer.rollup(*OFFER_KEYS).agg(
        grain("offer", "campaign", "total"),
        F.sum("impressions").alias("impressions"),
        _estimate_from_merged_sketches("users").alias("reach"),
    )
    return totals.select("grain", *OFFER_KEYS, "impressions", "reach")


def estimate_monthly_users(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users over the trailing month for each day with events.

    Events are aggregated into daily sketches, and only those are replicated across monthly windows.
    """
    day, run_date = F.col("day"), F.col("run_date")
    daily_sketches = events.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", MONTHLY_USER_BITS).alias("users"),
    )
    candidate_run_dates = F.sequence(day, F.date_add(day, LONGEST_MONTH_DAYS))
    return (
        daily_sketches.withColumn("run_date", F.explode(candidate_run_dates))
        .filter(day > F.add_months(run_date, -1))
        .groupBy(run_date)
        .agg(
            F.sum("events").alias("event_count"),
            _estimate_from_merged_sketches("users").alias("users"),
            F.bool_or(day == run_date).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
    )


def estimate_score_percentiles(
    scores: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of user scores for each content."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = scores.groupBy(*CONTENT_KEYS).agg(
        F.count("*").alias("users"),
        F.percentile_approx("score", quantiles, QUANTILE_ACCURACY).alias("cutoff"),
    )
    percentile_rows = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "cutoff")
    )
    return summary.select(*CONTENT_KEYS, "users", percentile_rows).select(
        *CONTENT_KEYS, "percentile", "users", "cutoff"
    )


def _estimate_from_merged_sketches(sketch_col: str) -> Column:
    """Merge sketches into one estimate that is independent of input partitioning.

    The estimate of a sketch that was never merged depends on insertion order. Merging the result
    with itself forces the estimate to use only the registers.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
