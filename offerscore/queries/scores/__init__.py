"""Score queries: affinity, explanations, ranking and offline evaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.clicks import is_impression_event
from offerscore.functions.ids import OFFER_KEYS, parse_content_id
from offerscore.operators import estimates, evaluation, ranking
from offerscore.operators.affinity import (
    affinity_by_tags,
    build_affinity_table,
    find_zero_score_contents,
    forecast_click_ratios,
)
from offerscore.operators.catalog import tag_sets
from offerscore.operators.events import count_user_offer_events
from offerscore.primitives.staging import checkpoint
from offerscore.queries.context import RUN_DATE, read_feed_tag_sets, create_scoring_day


def cluster_affinity(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each cluster's affinity for live contents from its CTR on past contents."""
    day = create_scoring_day(spark, source_dir, run_date)
    clusters = day.assignments.select("cluster_id").distinct()
    affinity = build_affinity_table(day.scored_contents, clusters, day.affinity)
    return affinity.withColumnRenamed("content_id", "new_content")


def booked_offer_affinity(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast each feed content's CTR per cluster before it goes live."""
    day = create_scoring_day(spark, source_dir, run_date)
    clusters = day.assignments.select("cluster_id").distinct()
    feed_contents = read_feed_tag_sets(spark, source_dir)
    return forecast_click_ratios(
        feed_contents, tag_sets(day.past_contents.rows), clusters, day.cluster_ratios
    )


def unscorable_live_offers(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return live contents that always score zero, with the reason; most need better tags."""
    day = create_scoring_day(spark, source_dir, run_date)
    return find_zero_score_contents(day.live_snapshot, day.tag_sets.rows, day.affinity)


def top_offers_per_page(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, count: int = 3
) -> DataFrame:
    """Return the top-scoring live offers per user and page."""
    day = create_scoring_day(spark, source_dir, run_date)
    return ranking.get_top_offers(day.scorer, day.profiles, count)


def first_place_shares(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each offer's share of the top rank per page, to detect offers that would dominate."""
    day = create_scoring_day(spark, source_dir, run_date)
    return ranking.first_place_shares(day.scorer, day.profiles)


def offer_top_audience(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, count: int = 100
) -> DataFrame:
    """Return each live content's top-scoring users, excluding those shown it this month."""
    day = create_scoring_day(spark, source_dir, run_date)
    impression_counts = count_user_offer_events(
        day.events.filter(is_impression_event())
    )
    return ranking.get_top_audiences(day.scorer, day.profiles, impression_counts, count)


def score_explanation(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, count: int = 3
) -> DataFrame:
    """Return the past contents contributing most to the score of each user's top live content."""
    day = create_scoring_day(spark, source_dir, run_date)
    return ranking.get_top_contributors(
        day.scorer, day.profiles, day.tag_sets, day.cluster_ratios, count
    )


def approx_score_cutoffs(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of the user scores for each live content."""
    day = create_scoring_day(spark, source_dir, run_date)
    return estimates.estimate_score_percentiles(
        day.scorer.score(day.profiles), percentiles
    )


def ranking_backtest(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest each user's offer ranking against their clicks in the following week."""
    day = create_scoring_day(spark, source_dir, run_date)
    return evaluation.ranking_quality(
        day.scorer, day.profiles, count_user_offer_events(day.later_events)
    )


def popularity_baseline_backtest(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the ranking backtest to a global CTR baseline to measure the lift from clustering."""
    day = create_scoring_day(spark, source_dir, run_date)
    holdout_counts = count_user_offer_events(day.later_events)
    return evaluation.compare_to_popularity_baseline(
        day.scorer, day.profiles, holdout_counts, day.events
    )


def cold_start_validation(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how well tag-based affinity predicts each cluster's CTR on cold-start offers."""
    day = create_scoring_day(spark, source_dir, run_date)
    past_contents = day.past_contents.rows
    feed_contents = read_feed_tag_sets(spark, source_dir).select(
        "*", *parse_content_id("content_id")
    )
    holdout_counts = checkpoint(count_user_offer_events(day.later_events))
    # Offers without impressions have no observed CTR to compare with the prediction.
    shown_offers = (
        holdout_counts.filter("impressions > 0").select(*OFFER_KEYS).distinct()
    )
    cold_start_offers = checkpoint(
        feed_contents.join(past_contents, OFFER_KEYS, "left_anti").join(
            shown_offers, OFFER_KEYS, "left_semi"
        )
    )
    affinity = affinity_by_tags(
        cold_start_offers, tag_sets(past_contents), day.cluster_ratios
    )
    return evaluation.cold_start_correlation(
        cold_start_offers, affinity, day.assignments, holdout_counts
    )


def score_decile_lift(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the following week's click lift by score decile."""
    day = create_scoring_day(spark, source_dir, run_date)
    return evaluation.decile_lift(
        day.scorer, day.profiles, count_user_offer_events(day.later_events)
    )


def score_auc_by_cluster(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the AUC of the scores per cluster, using the following week's clicks as labels."""
    day = create_scoring_day(spark, source_dir, run_date)
    return evaluation.auc_by_cluster(
        day.scorer, day.assignments, count_user_offer_events(day.later_events)
    )
