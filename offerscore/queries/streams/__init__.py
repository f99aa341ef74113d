"""Streaming queries. Each one processes all available input and returns the resulting table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.dates import ONE_DAY, following_week_range, utc_datetime
from offerscore.plans.jobs import publish_scores
from offerscore.queries.context import RUN_DATE, create_scoring_day
from offerscore.streaming.catalog import CatalogUpsert
from offerscore.streaming.centroids import CentroidUpdates
from offerscore.streaming.events import EventLanding, HourlyOfferCtr, ImpressionOutcomes
from offerscore.streaming.serving import ServingRefresh
from offerscore.streaming.users import UserOfferCtr, UserRescoring, UserTagCtr


def stream_event_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the valid, deduplicated events with their event date and a late-arrival flag."""
    return EventLanding(create_scoring_day(spark, source_dir)).catch_up()


def stream_user_offer_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return running clicks, impressions and CTR for the offers each user saw and clicked."""
    return UserOfferCtr(create_scoring_day(spark, source_dir)).catch_up()


def stream_hourly_offer_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hourly CTR per offer, including events that arrive up to a day late."""
    return HourlyOfferCtr(create_scoring_day(spark, source_dir)).catch_up()


def stream_impression_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each impression with the clicks in its 30-minute attribution window."""
    return ImpressionOutcomes(create_scoring_day(spark, source_dir)).catch_up()


def stream_catalog_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest state of each offer, even when responses arrive out of order."""
    return CatalogUpsert(create_scoring_day(spark, source_dir)).catch_up()


def stream_user_tag_ctr(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the running CTR per user and tag, using the run date's historical content tags."""
    return UserTagCtr(create_scoring_day(spark, source_dir, run_date)).catch_up()


def stream_user_rescoring(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's cluster and top-scoring content, kept up to date after the run date."""
    return UserRescoring(create_scoring_day(spark, source_dir, run_date)).catch_up()


def stream_centroid_updates(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the saved model's centroids and member counts after applying user profile changes."""
    return CentroidUpdates(create_scoring_day(spark, source_dir, run_date)).catch_up()


def stream_serving_refresh(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the serving store with changed users republished at the end of the following week."""
    day = create_scoring_day(spark, source_dir, run_date)
    publish_scores(day)
    week_end = utc_datetime(following_week_range(run_date).last + ONE_DAY)
    return ServingRefresh(day, clock=lambda: week_end).catch_up()
