"""Queries on the state of the serving store before a run publishes its scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.operators import store_audits
from offerscore.operators.serving import get_invalid_entries, parse_entries
from offerscore.queries.context import RUN_DATE, create_scoring_day


def serving_store_parse(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse serving store entries into score rows and quarantine the invalid ones."""
    day = create_scoring_day(spark, source_dir, run_date)
    day.warehouse.serving_quarantine.write(
        get_invalid_entries(day.serving_store), run_date
    )
    return parse_entries(day.serving_store)


def serving_coverage_audit(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report active users with no usable entry, and expired, non-expiring or orphaned entries."""
    day = create_scoring_day(spark, source_dir, run_date)
    return store_audits.audit_coverage(day.events, day.serving_store, day.published_at)


def score_drift(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the drift between each user's new scores and those in the serving store."""
    day = create_scoring_day(spark, source_dir, run_date)
    return store_audits.drift(day.scorer, day.profiles, day.serving_store)


def serving_log_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match impressions to the entry valid at event time to report the ranks shown and clicked."""
    day = create_scoring_day(spark, source_dir)
    return store_audits.replay_impressions(
        day.sources.read("ad_events"), day.serving_store, day.settings.ttl
    )
