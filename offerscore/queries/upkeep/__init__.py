"""Backfill and incremental queries. Each one first writes the initial state that its job needs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.dates import ONE_DAY, since
from offerscore.plans import jobs, upkeep
from offerscore.queries.context import RUN_DATE, create_scoring_day

# Arrival dates on which the second and third event loads start.
LOAD_STARTS = (date(2024, 1, 10), date(2024, 1, 21))
MERGE_DATE = date(2024, 1, 22)


def catalog_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every available day of the feed into the snapshot history and return the result."""
    day = create_scoring_day(spark, source_dir)
    upkeep.backfill_catalog(day)
    return day.warehouse.snapshots.read_days()


def user_tag_ctr_backfill(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill user-tag CTR for a week of run dates, each with its own month window and catalog."""
    day = create_scoring_day(spark, source_dir, run_date)
    upkeep.backfill_tag_ctr(day)
    return day.warehouse.tag_ctr_history.read_days()


def append_newcomer_scores(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append scores for users who are new in the week after a run and return the appended rows."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.score_users(day)
    return upkeep.append_newcomers(day)


def daily_counts_merge(
    spark: SparkSession, source_dir: str, load_starts: Sequence[date] = LOAD_STARTS
) -> DataFrame:
    """Merge the event log incrementally; return clicks and impressions per day, user and offer."""
    day = create_scoring_day(spark, source_dir)
    remaining_events = day.sources.read("ad_events")
    for load_id, next_start in enumerate(load_starts):
        in_later_load = since("received_at", next_start)
        upkeep.merge_load(
            day.warehouse, remaining_events.filter(~in_later_load), load_id
        )
        remaining_events = remaining_events.filter(in_later_load)
    upkeep.merge_load(day.warehouse, remaining_events, len(load_starts))
    return day.warehouse.daily_counts.read_days()


def ctr_window_rollforward(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll the monthly CTR window from the previous day to the run date and return the changes."""
    day = create_scoring_day(spark, source_dir, run_date)
    upkeep.roll_ctr_window(day.on(run_date - ONE_DAY))
    return upkeep.roll_ctr_window(day)


def similarity_merge(
    spark: SparkSession, source_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Update stored similarities from the previous day to the run date and return the changes."""
    day = create_scoring_day(spark, source_dir, run_date)
    upkeep.ingest_all_responses(day)
    upkeep.merge_similarities(day.on(run_date - ONE_DAY))
    return upkeep.merge_similarities(day)
