"""Default run date and shared input helpers for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.dates import event_month_range
from offerscore.operators.catalog import tag_sets
from offerscore.operators.events import filter_valid_events
from offerscore.operators.feed import parse_offers, parse_responses
from offerscore.plans.day import ScoringDay, Settings
from offerscore.primitives.staging import new_scratch_dir
from offerscore.sources.inputs import SourceTables

RUN_DATE = date(2024, 1, 20)


def create_scoring_day(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, **overrides: object
) -> ScoringDay:
    """Create a ``ScoringDay`` with a scratch warehouse, passing ``overrides`` to ``Settings``."""
    return ScoringDay(
        spark, run_date, Settings(source_dir, new_scratch_dir(spark), **overrides)
    )


def read_source_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    return SourceTables(spark, source_dir).read(table_name)


def read_monthly_events(
    spark: SparkSession, source_dir: str, run_date: date
) -> DataFrame:
    """Read the valid events for the month ending on the run date."""
    return filter_valid_events(
        read_source_table(spark, source_dir, "ad_events"), event_month_range(run_date)
    )


def read_feed_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all offer listings from parseable feed responses, regardless of status or dates."""
    return parse_offers(
        parse_responses(read_source_table(spark, source_dir, "campaign_feed"))
    )


def read_feed_tag_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each tagged feed content with the normalized tags from all of its listings."""
    return tag_sets(read_feed_offers(spark, source_dir))
