"""Catalog queries: version history, tags and feed validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.errors import require_non_empty
from offerscore.operators import feed
from offerscore.operators.catalog import (
    get_earliest_versions,
    overwrite_snapshot_days,
    count_tag_spellings,
    build_version_history,
)
from offerscore.operators.similarity import build_tag_vectors, transpose
from offerscore.queries.context import (
    RUN_DATE,
    read_feed_offers,
    read_feed_tag_sets,
    create_scoring_day,
    read_source_table,
)


def catalog_dedup(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate the previous 31 days of snapshots, keeping each content's earliest version."""
    snapshots = create_scoring_day(spark, source_dir, run_date).past_snapshots
    return get_earliest_versions(
        require_non_empty(snapshots, f"the snapshots before {run_date}")
    )


def old_new_content_tags(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw tags of past and live contents, labelled 'old' and 'new' respectively."""
    day = create_scoring_day(spark, source_dir, run_date)
    old_df, new_df = (
        tags.select(
            F.lit(label).alias("content_type"), "*", F.lit(run_date).alias("exec_date")
        )
        for label, tags in [("old", day.old_tags), ("new", day.new_tags)]
    )
    return old_df.unionByName(new_df)


def catalog_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return when each content was added, retagged, paused or ended, across snapshots and feed."""
    responses = feed.parse_responses(
        read_source_table(spark, source_dir, "campaign_feed")
    )
    snapshots = read_source_table(spark, source_dir, "offer_snapshots")
    return build_version_history(
        overwrite_snapshot_days(snapshots, feed.build_live_snapshots(responses))
    )


def feed_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each landed feed response and count the records that ingestion would reject."""
    responses = feed.parse_responses(
        read_source_table(spark, source_dir, "campaign_feed")
    )
    return feed.build_validation_report(responses)


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payload, campaign and offer rejected at ingestion, with location and reason."""
    responses = feed.parse_responses(
        read_source_table(spark, source_dir, "campaign_feed")
    )
    return feed.get_rejected_records(responses).drop("fetched_at", "text")


def tag_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw tag spelling in the snapshots and feed with its normalized form."""
    snapshot_tags = read_source_table(spark, source_dir, "offer_snapshots").select(
        "offer_tags"
    )
    return count_tag_spellings(
        snapshot_tags.union(read_feed_offers(spark, source_dir).select("offer_tags"))
    )


def content_tag_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each feed content's dense index and sparse binary vector over the sorted tags."""
    return build_tag_vectors(read_feed_tag_sets(spark, source_dir))


def tag_content_transpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transpose the content-tag matrix into a sorted list of contents per tag."""
    return transpose(read_feed_tag_sets(spark, source_dir))
