"""Derive contents and their tags from the daily catalog snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscore.functions.columns import all_not_null
from offerscore.functions.dates import CATALOG_HISTORY_DAYS, DateRange
from offerscore.functions.ids import CONTENT_KEYS, content_id
from offerscore.functions.tags import collect_tag_set, standard_tag
from offerscore.primitives.ordering import add_row_index
from offerscore.primitives.staging import checkpoint, checkpoint_with_size


def overwrite_snapshot_days(stored: DataFrame, ingested: DataFrame) -> DataFrame:
    """Merge ingested snapshots into the history, replacing stored rows for the same dates."""
    ingested = checkpoint(ingested)
    ingested_dates = checkpoint_with_size(ingested.select("snapshot_date").distinct())
    return stored.join(
        ingested_dates.for_join(), "snapshot_date", "left_anti"
    ).unionByName(ingested)


def get_earliest_versions(snapshots: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per content with its earliest tags, listing date range and days listed.

    Ties on the first date are broken by the smallest tag list, so row order never matters.
    """
    return snapshots.groupBy(*per, *CONTENT_KEYS).agg(
        F.min(F.struct("snapshot_date", "offer_tags"))["offer_tags"].alias(
            "offer_tags"
        ),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.size(F.collect_set("snapshot_date")).cast("long").alias("days_listed"),
    )


def past_contents_by_date(snapshots: DataFrame, run_dates: DateRange) -> DataFrame:
    """For each ``exec_date`` in the range, return the earliest versions in its lookback window."""
    first_run_date = F.greatest(F.date_add("snapshot_date", 1), F.lit(run_dates.first))
    last_run_date = F.least(
        F.date_add("snapshot_date", CATALOG_HISTORY_DAYS), F.lit(run_dates.last)
    )
    in_lookback = snapshots.filter(first_run_date <= last_run_date)
    with_exec_date = in_lookback.withColumn(
        "exec_date", F.explode(F.sequence(first_run_date, last_run_date))
    )
    return get_earliest_versions(with_exec_date, per=["exec_date"])


def explode_content_tags(contents: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Explode ``offer_tags`` into one row per raw tag. A null or empty list yields one null tag."""
    return contents.select(
        *per, *CONTENT_KEYS, F.explode_outer("offer_tags").alias("tag")
    )


def tag_sets(listings: DataFrame) -> DataFrame:
    """Return each tagged ``content_id`` with the sorted set of all its standardized ``tags``."""
    # Deduplicate first: contents are relisted daily, usually unchanged.
    tag_lists = (
        listings.filter(all_not_null(*CONTENT_KEYS))
        .select(*CONTENT_KEYS, "offer_tags")
        .distinct()
    )
    content_tags = explode_content_tags(tag_lists).filter(F.isnotnull("tag"))
    per_content = content_tags.groupBy(*CONTENT_KEYS).agg(
        collect_tag_set("tag").alias("tags")
    )
    return per_content.select(content_id(), "tags")


def count_tag_spellings(contents: DataFrame) -> DataFrame:
    """Return each raw tag with its standard form, usage count and that form's spelling count."""
    tags = contents.select(F.explode_outer("offer_tags").alias("tag")).filter(
        F.isnotnull("tag")
    )
    tag_counts = checkpoint(
        tags.groupBy("tag")
        .agg(F.count("*").alias("uses"))
        .withColumn("standard_tag", standard_tag("tag"))
    )
    spelling_counts = checkpoint_with_size(
        tag_counts.groupBy("standard_tag").agg(F.count("*").alias("spellings"))
    )
    return tag_counts.join(spelling_counts.for_join(), "standard_tag").select(
        "tag", "standard_tag", "uses", "spellings"
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots where a content has the same standard tags.

    A version ends when the content is missing from a snapshot, but not on a day with no snapshot.
    """
    daily_tags = checkpoint(
        explode_content_tags(snapshots, per=["snapshot_date"])
        .groupBy(*CONTENT_KEYS, "snapshot_date")
        .agg(collect_tag_set("tag").alias("tags"))
    )
    date_index = add_row_index(
        daily_tags.select("snapshot_date").distinct(), "day", ["snapshot_date"]
    )
    window = Window.partitionBy(*CONTENT_KEYS).orderBy("day")
    is_same_version = (F.lag("day").over(window) == F.col("day") - 1) & (
        F.lag("tags").over(window) == F.col("tags")
    )
    return (
        daily_tags.join(date_index.for_join(), "snapshot_date")
        .withColumn("starts", ~is_same_version.eqNullSafe(True))
        .withColumn("version_number", F.count_if("starts").over(window).cast("int"))
        .groupBy(*CONTENT_KEYS, "version_number")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.min("tags").alias("tags"),
            (F.max("day") == date_index.count - 1).alias("is_current"),
        )
    )
