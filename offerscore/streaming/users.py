"""Streaming jobs that maintain running counts per user and offer and refresh derived tables.

Counts are held in Spark's state store. As in the daily run, events are not deduplicated.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    count_clicks_and_impressions,
    is_click_event,
    is_click_or_impression,
    has_required_fields,
    is_impression_event,
    has_clicks_and_impressions,
)
from offerscore.functions.dates import ONE_DAY, event_month_range, since
from offerscore.functions.ids import OFFER_KEYS, USER_OFFER_KEYS
from offerscore.operators.clusters import assign_nearest_cluster
from offerscore.operators.events import Activity, clicked_ctr
from offerscore.operators.facts import tag_totals
from offerscore.operators.ranking import get_top_content
from offerscore.plans.day import ScoringDay
from offerscore.sources.versioned import STREAM_TIERS, KeyedTable
from offerscore.sources.warehouse import COUNTS_SCHEMA, USER_OFFER_COUNTS_SCHEMA
from offerscore.streaming.job import StreamingJob

# Schema of the CSV-encoded key that each user's events are counted by.
EVENT_KEY_SCHEMA = (
    "campaign_id bigint, offer_id bigint, event_type string, is_later boolean"
)
# Spark's frequent-items sketch grows on demand and is exact for up to this many distinct keys.
MAX_EVENT_KEYS = 1_000_000


class UserOfferCtr(StreamingJob):
    """Maintains the all-time CTR of each user-offer pair with both impressions and clicks."""

    name = "user_offer_ctr"
    is_stateful = True

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        schema = f"{USER_OFFER_COUNTS_SCHEMA}, ctr double, last_click_at timestamp"
        self.rates = KeyedTable(
            self.folder / "rates", schema, USER_OFFER_KEYS, STREAM_TIERS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        last_click = F.max(F.when(is_click_event(), F.col("created_at"))).alias(
            "last_click_at"
        )
        return (
            stream_df.filter(has_required_fields() & is_click_or_impression())
            .groupBy(*USER_OFFER_KEYS)
            .agg(*count_clicks_and_impressions(), last_click)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.upsert(clicked_ctr(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.rates.read()


class ChangedUserJob(StreamingJob):
    """Base class for jobs that recompute results only for users with an event in the batch.

    Events are counted from the start of the run date's month with no upper bound, so each run
    date has its own state and tables. All of a user's counts form a single state store value, so
    a batch carries its users' full activity and needs no table lookup. Map-side aggregation
    combines the rows of a skewed user ID before the shuffle.
    """

    is_stateful = True

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        self.folder = self.folder / f"run_date={day.date}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_after_run_date = since("created_at", self.day.date + ONE_DAY)
        event_key = F.when(
            is_click_or_impression(),
            F.concat_ws(",", *OFFER_KEYS, "event_type", is_after_run_date),
        )
        return (
            stream_df.filter(
                has_required_fields()
                & since("created_at", event_month_range(self.day.date).first)
            )
            .withColumn("kind", F.coalesce(event_key, F.lit("")))
            .groupBy("user_id")
            .agg(
                F.expr(f"approx_top_k(kind, {MAX_EVENT_KEYS}, {MAX_EVENT_KEYS})").alias(
                    "kinds"
                ),
                F.count("*").alias("events"),
                F.bool_and(is_after_run_date).alias("only_later"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sketch_total = F.aggregate(
            "kinds.count", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        exactness_check = F.assert_true(
            sketch_total == F.col("events"), "a user has too many kinds of events"
        )
        counts_df = (
            batch_df.filter(exactness_check.isNull())
            .select("user_id", F.inline("kinds"))
            .withColumn("kind", F.from_csv("item", EVENT_KEY_SCHEMA))
            .select("user_id", "count", "kind.*")
            .groupBy(*USER_OFFER_KEYS)
            .agg(
                F.sum(F.when(is_click_event(), F.col("count"))).alias("clicks"),
                F.sum(F.when(is_impression_event(), F.col("count"))).alias(
                    "impressions"
                ),
                F.bool_or("is_later").alias("any_later"),
            )
        )
        users_df = batch_df.select("user_id", "only_later")
        self.refresh(
            Activity(users_df, counts_df.filter(has_clicks_and_impressions())), batch_id
        )

    @abstractmethod
    def refresh(self, activity: Activity, batch_id: int) -> None:
        """Recompute and write results from the changed users' cumulative activity.

        ``only_later`` (per user) and ``any_later`` (per count) refer to events after the run date.
        """


class UserTagCtr(ChangedUserJob):
    """Maintains each user's CTR per raw tag of the run date's historical content."""

    name = "user_tag_ctr"

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        schema = f"user_id bigint, tag string, {COUNTS_SCHEMA}, ctr double"
        self.rates = KeyedTable(
            self.folder / "rates", schema, ["user_id", "tag"], STREAM_TIERS
        )

    def refresh(self, activity: Activity, batch_id: int) -> None:
        totals_df = tag_totals(activity.clicked, self.day.past_contents)
        self.rates.upsert(totals_df.filter(F.isnotnull("tag")), batch_id)

    def read(self) -> DataFrame:
        return self.rates.read()


class UserRescoring(ChangedUserJob):
    """Maintains each user's cluster and top content using the run date's model and affinities."""

    name = "user_rescoring"

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        self.scorer = day.scorer
        schema = "user_id bigint, cluster_id bigint, best_content string, score double"
        self.users = KeyedTable(
            self.folder / "users", schema, ["user_id"], STREAM_TIERS
        )

    def refresh(self, activity: Activity, batch_id: int) -> None:
        assignments_df = assign_nearest_cluster(
            self.day.profiles_of(activity), self.scorer.model
        ).drop("distance")
        top_content_df = get_top_content(self.scorer, assignments_df)
        self.users.upsert(
            top_content_df.withColumnRenamed("content_id", "best_content"), batch_id
        )

    def read(self) -> DataFrame:
        return self.users.read()
