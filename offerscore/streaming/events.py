"""Streaming jobs that deduplicate events so that each one is counted exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    count_clicks_and_impressions,
    ctr,
    is_click_event,
    is_click_or_impression,
    has_required_fields,
    is_impression_event,
    is_late,
    sum_clicks_and_impressions,
)
from offerscore.functions.dates import utc_hour
from offerscore.functions.ids import OFFER_KEYS, USER_OFFER_KEYS
from offerscore.operators.attribution import (
    ATTRIBUTION_WINDOW_MICROS,
    impression_outcomes,
    filter_candidate_impressions,
)
from offerscore.plans.day import ScoringDay
from offerscore.primitives.changes import INSERT, UPDATE
from offerscore.primitives.staging import checkpoint
from offerscore.sources.ledger import EventLedger
from offerscore.sources.versioned import STREAM_TIERS, KeyedTable
from offerscore.sources.warehouse import COUNTS_SCHEMA, USER_OFFER_SCHEMA
from offerscore.streaming.job import StreamingJob

HOUR_SCHEMA = f"hour_start timestamp, campaign_id bigint, offer_id bigint, {COUNTS_SCHEMA}, ctr double"
OUTCOME_SCHEMA = f"impression_id bigint, {USER_OFFER_SCHEMA}, clicks bigint, first_click_at timestamp"


class EventLanding(StreamingJob):
    """Ingests events by date, including late ones; quarantines those missing required fields."""

    name = "event_landing"

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        self.events = EventLedger(self.folder / "events")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside(batch_df.filter(~has_required_fields()), batch_id)
        self.events.admit(batch_df.filter(has_required_fields()), batch_id)

    def read(self) -> DataFrame:
        events = self.events.read().withColumn("is_late", is_late())
        return events.drop("received_at", "load")


class OnTimeEventJob(StreamingJob):
    """Base class for jobs that process clicks and impressions received within the allowed delay."""

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        self.events = EventLedger(self.folder / "events")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            has_required_fields() & is_click_or_impression() & ~is_late()
        )


class HourlyOfferCtr(OnTimeEventJob):
    """Maintains each offer's clicks, impressions and CTR per UTC hour of event time."""

    name = "hourly_offer_ctr"

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        self.hours = KeyedTable(
            self.folder / "hours", HOUR_SCHEMA, ["hour_start", *OFFER_KEYS]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_dates = self.events.admit(batch_df, batch_id)
        new_counts = (
            self.events.read_load(event_dates, batch_id)
            .groupBy(utc_hour("created_at").alias("hour_start"), *OFFER_KEYS)
            .agg(*count_clicks_and_impressions())
        )
        existing_counts = self.hours.read(before=batch_id).join(
            new_counts, self.hours.key, "left_semi"
        )
        totals = (
            new_counts.unionByName(existing_counts.drop("ctr"))
            .groupBy(*self.hours.key)
            .agg(*sum_clicks_and_impressions())
        )
        self.hours.upsert(totals.withColumn("ctr", ctr()), batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


class ImpressionOutcomes(OnTimeEventJob):
    """Matches each impression to clicks in the next 30 minutes, regardless of arrival order."""

    name = "impression_outcomes"

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        self.outcomes = KeyedTable(
            self.folder / "outcomes", OUTCOME_SCHEMA, ["impression_id"], STREAM_TIERS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_dates = self.events.admit(batch_df, batch_id)
        events = self.events.read_load(event_dates, batch_id)
        is_new = F.col("load") == batch_id
        is_first_batch = self.outcomes.latest() is None
        if not is_first_batch:
            user_offer_pairs = checkpoint(events.select(*USER_OFFER_KEYS).distinct())
            window_events = self.events.read_around(events, ATTRIBUTION_WINDOW_MICROS)
            events = checkpoint(
                window_events.join(user_offer_pairs, USER_OFFER_KEYS, "left_semi")
            )
        impressions = events.filter(is_impression_event())
        clicks = events.filter(is_click_event())
        affected = impressions.filter(is_new)
        if not is_first_batch:
            existing = impressions.filter(~is_new)
            affected = affected.union(
                filter_candidate_impressions(existing, clicks.filter(is_new))
            )
        changes = affected.withColumn(
            "action", F.when(is_new, INSERT).otherwise(UPDATE)
        )
        self.outcomes.apply(impression_outcomes(changes, clicks, "action"), batch_id)

    def read(self) -> DataFrame:
        return self.outcomes.read()
