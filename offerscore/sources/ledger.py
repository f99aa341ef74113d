"""An event table that deduplicates on write, no matter how late a duplicate arrives."""

from collections.abc import Container, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.dates import SECONDS_PER_HOUR, utc_day, utc_hour
from offerscore.functions.ids import USER_OFFER_KEYS
from offerscore.primitives.timeline import time_bucket_start
from offerscore.sources.folders import Folder, empty_table

SCHEMA = (
    "event_id bigint, user_id bigint, campaign_id bigint, offer_id bigint, event_type string,"
    " created_at timestamp, received_at timestamp, event_date date, load bigint"
)


class EventLedger:
    """Valid events, partitioned by ``event_date`` and by the ``load`` that first ingested them.

    Duplicates have identical timestamps, so a load is only compared with stored events from the
    same event dates and arrival hours. Deduplication cost therefore stays constant as the history
    grows, and no in-memory state is needed.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def admit(self, events: DataFrame, load_id: int) -> set[date]:
        """Write the events not already ingested by another load and return their event dates.

        Idempotent: rerunning a load overwrites its own files with the same rows.
        """
        projected = events.select(
            "event_id", *USER_OFFER_KEYS, "event_type", "created_at", "received_at"
        )
        dated_events = projected.withColumn("event_date", utc_day("created_at"))
        new_events = dated_events.distinct()
        if self.folder.exists():
            existing = self._possible_copies(dated_events).filter(
                F.col("load") != load_id
            )
            new_events = new_events.join(
                existing.select("event_id"), "event_id", "left_anti"
            )
        output_df = new_events.withColumn("load", F.lit(load_id))
        return set(self.folder.replace_partitions(output_df, "event_date", "load"))

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read the events for the given dates (default: all)."""
        dates = map(date.fromisoformat, self.folder.partition_values("event_date"))
        return self._read(
            [self._day(day) for day in dates if days is None or day in days]
        )

    def read_load(self, days: Iterable[date], load_id: int) -> DataFrame:
        """Read the events ingested by a load, given the dates that ``admit`` returned for it."""
        return self._read([self._day(day) / f"load={load_id}" for day in days])

    def read_around(self, events: DataFrame, bucket_micros: int) -> DataFrame:
        """Read stored events in the same time buckets as ``events`` or in adjacent buckets."""
        bucket = time_bucket_start(F.unix_micros("created_at"), bucket_micros)
        event_buckets = events.agg(F.collect_set(bucket)).first()[0]
        buckets = sorted(
            {
                start + offset
                for start in event_buckets
                for offset in (-bucket_micros, 0, bucket_micros)
            }
        )
        if not buckets:
            return self._read([])
        bounds = [
            datetime.fromtimestamp(ts / 1e6, UTC)
            for start in buckets
            for ts in (start, start + bucket_micros)
        ]
        in_range = F.col("created_at").between(bounds[0], bounds[-1])
        return self.read({bound.date() for bound in bounds}).filter(
            in_range & bucket.isin(buckets)
        )

    def _day(self, day: date) -> Folder:
        return self.folder / f"event_date={day}"

    def _read(self, folders: list[Folder]) -> DataFrame:
        if not folders:
            return empty_table(self.folder.spark, SCHEMA)
        reader = self.folder.spark.read.schema(SCHEMA).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[folder.path for folder in folders])

    def _possible_copies(self, events: DataFrame) -> DataFrame:
        hour = F.unix_seconds(utc_hour("received_at"))
        days, hours = events.agg(
            F.collect_set("event_date"), F.collect_set(hour)
        ).first()
        # The range predicate is pushed down to skip Parquet files; the rest is filtered by hour.
        bounds = min(hours, default=0), max(hours, default=0) + SECONDS_PER_HOUR
        in_range = F.col("received_at").between(
            *[F.timestamp_seconds(F.lit(ts)) for ts in bounds]
        )
        return self.read(set(days)).filter(in_range & hour.isin(hours))
