"""Publish updated user scores to the ad server between daily runs."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.errors import MissingInputError, SupersededRunError
from offerscore.functions.dates import ONE_DAY, utc_now
from offerscore.functions.ids import OFFER_KEYS
from offerscore.operators.events import Activity
from offerscore.operators.serving import serialize_entries
from offerscore.plans.day import ScoringDay
from offerscore.primitives.staging import checkpoint, checkpoint_with_size
from offerscore.streaming.users import ChangedUserJob


class ServingRefresh(ChangedUserJob):
    """Republishes users who gain a first profile or higher counts from events after the run date.

    Only those users' entries are upserted. Scoring uses the run date's model and affinities, so
    the stream stops once the next day has been scored.
    """

    name = "serving_refresh"

    def __init__(self, day: ScoringDay, clock: Callable[[], datetime] = utc_now):
        super().__init__(day)
        self.scorer, self.clock = day.scorer, clock
        if day.warehouse.serving_store.latest() is None:
            raise MissingInputError(
                "no scores have been published that could be refreshed"
            )
        self.tagged = checkpoint_with_size(
            day.old_tags.filter(F.isnotnull("tag")).select(*OFFER_KEYS).distinct()
        )

    def refresh(self, activity: Activity, batch_id: int) -> None:
        if self.day.warehouse.scores.has(self.day.date + ONE_DAY):
            raise SupersededRunError(
                f"the scores of {self.day.date} have been replaced"
            )
        # A user who appears new may have older events that the stream has not processed yet.
        new_users_df = activity.users.filter("only_later").join(
            self.day.profiles, "user_id", "anti"
        )
        updated_counts_df = activity.clicked.filter("any_later").join(
            self.tagged.for_join(), OFFER_KEYS
        )
        users_df = checkpoint(
            new_users_df.select("user_id")
            .union(updated_counts_df.select("user_id"))
            .distinct()
        )
        profiles = self.day.profiles_of(
            Activity(users_df, activity.clicked.join(users_df, "user_id"))
        )
        entries_df = serialize_entries(
            self.scorer.score(profiles), self.clock(), self.day.settings.ttl
        )
        self.day.warehouse.serving_store.upsert(entries_df)

    def read(self) -> DataFrame:
        return self.day.serving_store
