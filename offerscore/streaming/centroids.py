"""Incremental centroid updates between training runs, using mini-batch k-means."""

from pyspark.sql import DataFrame

from offerscore.learning.kmeans import with_member_counts
from offerscore.learning.refit import apply_mini_batch_update
from offerscore.operators.clusters import assign_nearest_cluster
from offerscore.operators.events import Activity
from offerscore.operators.model import ClusterModel
from offerscore.plans.day import ScoringDay
from offerscore.sources.inputs import SCHEMAS
from offerscore.sources.versioned import VersionedTable
from offerscore.sources.warehouse import get_training_number
from offerscore.streaming.users import ChangedUserJob

MODEL_SCHEMA = f"{SCHEMAS['cluster_model']}, members bigint"


class CentroidUpdates(ChangedUserJob):
    """Updates the model's centroids on every micro-batch and saves it for the daily runs.

    Each changed user shifts the nearest centroid towards their new profile, so the cost of a batch
    depends only on its own users. The stream keeps a model history per training run. When a newly
    trained model appears, the stream starts a new history from it and never overwrites it.
    """

    name = "centroid_updates"

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        day.prepare("model")
        self.saved = day.warehouse.model

    def refresh(self, changed_activity: Activity, batch_id: int) -> None:
        version = self.saved.latest()
        # History version n is the model before batch n, so a retry starts from the same model.
        history = self.line(version)
        if history.latest(before=batch_id + 1) is None:
            history.write(self._start(version), batch_id)
        centroids = history.read(before=batch_id + 1)
        assignments = assign_nearest_cluster(
            self.day.profiles_of(changed_activity), ClusterModel.from_weights(centroids)
        )
        history.write(apply_mini_batch_update(centroids, assignments), batch_id + 1)
        self.saved.write_move(history.read(), version)

    def read(self) -> DataFrame:
        version = self.saved.latest()
        history = self.line(version)
        return self._start(version) if history.latest() is None else history.read()

    def line(self, version: int | None) -> VersionedTable:
        """Return the stream's model history for the training run that ``version`` derives from."""
        return VersionedTable(
            self.folder / f"training={get_training_number(version)}", MODEL_SCHEMA
        )

    def _start(self, version: int | None) -> DataFrame:
        """Load a saved model and count each cluster's ``members`` among the run date's users."""
        return with_member_counts(self.day.load_model(version), self.day.profiles)
