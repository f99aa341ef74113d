"""The cluster model: a table of centroid coordinates, plus a dense matrix if it fits in memory."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.errors import EmptyInputError
from offerscore.functions.vectors import Centroids
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import checkpoint_with_metrics
from offerscore.session import MATRIX_LIMIT

BYTES_PER_NUMBER = 8


def max_matrix_rows(spark: SparkSession, num_cols: int) -> int:
    """Return how many dense rows of ``num_cols`` values fit within the per-task matrix limit."""
    return MATRIX_LIMIT.of(spark) // (BYTES_PER_NUMBER * max(num_cols, 1))


@dataclass(frozen=True)
class ClusterModel:
    """Centroids labelled by tag, so a model stays usable when the catalog's tags change.

    ``weights`` has ``cluster_id``, ``tag`` and ``weight``. Its distinct tags are the model's
    dimensions, and a missing coordinate is 0. ``centroids`` is None if the model exceeds the
    matrix limit; the operators then work on blocks of ``weights``.
    """

    weights: DataFrame
    centroids: Centroids | None

    @classmethod
    def from_weights(cls, weights: DataFrame) -> "ClusterModel":
        """Build a model from a weights table, collecting it as a matrix only if small enough."""
        cells = weights.select("cluster_id", "tag", "weight")
        checkpointed, metrics = checkpoint_with_metrics(cells, count=F.count("*"))
        if not metrics["count"]:
            raise EmptyInputError("the cluster model has no centroids")
        may_fit = metrics["count"] <= max_matrix_rows(checkpointed.sparkSession, 1)
        return cls(checkpointed, _load(checkpointed) if may_fit else None)

    def all_weights(self) -> DataFrame:
        """Return the weights with a row for every cluster and dimension, including zeros."""
        if self.centroids is not None:
            return self.weights.sparkSession.createDataFrame(self.centroids.to_table())
        clusters, tags = (
            self.weights.select(key).distinct() for key in ("cluster_id", "tag")
        )
        return SparseMatrix(clusters, tags, self.weights).dense(weight=0.0)


def _load(weights: DataFrame) -> Centroids | None:
    table = weights.toArrow()
    ids, row_indices = np.unique(table["cluster_id"].to_numpy(), return_inverse=True)
    tags = table["tag"].unique().sort()
    if len(ids) > max_matrix_rows(weights.sparkSession, len(tags)):
        return None
    matrix = np.zeros((len(ids), len(tags)))
    matrix[row_indices, pc.index_in(table["tag"], value_set=tags).to_numpy()] = table[
        "weight"
    ].to_numpy()
    return Centroids(ids, tags, matrix)
