"""Assign users to their nearest clusters and compute distances to the model's centroids.

The operators take DataFrames with a ``profile`` column and pass the other columns through.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.vectors import smallest
from offerscore.operators.model import ClusterModel
from offerscore.operators.products import RESULT_COLUMN, CentroidProduct
from offerscore.primitives.staging import checkpoint

CLUSTER_DISTANCE_TYPE = "struct<distance: double, cluster_id: bigint>"


def assign_nearest_cluster(profiles: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the ``cluster_id`` and Euclidean ``distance`` of the nearest centroid.

    Ties are broken by the lowest id. Tags that are not in the model are ignored.
    """
    with_nearest = CentroidProduct(model).apply(
        profiles,
        profiles.columns,
        lambda dists: dists.listed(
            dists.squared.argmin(axis=1, keepdims=True)
        ).flatten(),
        CLUSTER_DISTANCE_TYPE,
        F.array_min,
    )
    return with_nearest.select(
        *profiles.columns, f"{RESULT_COLUMN}.cluster_id", f"{RESULT_COLUMN}.distance"
    )


def nearest_clusters(profiles: DataFrame, model: ClusterModel, k: int) -> DataFrame:
    """Add the ``cluster_ids`` of the ``k`` nearest centroids, ordered by ascending distance."""
    with_nearest = CentroidProduct(model).apply(
        profiles,
        profiles.columns,
        lambda dists: dists.listed(smallest(dists.squared, k)),
        f"array<{CLUSTER_DISTANCE_TYPE}>",
        lambda partials: F.slice(F.sort_array(F.flatten(partials)), 1, k),
    )
    return with_nearest.select(
        *profiles.columns, F.col(RESULT_COLUMN)["cluster_id"].alias("cluster_ids")
    )


def distances(profiles: DataFrame, model: ClusterModel) -> DataFrame:
    """Return one row per user and cluster with the ``distance`` and inverse-distance ``weight``.

    The weight is 0 when the distance is exactly 0.
    """
    passthrough_cols = [name for name in profiles.columns if name != "profile"]
    distance_arrays = CentroidProduct(model).apply(
        profiles,
        passthrough_cols,
        lambda dists: dists.listed(np.indices(dists.squared.shape)[1]),
        f"array<{CLUSTER_DISTANCE_TYPE}>",
        combine=None,
    )
    weight = F.coalesce(F.try_divide(F.lit(1.0), "distance"), F.lit(0.0)).alias(
        "weight"
    )
    exploded = distance_arrays.select(*passthrough_cols, F.inline_outer(RESULT_COLUMN))
    return exploded.select(*passthrough_cols, "cluster_id", "distance", weight)


@dataclass(frozen=True)
class ClusterSums:
    """Sufficient statistics for cluster means and variances.

    ``sizes`` holds the ``members`` count of each non-empty cluster. ``cells`` holds, per cluster and
    tag, the number of ``engaged_users`` with a CTR above 0, the sum of their CTRs (``total``) and
    the sum of their squared CTRs (``squares``).
    """

    sizes: DataFrame
    cells: DataFrame

    @classmethod
    def of(cls, assignments: DataFrame) -> "ClusterSums":
        """Aggregate profiles by ``cluster_id`` in a single pass."""
        # Append a null-tag sentinel entry so that the same aggregation counts cluster members.
        entries = F.array_append(F.map_entries("profile"), F.lit(None))
        sums = checkpoint(
            assignments.select("cluster_id", F.inline(entries).alias("tag", "ctr"))
            .groupBy("cluster_id", "tag")
            .agg(
                F.count("*").alias("engaged_users"),
                F.sum("ctr").alias("total"),
                F.sum(F.col("ctr") * F.col("ctr")).alias("squares"),
            )
        )
        members = F.col("engaged_users").alias("members")
        sizes = sums.filter(F.isnull("tag")).select("cluster_id", members)
        return cls(sizes, sums.filter(F.isnotnull("tag")))

    def beside(self, weights: DataFrame) -> DataFrame:
        """Join each cluster's ``members`` and per-tag ``total`` onto the model weights."""
        return (
            weights.join(self.sizes, "cluster_id", "left")
            .join(
                self.cells.select("cluster_id", "tag", "total"),
                ["cluster_id", "tag"],
                "left",
            )
            .fillna(0, ["members", "total"])
        )
