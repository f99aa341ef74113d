"""Refit k-means from a model's existing centroids, so that cluster ids stay stable.

Spark ML's k-means supports neither initial centroids nor storing centroids in blocks, so the
iterations are implemented here.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.vectors import Centroids, Neighbourhood
from offerscore.learning.parameters import MAX_ITERATIONS, TOLERANCE
from offerscore.operators.clusters import ClusterSums, assign_nearest_cluster
from offerscore.operators.model import ClusterModel
from offerscore.primitives.staging import checkpoint, checkpoint_with_metrics

# Target number of distinct profiles per task. Fewer do not justify an extra task per iteration.
TASK_PROFILES = 2**13


class RefitResult(NamedTuple):
    """The refitted model, its ``weights`` with final ``members`` counts, and the iterations run."""

    model: ClusterModel
    weights: DataFrame
    rounds: int


def refine_centroids(profiles: DataFrame, model: ClusterModel) -> RefitResult:
    """Run Lloyd's algorithm from the model's centroids until convergence or ``MAX_ITERATIONS``.

    The centroid of an empty cluster is left unchanged.
    """
    if model.centroids is None:
        return _refine_table(profiles, model.all_weights())
    spark = profiles.sparkSession
    centroids = model.centroids
    iterations = 0
    max_shift = np.inf
    neighbourhoods = _group_profiles_by_centroid(profiles, model)
    while max_shift > TOLERANCE and iterations < MAX_ITERATIONS:
        totals = _sum_member_profiles(neighbourhoods, centroids)
        sums = totals[:, :-1]
        counts = totals[:, -1:].astype(np.int64)
        means = np.divide(sums, counts, out=centroids.points.copy(), where=counts > 0)
        max_shift = np.linalg.norm(means - centroids.points, axis=1).max()
        centroids = centroids._replace(points=means)
        iterations = iterations + 1
    table = centroids.to_table().append_column(
        "members", [counts.repeat(len(centroids.tags))]
    )
    weights = spark.createDataFrame(table)
    return RefitResult(
        ClusterModel(weights.drop("members"), centroids), weights, iterations
    )


def apply_mini_batch_update(weights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply one mini-batch k-means update (Sculley, WWW 2010) to a model's centroid weights.

    Each centroid becomes the mean of its assigned profiles and its previous value, the latter
    weighted by ``members`` plus one. ``members`` is not updated, so old profiles decay at the rate
    that new ones arrive.
    """
    prior_count = F.col("settled") + 1
    new_weight = (F.col("weight") * prior_count + F.col("total")) / (
        prior_count + F.col("members")
    )
    sums = ClusterSums.of(assignments).beside(
        weights.withColumnRenamed("members", "settled")
    )
    members = F.col("settled").alias("members")
    return sums.select("cluster_id", "tag", new_weight.alias("weight"), members)


def _group_profiles_by_centroid(profiles: DataFrame, model: ClusterModel) -> DataFrame:
    """Pack distinct profiles and user counts into neighbourhoods by nearest centroid and distance.

    Uses at most one partition per core, because the fit runs many short iterations.
    """
    centroids = model.centroids
    num_cores = profiles.sparkSession.sparkContext.defaultParallelism

    def pack_neighbourhoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [
                neighbourhood.to_row()
                for neighbourhood in centroids.neighbourhoods(batch)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    user_counts = profiles.groupBy(F.map_entries("profile").alias("entries")).count()
    distinct = user_counts.select(F.map_from_entries("entries"), "count").toDF(
        "profile", "users"
    )
    assignments, metrics = checkpoint_with_metrics(
        assign_nearest_cluster(distinct, model), count=F.count("*")
    )
    num_tasks = min(num_cores, ceil(metrics["count"] / TASK_PROFILES))
    sort_cols = ["cluster_id", "distance"]
    partitioned = assignments.repartitionByRange(
        max(num_tasks, 1), *sort_cols, F.hash(F.map_entries("profile"))
    )
    return checkpoint(
        partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
            pack_neighbourhoods, Neighbourhood.SCHEMA
        )
    )


def _sum_member_profiles(neighbourhoods: DataFrame, centroids: Centroids) -> np.ndarray:
    """Return one row per centroid: the sum of its members' profiles, then the member count."""
    shape = len(centroids.ids), len(centroids.tags) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        num_tags = len(centroids.tags)
        partial_sums = centroids.member_totals(
            Neighbourhood.from_row(row, num_tags) for row in rows
        )
        indices = np.flatnonzero(partial_sums)
        yield pa.record_batch({"cell": indices, "total": partial_sums.flat[indices]})

    partials = neighbourhoods.mapInArrow(sum_partition, "cell bigint, total double")
    indices, sums = (
        column.to_numpy() for column in partials.groupBy("cell").sum("total").toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[indices] = sums
    return totals


def _refine_table(profiles: DataFrame, weights: DataFrame) -> RefitResult:
    iterations, max_shift = 0, np.inf
    while max_shift > TOLERANCE and iterations < MAX_ITERATIONS:
        prev_weights = weights.select("cluster_id", "tag", "weight")
        sums = ClusterSums.of(
            assign_nearest_cluster(profiles, ClusterModel(prev_weights, None))
        )
        mean = F.coalesce(F.try_divide("total", "members"), "weight")
        weights = checkpoint(
            sums.beside(prev_weights).withColumns(
                {"weight": mean, "step": mean - F.col("weight")}
            )
        )
        shifts = weights.groupBy("cluster_id").agg(
            F.sqrt(F.sum(F.col("step") ** 2)).alias("step")
        )
        max_shift = shifts.agg(F.max("step")).first()[0]
        iterations = iterations + 1
    weights = weights.select("cluster_id", "tag", "weight", "members")
    return RefitResult(ClusterModel(weights.drop("members"), None), weights, iterations)
