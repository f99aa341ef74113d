"""Centroid initialisation for k-means.

Centroids are chosen from a weighted sample of the distinct profiles, a lightweight coreset (Bachem,
Lucic and Krause, KDD 2018). The sample size depends on the number of clusters rather than users,
and the sample stays sparse throughout, so seeding scales to many users and tags.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.vectors import SparseLines, chunks
from offerscore.learning.parameters import SEED
from offerscore.primitives.staging import checkpoint_with_metrics

# Sample size: a number of profiles per cluster, plus a fixed base.
SAMPLE_PER_CLUSTER, SAMPLE_BASE = 24, 1_024
# Number of candidates that greedy k-means++ evaluates for each centre.
SAMPLES_PER_CLUSTER = 5
# Maximum k-means iterations on the sample. Each saves an iteration over all profiles.
LOCAL_ITERATIONS = 20


def init_centroids(profiles: DataFrame, num_clusters: int) -> tuple[pa.Table, int]:
    """Return a sparse table of distinct initial centroids, and the number of centroids.

    The table has ``cluster_id``, ``tag`` and ``weight`` for each non-zero weight. There are fewer
    than ``num_clusters`` centroids only if there are fewer distinct profiles.
    """
    sample, weights = _sample_profiles(
        profiles, SAMPLE_BASE + SAMPLE_PER_CLUSTER * num_clusters
    )
    tags = sample.keys.unique()
    k = min(num_clusters, len(sample))
    points = SparseLines.of(sample, tags)
    labels = _greedy_kmeans_plus_plus(points, weights, k)
    for _ in range(LOCAL_ITERATIONS):
        new_labels = _find_nearest_centres(points, points.means(labels, weights))
        if (new_labels == labels).all() or len(set(new_labels)) < k:
            break
        labels = new_labels
    centres = points.means(labels, weights)
    columns = [centres.lines, tags.take(centres.columns), centres.values.astype(float)]
    return pa.table(columns, names=["cluster_id", "tag", "weight"]), k


def _sample_profiles(profiles: DataFrame, size: int) -> tuple[pa.MapArray, np.ndarray]:
    """Return a priority sample of distinct profiles and the number of users each represents.

    Frequent profiles and outliers, such as bots, are the most likely to be sampled.
    """
    squared_norm = F.aggregate(
        "entries", F.lit(0.0), lambda acc, entry: acc + entry["value"] ** 2
    )
    distinct = profiles.groupBy(F.map_entries("profile").alias("entries")).count()
    points, totals = checkpoint_with_metrics(
        distinct.withColumn("mass", squared_norm * F.col("count")),
        count=F.sum("count"),
        mass=F.sum("mass"),
    )
    importance = F.col("count") / totals["count"] + F.col("mass") / (
        totals["mass"] or 1.0
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("entries", F.lit(SEED)), 11) + 1
    ) / 2.0**53
    priority = (importance / uniform_draw).alias("priority")
    scored = points.select(F.map_from_entries("entries"), "count", importance, priority)
    top_rows = scored.orderBy(F.desc("priority")).limit(size + 1).toArrow()
    sample, user_counts, importances, _ = top_rows[:size].columns
    threshold = top_rows["priority"][size].as_py() if len(top_rows) > size else 0.0
    return sample.combine_chunks(), user_counts.to_numpy() * np.maximum(
        1, threshold / importances.to_numpy()
    )


def _greedy_kmeans_plus_plus(
    points: SparseLines, weights: np.ndarray, k: int
) -> np.ndarray:
    """Choose ``k`` centres with greedy k-means++ and return each point's cluster label."""
    rng = np.random.default_rng(SEED)
    squared_norms = points.line_sums(np.square(points.values))

    def squared_distances_to(index: int) -> np.ndarray:
        (centre,) = points[index : index + 1].dense()
        dot_products = points.line_sums(points.values * centre[points.columns])
        # The points are distinct, so only the centre itself may have a distance of 0.
        distances = np.maximum(
            squared_norms + squared_norms[index] - 2 * dot_products,
            np.finfo(float).eps ** 2,
        )
        distances[index] = 0
        return distances

    labels = np.zeros(len(points), np.int64)
    distances = squared_distances_to(rng.choice(len(points), p=weights / weights.sum()))
    for label in range(1, k):
        candidates = rng.choice(
            len(points),
            SAMPLES_PER_CLUSTER,
            p=weights * distances / (weights @ distances),
        )
        best = min(
            map(squared_distances_to, candidates),
            key=lambda new, old=distances: weights @ np.minimum(old, new),
        )
        labels[best < distances], distances = label, np.minimum(distances, best)
    return labels


def _find_nearest_centres(points: SparseLines, centres: SparseLines) -> np.ndarray:
    min_distances = np.full(len(points), np.inf)
    nearest = np.zeros(len(points), np.int64)
    for block in chunks(*centres.shape):
        for rows, squared_distances in points.distances(centres[block].dense()):
            is_closer = squared_distances.min(axis=1) < min_distances[rows]
            min_distances[rows][is_closer] = squared_distances.min(axis=1)[is_closer]
            nearest[rows][is_closer] = (
                block.start + squared_distances.argmin(axis=1)[is_closer]
            )
    return nearest
