"""NumPy reference implementations of the library's models and estimates."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tests.support import Tables


class Matrix(NamedTuple):
    """A dense matrix with sorted row labels (``lines``) and column labels."""

    lines: list
    columns: list
    values: np.ndarray


def pivot(
    table: pa.Table, index_col: str, pivot_col: str, value_col: str | None = None
) -> Matrix:
    """Pivot a table into a zero-filled matrix, using 1 for each row if ``value_col`` is omitted."""
    (row_labels, row_indices), (col_labels, col_indices) = (
        np.unique(np.array(table[name].to_pylist(), dtype=object), return_inverse=True)
        for name in (index_col, pivot_col)
    )
    values = np.zeros((len(row_labels), len(col_labels)))
    values[row_indices, col_indices] = table[value_col].to_numpy() if value_col else 1
    return Matrix(list(row_labels), list(col_labels), values)


def profiles(tables: Tables) -> Matrix:
    return pivot(tables.expected("user_tag_matrix"), "user_id", "tag", "ctr")


def unit_tag_vectors(tables: Tables) -> Matrix:
    multi_hot = pivot(tables.expected("feed_tag_cells"), "content_id", "tag")
    return multi_hot._replace(
        values=multi_hot.values
        / np.linalg.norm(multi_hot.values, axis=1, keepdims=True)
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def cost(points: np.ndarray, centroids: np.ndarray) -> float:
    return squared_distances(points, centroids).min(axis=1).sum()


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster mean."""
    clusters = [points[labels == label] for label in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the converged centroids, the last iteration's assignments and the iteration count."""
    iterations = 0
    while True:
        assignments = squared_distances(points, centroids).argmin(axis=1)
        means = centroids.copy()
        for cluster_idx in set(assignments):
            means[cluster_idx] = points[assignments == cluster_idx].mean(axis=0)
        shift = np.linalg.norm(means - centroids, axis=1).max()
        centroids = means
        iterations = iterations + 1
        if shift <= tolerance:
            return centroids, assignments, iterations


def median_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_runs: int = 7
) -> float:
    """Return the median cost of converged k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = [rng.choice(points)]
        min_sq_dists = np.square(points - centroids[0]).sum(axis=1)
        while len(centroids) < num_clusters and min_sq_dists.any():
            centroids.append(rng.choice(points, p=min_sq_dists / min_sq_dists.sum()))
            min_sq_dists = np.minimum(
                min_sq_dists, np.square(points - centroids[-1]).sum(axis=1)
            )
        costs.append(cost(points, run_lloyd(points, np.array(centroids), 1e-9)[0]))
    return float(np.median(costs))


def auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    negatives = np.sort(scores[~is_positive])
    ranks = [
        np.searchsorted(negatives, scores[is_positive], side)
        for side in ("left", "right")
    ]
    return float(np.mean(ranks) / len(negatives))
