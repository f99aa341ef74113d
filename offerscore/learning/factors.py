"""Latent factor model: the best low-rank approximation of the user-offer click matrix.

The leading singular vectors are computed by randomised subspace iteration (Halko, Martinsson and
Tropp, SIAM Review 2011). Multiplying by the click matrix is a join and a grouped sum, so a skewed
key (an offer or user with a third of the clicks) is aggregated map-side, whereas alternating least
squares would hold all of its clicks in one block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.columns import nested_literal
from offerscore.functions.ids import OFFER_KEYS, USER_OFFER_KEYS
from offerscore.functions.vectors import to_list_array
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)

# Extra dimensions beyond the requested rank, which speed up convergence of the leading ones.
OVERSAMPLING_DIMS = 8
# Stop once an iteration reduces the squared error by less than this fraction.
MIN_GAIN = 0.01
# Singular values below this fraction of the largest are treated as rounding noise.
NOISE_THRESHOLD = 1e-12


def predict_preferences(clicks: DataFrame, rank: int) -> DataFrame:
    """Return ``clicked`` and predicted ``preference`` for each clicking user and clicked offer."""
    pairs, metrics = checkpoint_with_metrics(
        clicks.select(*USER_OFFER_KEYS).distinct(), count=F.count("*")
    )
    offers = _fit_offer_factors(pairs, metrics["count"], rank)
    users = (
        pairs.join(offers.for_join(), OFFER_KEYS)
        .groupBy("user_id")
        .agg(F.array(*_elementwise_sums("factors", rank)).alias("taste"))
    )
    matrix = SparseMatrix(users, offers.rows, pairs.withColumn("clicked", F.lit(True)))
    preference = sum(
        F.col("taste")[factor] * F.col("factors")[factor] for factor in range(rank)
    )
    dense_df = matrix.dense(clicked=False)
    return dense_df.select(*USER_OFFER_KEYS, "clicked", preference.alias("preference"))


def _fit_offer_factors(pairs: DataFrame, num_pairs: int, rank: int) -> Measured:
    """Fit each offer's ``factors`` in an orthonormal basis, by descending singular value."""
    dim = rank + OVERSAMPLING_DIMS
    random_init = [
        F.xxhash64(*OFFER_KEYS, F.lit(index)) / 2.0**63 for index in range(dim)
    ]
    initial_df = _propagate_factors(
        pairs.withColumn("factors", F.array(*random_init)), dim
    )
    offers, _ = _orthonormalise(initial_df, dim)
    error = num_pairs
    while True:
        factors_df = _propagate_factors(pairs.join(offers.for_join(), OFFER_KEYS), dim)
        offers, singular_values = _orthonormalise(factors_df, dim)
        # The leading singular values sum to the explained part of the click matrix's squared norm.
        prev_error = error
        error = num_pairs - singular_values[:rank].sum()
        if prev_error - error <= MIN_GAIN * error + NOISE_THRESHOLD * num_pairs:
            return offers


def _orthonormalise(df: DataFrame, dim: int) -> tuple[Measured, np.ndarray]:
    """Orthonormalise ``factors`` using the SVD and return them with the singular values."""
    df = checkpoint(df)
    sigma, vt = _compute_svd(df, dim)
    scales = np.divide(
        1, sigma, out=np.zeros(dim), where=sigma > NOISE_THRESHOLD * sigma[0]
    )
    basis_df = df.withColumn(
        "factors", _multiply_matrix_vector(vt * scales[:, None], "factors")
    )
    return checkpoint_with_size(basis_df), sigma


def _propagate_factors(df: DataFrame, dim: int) -> DataFrame:
    """Sum the ``factors`` of each user's offers, then sum the results over each offer's users."""
    user_factors = df.groupBy("user_id").agg(
        F.array(*_elementwise_sums("factors", dim)).alias("taste")
    )
    return (
        df.select(*USER_OFFER_KEYS)
        .join(checkpoint(user_factors), "user_id")
        .groupBy(*OFFER_KEYS)
        .agg(F.array(*_elementwise_sums("taste", dim)).alias("factors"))
    )


def _compute_svd(df: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values and right singular vectors of the matrix of ``factors`` rows.

    Uses tall-skinny QR: each task reduces its rows to a square R factor, which preserves both.
    """

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((dim, dim))
        for batch in batches:
            rows = batch["factors"].flatten().to_numpy().reshape(-1, dim)
            r_factor = np.linalg.qr(np.vstack([r_factor, rows]), mode="r")
        yield pa.record_batch({"line": to_list_array(r_factor)})

    r_factors = df.select("factors").mapInArrow(compute_r_factor, "line array<double>")
    stacked = np.vstack(
        [np.zeros((dim, dim)), *[row.line for row in r_factors.collect()]]
    )
    return np.linalg.svd(stacked, full_matrices=False)[1:]


def _elementwise_sums(vector_col: str, dim: int) -> list[Column]:
    return [F.expr(f"sum({vector_col}[{index}])") for index in range(dim)]


def _multiply_matrix_vector(matrix: np.ndarray, vector_col: str) -> Column:
    def dot(row: Column) -> Column:
        products = F.zip_with(row, vector_col, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(nested_literal(matrix.tolist(), "array<array<double>>"), dot)
