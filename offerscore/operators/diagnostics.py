"""Diagnostics for interpreting clusters and checking whether the model still fits the users."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.vectors import ClusterDistances
from offerscore.operators.clusters import ClusterSums
from offerscore.operators.model import ClusterModel
from offerscore.operators.products import RESULT_COLUMN, CentroidProduct
from offerscore.operators.profiles import explode_profiles
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import checkpoint_with_size


def summarise_cluster_tags(assignments: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute each non-empty cluster's mean CTR per tag and its ``lift`` over the overall mean."""
    sums = ClusterSums.of(assignments)
    num_users = sums.sizes.agg(F.sum("members")).first()[0]
    overall_ctr = sums.cells.groupBy("tag").agg(
        (F.sum("total") / F.lit(num_users)).alias("overall_ctr")
    )
    matrix = SparseMatrix(sums.sizes, tags.join(overall_ctr, "tag", "left"), sums.cells)
    mean = F.col("total") / F.col("members")
    return matrix.dense(engaged_users=0, total=0.0).select(
        "cluster_id",
        "tag",
        "members",
        "engaged_users",
        mean.alias("mean_ctr"),
        F.try_divide(mean, "overall_ctr").alias("lift"),
    )


def compute_silhouette_scores(assignments: DataFrame) -> DataFrame:
    """Compute each non-empty cluster's exact mean silhouette using squared Euclidean distance.

    The mean squared distance to a cluster's members is the squared distance to their mean plus
    their variance, so no pairwise distances between users are needed.
    """
    sums = ClusterSums.of(assignments)
    members = F.col("members")
    cells = sums.sizes.join(sums.cells, "cluster_id", "left").fillna(
        0.0, ["total", "squares"]
    )
    mean = F.col("total") / members
    variance = F.greatest(F.sum(F.col("squares") / members - mean * mean), F.lit(0.0))
    clusters = checkpoint_with_size(
        cells.groupBy("cluster_id", "members").agg(variance.alias("variance"))
    )
    if clusters.count < 2:
        return clusters.rows.select(
            "cluster_id", "members", F.lit(0.0).alias("silhouette")
        )

    # A cluster of empty profiles has no tag rows; a zero-weight placeholder tag keeps its centroid.
    centroids = cells.fillna("", ["tag"]).withColumn("weight", mean)
    cluster_stats = clusters.rows.select(
        "cluster_id", F.posexplode(F.array("variance", "members"))
    )
    product = CentroidProduct(
        ClusterModel.from_weights(centroids), cluster_stats, width=2
    )
    field_names = ["within", "between"]

    def compute_mean_distances(dists: ClusterDistances) -> pa.Array:
        """Return mean intra-cluster and nearest-other-cluster distances, or null if undefined."""
        variances, sizes = dists.values.T
        mean_dists = dists.squared + variances
        is_own_cluster = np.equal.outer(dists.users["cluster_id"], dists.ids)
        within = np.where(
            is_own_cluster & (sizes > 1),
            mean_dists * sizes / np.maximum(sizes - 1, 1),
            np.inf,
        )
        min_dists = within.min(axis=1), np.where(
            is_own_cluster, np.inf, mean_dists
        ).min(axis=1)
        fields = [pa.array(values, mask=np.isinf(values)) for values in min_dists]
        return pa.StructArray.from_arrays(fields, field_names)

    per_user = product.apply(
        assignments.select("cluster_id", "profile"),
        ["cluster_id"],
        compute_mean_distances,
        "struct<within: double, between: double>",
        lambda partials: F.struct(
            *[F.array_min(partials[name]).alias(name) for name in field_names]
        ),
    )
    within, between = (F.col(RESULT_COLUMN)[name] for name in field_names)
    silhouette = F.coalesce(
        F.try_divide(between - within, F.greatest(within, between)), F.lit(0.0)
    )
    return per_user.groupBy("cluster_id").agg(
        F.count("*").alias("members"), F.avg(silhouette).alias("silhouette")
    )


def count_cluster_migrations(
    old_assignments: DataFrame, new_assignments: DataFrame
) -> DataFrame:
    """Count users per cluster transition. A null cluster means the user is absent on that side."""
    before = old_assignments.select(
        "user_id", F.col("cluster_id").alias("from_cluster")
    )
    after = new_assignments.select("user_id", F.col("cluster_id").alias("to_cluster"))
    transitions = before.join(after, "user_id", "full").groupBy(
        "from_cluster", "to_cluster"
    )
    return transitions.agg(F.count("*").alias("users"))


def feature_drift(
    profiles: DataFrame, tags: DataFrame, weights: DataFrame
) -> DataFrame:
    """Report user engagement and maximum weight for every tag in the profiles or the model."""
    num_users = profiles.count()
    engagement = (
        explode_profiles(profiles)
        .groupBy("tag")
        .agg(
            F.count("*").alias("engaged_users"),
            (F.sum("ctr") / num_users).alias("mean_ctr"),
        )
    )
    profile_tags = tags.withColumn("is_current", F.lit(num_users > 0)).filter(
        "is_current"
    )
    profile_stats = profile_tags.join(engagement, "tag", "left")
    model_stats = weights.groupBy("tag").agg(F.max("weight").alias("max_weight"))
    found_in = (
        F.when(F.isnull("is_current"), "model_only")
        .when(F.isnull("max_weight"), "profile_only")
        .otherwise("both")
    )
    return (
        profile_stats.join(model_stats, "tag", "full")
        .fillna(0, ["engaged_users", "mean_ctr"])
        .select(
            "tag", found_in.alias("found_in"), "engaged_users", "mean_ctr", "max_weight"
        )
    )
