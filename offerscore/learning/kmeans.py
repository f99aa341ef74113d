"""Train k-means from scratch: initialise from a sample, then iterate over all profiles."""

from collections.abc import Sequence
from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.errors import ClusterCountError
from offerscore.learning.refit import refine_centroids
from offerscore.learning.seeding import init_centroids
from offerscore.operators.clusters import assign_nearest_cluster
from offerscore.operators.model import ClusterModel
from offerscore.sources.folders import empty_table
from offerscore.threads import run_in_parallel

# There is no default cluster count at or below this number of users.
SMALL_USER_COUNT = 5


def resolve_cluster_count(num_users: int, requested: int = 0) -> int:
    """Return the requested cluster count or, if it is below 2, ``round(sqrt(num_users // 2))``."""
    if requested < 2 and num_users > SMALL_USER_COUNT:
        return round(sqrt(num_users // 2))
    if not 2 <= requested < num_users:
        raise ClusterCountError(
            f"cannot form {requested} clusters from {num_users} users"
        )
    return requested


def default_cluster_count(num_users: Column) -> Column:
    """Return the ``resolve_cluster_count`` default as a column, or null for too few users."""
    return F.when(
        num_users > SMALL_USER_COUNT,
        F.round(F.sqrt(F.floor(num_users / 2))).cast("int"),
    )


def train(profiles: DataFrame, tags: DataFrame, k: int) -> ClusterModel:
    """Fit ``k`` centroids, numbered from 0, over the given tags. Supports any number of either.

    Returns fewer than ``k`` centroids only if there are fewer than ``k`` distinct profiles.
    """
    spark, zero = profiles.sparkSession, F.lit(0.0)
    seeds, num_seeds = init_centroids(profiles, k)
    # Pad with zero weights so every tag is a dimension and a centroid at the origin is retained.
    tag_padding = tags.select(F.lit(0), "tag", zero)
    cluster_padding = tags.limit(1).select(
        F.expr(f"explode(sequence(0, {num_seeds - 1}))"), "tag", zero
    )
    padded_df = spark.createDataFrame(seeds).union(tag_padding).union(cluster_padding)
    initial_weights = padded_df.groupBy("cluster_id", "tag").agg(
        F.sum("weight").alias("weight")
    )
    return refine_centroids(profiles, ClusterModel.from_weights(initial_weights)).model


def with_member_counts(model: ClusterModel, profiles: DataFrame) -> DataFrame:
    """Return the model weights with ``members``, the number of users nearest to each centroid."""
    sizes = (
        assign_nearest_cluster(profiles, model)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("members"))
    )
    return model.all_weights().join(sizes, "cluster_id", "left").fillna(0, ["members"])


def sweep_cluster_counts(
    profiles: DataFrame, tags: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Return fitted centroids and ``cost`` for each ``k`` below the number of distinct profiles.

    The cost is the sum of the users' squared distances to their nearest centroid.
    """
    spark = profiles.sparkSession

    def fit(k: int) -> DataFrame:
        model = train(profiles, tags, k)
        cost = (
            assign_nearest_cluster(profiles, model)
            .agg(F.sum(F.col("distance") ** 2))
            .first()[0]
        )
        return model.weights.withColumns({"k": F.lit(k), "cost": F.lit(cost)})

    num_distinct = _count_distinct(profiles)
    results = run_in_parallel(spark, fit, [k for k in k_values if k < num_distinct])
    empty_df = empty_table(
        spark, "k int, cluster_id bigint, tag string, weight double, cost double"
    )
    return reduce(DataFrame.unionByName, results, empty_df)


def _count_distinct(profiles: DataFrame) -> int:
    return profiles.select(F.map_entries("profile")).distinct().count()
