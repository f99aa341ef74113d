"""Cluster content items into themes with k-means on their tag sets, one dimension per tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.learning.kmeans import train
from offerscore.operators.clusters import assign_nearest_cluster
from offerscore.primitives.staging import checkpoint, repartition_by_keys


def find_themes(contents: DataFrame, max_themes: int) -> DataFrame:
    """Assign each item a ``theme`` out of at most ``max_themes``. Equal tag sets share a theme."""
    tag_count = F.size("tags")
    unit_vector = F.map_from_arrays(
        "tags", F.array_repeat(1 / F.sqrt(tag_count), tag_count)
    )
    features = contents.select(
        "content_id", tag_count.cast("long").alias("tag_count"), unit_vector
    )
    vectors = checkpoint(
        repartition_by_keys(
            features.toDF("content_id", "tag_count", "profile"), "content_id"
        )
    )
    if vectors.isEmpty():
        assignments = vectors.withColumn("cluster_id", F.lit(0))
    else:
        tags = vectors.select(F.explode(F.map_keys("profile")).alias("tag")).distinct()
        assignments = assign_nearest_cluster(vectors, train(vectors, tags, max_themes))
    return assignments.select(
        "content_id", "tag_count", F.col("cluster_id").cast("int").alias("theme")
    )
