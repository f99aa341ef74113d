"""Estimate cluster affinity for cold-start contents from the click ratios of past contents.

    affinity(cluster, new) = sum over old contents of sim(new, old) * clicks_ratio(cluster, old)

Affinity is a sum rather than a mean, so every similar past content adds to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.ids import CONTENT_KEYS, content_id
from offerscore.operators.similarity import explode_tag_sets
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import checkpoint, checkpoint_with_size
from offerscore.primitives.tiles import broadcast_or_tiled_join


def affinity_by_tags(
    targets: DataFrame, past_contents: DataFrame, click_ratios: DataFrame
) -> DataFrame:
    """Compute the non-zero ``affinity`` of each ``cluster_id`` for each target ``content_id``.

    Cosine similarity is a sum over shared tags, so pre-aggregating past contents by tag gives the
    same result as using pairwise similarities, without generating content pairs.
    """
    weighted = past_contents.join(click_ratios, "content_id")
    return _cosine_weighted_sum(
        targets, weighted, F.col("clicks_ratio"), "affinity", "cluster_id"
    )


def affinity_by_similarity(
    similarities: DataFrame, click_ratios: DataFrame
) -> DataFrame:
    """Compute the same result as ``affinity_by_tags`` from precomputed similarities."""
    clicked = click_ratios.filter(F.col("clicks_ratio") > 0).select(
        F.col("content_id").alias("old_content"), "cluster_id", "clicks_ratio"
    )
    return (
        similarities.filter(F.col("sim") > 0)
        .join(checkpoint_with_size(clicked).for_join(), "old_content")
        .groupBy(F.col("new_content").alias("content_id"), "cluster_id")
        .agg(F.sum(F.col("sim") * F.col("clicks_ratio")).alias("affinity"))
    )


def build_affinity_table(
    contents: DataFrame, clusters: DataFrame, affinity: DataFrame
) -> DataFrame:
    """Return one row per content and cluster, filling missing affinities with zero."""
    return SparseMatrix(contents, clusters, affinity).dense(affinity=0.0)


def forecast_click_ratios(
    targets: DataFrame,
    past_contents: DataFrame,
    clusters: DataFrame,
    click_ratios: DataFrame,
) -> DataFrame:
    """Return the affinity table for booked contents, with their expected click ratios.

    ``mean_ratio`` is the similarity-weighted mean of past ratios, or null if no content is similar.
    """
    targets = checkpoint(targets)
    similarity_totals = _cosine_weighted_sum(
        targets, past_contents, F.lit(1.0), "total_sim"
    )
    contents = targets.select("content_id").join(
        similarity_totals, "content_id", "left"
    )
    return build_affinity_table(
        contents, clusters, affinity_by_tags(targets, past_contents, click_ratios)
    ).select(
        "content_id",
        "cluster_id",
        "affinity",
        F.try_divide("affinity", "total_sim").alias("mean_ratio"),
    )


def find_zero_score_contents(
    live_snapshot: DataFrame, run_tag_sets: DataFrame, affinity: DataFrame
) -> DataFrame:
    """Return the live contents that cannot score above 0 for any user, each with a ``reason``."""
    new_contents = run_tag_sets.filter("is_new")
    old_contents = run_tag_sets.filter("is_old")
    similarity_totals = _cosine_weighted_sum(
        new_contents, old_contents, F.lit(1.0), "total_sim"
    )
    reason = (
        F.when(F.isnull("tags"), "untagged")
        .when(F.isnull("total_sim"), "nothing_similar")
        .otherwise("similar_unclicked")
    )
    return (
        live_snapshot.select(*CONTENT_KEYS, content_id())
        .distinct()
        .join(affinity, "content_id", "left_anti")
        .join(new_contents.select("content_id", "tags"), "content_id", "left")
        .join(similarity_totals, "content_id", "left")
        .select(*CONTENT_KEYS, reason.alias("reason"))
    )


def _cosine_weighted_sum(
    targets: DataFrame,
    past_contents: DataFrame,
    value: Column,
    output_col: str,
    *group_cols: str
) -> DataFrame:
    """For each target, sum ``value`` over the past rows, weighted by cosine similarity."""
    contribution = value / F.sqrt(F.size("tags"))
    per_tag = (
        past_contents.select(
            *group_cols, contribution.alias("part"), F.explode("tags").alias("tag")
        )
        .groupBy("tag", *group_cols)
        .agg(F.sum("part").alias("part"))
    )
    return (
        broadcast_or_tiled_join(
            explode_tag_sets(targets), checkpoint_with_size(per_tag), ["tag"]
        )
        .groupBy("content_id", *group_cols)
        .agg(F.sum(F.col("part") / F.sqrt("size")).alias(output_col))
    )
