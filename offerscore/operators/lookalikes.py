"""Lookalike user search with an inverted file (IVF) index (Sivic and Zisserman, ICCV 2003).

A sample of profiles serves as cell centroids. Each profile is indexed in its nearest cell, and
each query probes its few nearest cells. With about sqrt(n) centroids for n profiles, the cost
is O(n^1.5) instead of O(n^2).
"""

from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.ids import fingerprint
from offerscore.functions.vectors import nearest_profiles
from offerscore.operators.clusters import nearest_clusters
from offerscore.operators.model import ClusterModel
from offerscore.operators.profiles import explode_profiles
from offerscore.primitives.ordering import top_n_per_group
from offerscore.primitives.staging import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
    repartition_by_keys,
)
from offerscore.primitives.tiles import partition_into_tiles
from offerscore.sources.folders import empty_table

# Default number of cells to probe per profile.
SEARCHED_CELLS = 12
# Average number of profiles on each side of one matrix product.
TILE_PROFILES = 4_096


def find_lookalikes(
    profiles: DataFrame, k: int, num_probes: int = SEARCHED_CELLS
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each user with clicks, with exact distances.

    Raising ``num_probes`` searches more cells and improves recall at a proportional cost.
    """
    engaged_users = profiles.filter(F.size("profile") > 0).select(
        "user_id", "profile", fingerprint(F.map_entries("profile")).alias("taste")
    )
    # Users with identical profiles share one query, and only k + 1 are needed as candidates.
    num_candidates = k + 1
    is_first = F.col("rank") == 1
    points, metrics = checkpoint_with_metrics(
        repartition_by_keys(
            top_n_per_group(engaged_users, ["taste"], ["user_id"], num_candidates),
            "user_id",
        ),
        tastes=F.count_if(is_first),
    )
    if not metrics["tastes"]:
        schema = "user_id bigint, neighbour_id bigint, distance double"
        return empty_table(profiles.sparkSession, schema)

    # Every cell contains at least its own centroid, so this many probes yield enough neighbours.
    effective_probes = max(num_probes, num_candidates)
    centroids = (
        points.filter(is_first).orderBy("taste").limit(ceil(sqrt(metrics["tastes"])))
    )
    weights = explode_profiles(centroids, "user_id").toDF("cluster_id", "tag", "weight")
    assigned = nearest_clusters(
        points, ClusterModel.from_weights(weights), effective_probes
    )
    assigned = checkpoint(assigned.withColumnRenamed("cluster_ids", "cells"))
    candidates = _search_cells(
        assigned.filter(is_first).select(
            F.explode("cells").alias("cell"), "taste", "profile"
        ),
        assigned.select(
            F.col("cells")[0].alias("cell"), "user_id", F.col("profile").alias("other")
        ),
        num_candidates,
    )

    match = F.struct("distance", "neighbour_id")
    nearest = top_n_per_group(
        candidates, ["taste"], ["distance", "neighbour_id"], num_candidates
    )
    matches = nearest.groupBy("taste").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    non_self_matches = F.filter(
        "matches", lambda other: other["neighbour_id"] != F.col("user_id")
    )
    return (
        engaged_users.join(checkpoint_with_size(matches).for_join(), "taste")
        .select("user_id", F.inline(F.slice(non_self_matches, 1, k)))
        .select("user_id", "neighbour_id", "distance")
    )


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest candidates for each query within each tile of each cell."""

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        query_indices, candidate_indices, distances = nearest_profiles(
            query_tile["profile"].combine_chunks(),
            candidate_tile["other"].combine_chunks(),
            k,
        )
        return pa.table(
            {
                "taste": query_tile["taste"].take(query_indices),
                "neighbour_id": candidate_tile["user_id"].take(candidate_indices),
                "distance": distances,
            }
        )

    queries, candidates, keys = partition_into_tiles(
        queries, candidates, ["cell"], TILE_PROFILES
    )
    return (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(search_tile, "taste binary, neighbour_id bigint, distance double")
    )
