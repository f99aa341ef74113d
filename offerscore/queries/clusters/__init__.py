"""User cluster queries: summaries, fit diagnostics and retraining."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.learning.kmeans import sweep_cluster_counts
from offerscore.operators import diagnostics
from offerscore.operators.clusters import distances
from offerscore.operators.evaluation import NDCG
from offerscore.operators.lookalikes import SEARCHED_CELLS, find_lookalikes
from offerscore.plans.promotion import promote_candidate
from offerscore.plans.upkeep import refine_model
from offerscore.queries.context import RUN_DATE, create_scoring_day
from offerscore.threads import run_in_parallel


def user_cluster_weights(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each user's weight for each cluster as the inverse distance to its centroid."""
    day = create_scoring_day(spark, source_dir, run_date)
    return distances(day.profiles, day.model)


def cluster_tag_summary(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each cluster's size and its interest in each tag relative to all users."""
    day = create_scoring_day(spark, source_dir, run_date)
    return diagnostics.summarise_cluster_tags(day.assignments, day.profile_tags.rows)


def cluster_silhouette(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute silhouette scores for the saved model; low values mean it needs retraining."""
    return diagnostics.compute_silhouette_scores(
        create_scoring_day(spark, source_dir, run_date).assignments
    )


def cluster_migration(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, days_back: int = 7
) -> DataFrame:
    """Count users who changed cluster, joined or dropped out since an earlier run date."""
    day = create_scoring_day(spark, source_dir, run_date)
    baseline_day = day.on(run_date - timedelta(days=days_back))
    return diagnostics.count_cluster_migrations(
        *run_in_parallel(spark, lambda run: run.assignments, [baseline_day, day])
    )


def model_feature_drift(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the saved model's tags with the profile tags to find interests the model misses."""
    day = create_scoring_day(spark, source_dir, run_date)
    return diagnostics.feature_drift(
        day.profiles, day.profile_tags.rows, day.model.weights
    )


def refine_stored_centroids(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refit the model on the user profiles, warm-starting from its saved centroids, and save it."""
    return refine_model(create_scoring_day(spark, source_dir, run_date))


def candidate_model_promotion(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, clusters: int = 0
) -> DataFrame:
    """Return the candidate's centroids, both models' per-user and mean NDCG, and the winner."""
    comparison = promote_candidate(
        create_scoring_day(spark, source_dir, run_date, clusters=clusters)
    )
    summary_entries = [
        *[("mean", result) for result in comparison],
        ("winner", comparison.winner),
    ]
    report = spark.createDataFrame(
        [(kind, None, result.name, result.mean) for kind, result in summary_entries],
        "kind string, owner_id bigint, item string, amount double",
    )
    for result in comparison:
        report = report.union(
            result.users.select(F.lit("user"), "user_id", F.lit(result.name), NDCG)
        )
    return report.union(comparison.candidate.weights.select(F.lit("centroid"), "*"))


def cluster_count_sweep(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    counts: Sequence[int] = (2, 4, 8, 16),
) -> DataFrame:
    """Fit k-means for each cluster count and return the centroids and cost to help choose k."""
    day = create_scoring_day(spark, source_dir, run_date)
    return sweep_cluster_counts(day.profiles, day.profile_tags.rows, counts)


def approx_lookalike_users(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    count: int = 5,
    searched_cells: int = SEARCHED_CELLS,
) -> DataFrame:
    """Find approximate nearest neighbours by profile for each user with at least one click."""
    return find_lookalikes(
        create_scoring_day(spark, source_dir, run_date).profiles, count, searched_cells
    )
