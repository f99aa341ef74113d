"""Queries that run the nine daily jobs, individually or end to end, and return their output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.functions.dates import ONE_DAY
from offerscore.functions.ids import content_id
from offerscore.operators.profiles import unpivot_matrix
from offerscore.plans import jobs
from offerscore.plans.runner import run
from offerscore.queries.context import RUN_DATE, create_scoring_day

INGEST_DATE = date(2024, 1, 24)
FULL_RUN_DATE = RUN_DATE + ONE_DAY


def catalog_ingest(
    spark: SparkSession, source_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Ingest one day's campaign responses and return the snapshot of live offers and their tags."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.ingest_catalog(day)
    return day.warehouse.snapshots.read_days([run_date])


def monthly_ctr_facts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the fact table of clicks, impressions and CTR per active user and past content."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.build_facts(day)
    return day.warehouse.facts.read(run_date)


def user_tag_matrix(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the zero-filled clustering matrix of users by normalized tags, in long format."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.build_matrix(day)
    return unpivot_matrix(day.warehouse.matrix.read(run_date))


def train_user_clusters(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, clusters: int = 0
) -> DataFrame:
    """Train k-means on the user profiles and return the centroids with their members."""
    day = create_scoring_day(spark, source_dir, run_date, clusters=clusters)
    jobs.train_clusters(day)
    return day.warehouse.trainings.read(run_date)


def assign_user_clusters(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each active user's nearest centroid in the saved model and the distance to it."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.assign_clusters(day)
    return day.warehouse.assignments.read(run_date).select(
        "user_id", "cluster_id", "distance"
    )


def content_similarity(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the tag-set cosine similarity between each live content and each past content."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.compare_contents(day)
    return day.warehouse.similarities.read(run_date)


def cluster_content_ctr(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate clicks, impressions and CTR per cluster and past content."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.total_cluster_ctr(day)
    return day.warehouse.cluster_ctr.read(run_date)


def user_offer_scores(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score every live content for each active user."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.score_users(day)
    return day.warehouse.scores.read(run_date)


def publish_user_scores(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the run date's scores and return the updated serving store."""
    day = create_scoring_day(spark, source_dir, run_date)
    jobs.publish_scores(day)
    return day.serving_store


def daily_scoring_run(
    spark: SparkSession, source_dir: str, run_date: date = FULL_RUN_DATE
) -> DataFrame:
    """Run the daily pipeline with the saved model and return the updated serving store."""
    day = create_scoring_day(spark, source_dir, run_date)
    run(spark, "daily", run_date, day.settings)
    return day.serving_store


def retrain_and_score_run(
    spark: SparkSession, source_dir: str, run_date: date = FULL_RUN_DATE
) -> DataFrame:
    """Run all nine jobs and return the retrained model's centroids and the published scores."""
    day = create_scoring_day(spark, source_dir, run_date)
    run(spark, "retrain", run_date, day.settings)
    centroids = day.model.weights.select(
        F.lit("centroid"), "cluster_id", "tag", "weight"
    )
    scores = day.warehouse.scores.read(run_date).select(
        F.lit("score"), F.col("user_id").cast("long"), content_id(), "score"
    )
    return centroids.union(scores).toDF("kind", "owner_id", "item", "amount")
