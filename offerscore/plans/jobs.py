"""The nine daily jobs, in execution order.

Each reads its inputs from a ``ScoringDay``, raises if one is missing or empty, and overwrites its
own output for the run date. Other dates are never modified.
"""

import logging

from pyspark.sql import Observation
from pyspark.sql import functions as F

from offerscore.errors import EmptyInputError, UnreadableFeedError, require_non_empty
from offerscore.functions.dates import single_day_range
from offerscore.learning import kmeans
from offerscore.operators import feed
from offerscore.operators.catalog import explode_content_tags
from offerscore.operators.clusters import assign_nearest_cluster
from offerscore.operators.facts import (
    cluster_ctr_table,
    user_content_facts,
    user_tag_rates,
)
from offerscore.operators.model import ClusterModel
from offerscore.operators.profiles import to_wide
from offerscore.operators.scoring import to_score_table
from offerscore.operators.serving import serialize_entries, upsert_entries
from offerscore.operators.similarity import similarity_table
from offerscore.plans.day import ScoringDay
from offerscore.primitives.staging import checkpoint_with_metrics
from offerscore.sources.dated import DatePartitionedTable
from offerscore.threads import run_in_parallel

log = logging.getLogger(__name__)


def ingest_catalog(day: ScoringDay) -> dict[str, int]:
    """Build the snapshot of live offers from the responses fetched on the run date.

    Quarantines rejected payloads, campaigns and offers, and returns their counts.
    """
    raw_feed = day.sources.read("campaign_feed").filter(
        single_day_range(day.date).covers("fetched_at")
    )
    responses, metrics = checkpoint_with_metrics(
        feed.parse_responses(raw_feed),
        readable=F.count_if(F.col("verdict") == feed.VERDICT_OK),
    )
    rejection_metrics = Observation()
    count_exprs = [F.count_if(F.col("part") == part).alias(part) for part in feed.PARTS]
    rejected_df = feed.get_rejected_records(responses).observe(
        rejection_metrics, *count_exprs
    )
    day.warehouse.feed_quarantine.write(rejected_df, day.date)
    log.info("rejected from the feed of %s: %s", day.date, rejection_metrics.get)
    if not metrics["readable"]:
        raise UnreadableFeedError(f"no response fetched on {day.date} is a JSON array")
    day.warehouse.snapshots.write(feed.build_live_snapshots(responses), day.date)
    return rejection_metrics.get


def build_facts(day: ScoringDay) -> None:
    """Write the tags of past and live contents, and every user's CTR per content and per tag.

    If any of the four tables would be empty, none is written.
    """
    day.prepare("activity", "past_contents")
    if not day.past_contents.count:
        raise EmptyInputError(f"found no rows in the snapshots before {day.date}")
    past_contents = day.past_contents.rows
    live_contents = day.require("live_snapshot")
    require_non_empty(day.activity.users, f"the events of the month up to {day.date}")

    facts = user_content_facts(day.activity, day.past_contents)
    tag_rates = user_tag_rates(day.activity, day.past_contents)
    outputs = {
        day.warehouse.old_content_tags: lambda: explode_content_tags(past_contents),
        day.warehouse.new_content_tags: lambda: explode_content_tags(live_contents),
        day.warehouse.facts: lambda: facts.dense(clicks=0, impressions=0, ctr=0.0),
        day.warehouse.tag_ctr: lambda: tag_rates.dense(ctr=None),
    }

    def write_output(table: DatePartitionedTable) -> None:
        table.write(outputs[table]().withColumn("exec_date", F.lit(day.date)), day.date)

    run_in_parallel(day.spark, write_output, outputs)


def build_matrix(day: ScoringDay) -> None:
    """Write the zero-filled matrix with one row per user and one column per normalized tag."""
    profiles = require_non_empty(
        day.profiles_from(day.tag_rates), "the users' tag rates"
    )
    day.warehouse.matrix.write(to_wide(profiles, day.profile_tags.rows), day.date)


def fit_model(day: ScoringDay) -> tuple[ClusterModel, int]:
    """Fit k-means to the user profiles, save the model, and return it with the requested k."""
    profiles = day.require("profiles")
    num_clusters = kmeans.resolve_cluster_count(profiles.count(), day.settings.clusters)
    model = kmeans.train(profiles, day.profile_tags.rows, num_clusters)
    day.warehouse.model.write(model.weights)
    return model, num_clusters


def train_clusters(day: ScoringDay) -> None:
    """Train the model for later runs, and record it with its cluster sizes for the run date."""
    model, num_clusters = fit_model(day)
    training_summary = kmeans.with_member_counts(model, day.profiles).withColumn(
        "k", F.lit(num_clusters)
    )
    day.warehouse.trainings.write(training_summary, day.date)


def assign_clusters(day: ScoringDay) -> None:
    """Write every user's profile with the nearest centroid of the saved model."""
    day.prepare("model", "profiles")
    profiles = day.require("profiles")
    version = F.lit(day.model_version).cast("long")
    assignments = assign_nearest_cluster(profiles, day.model).withColumn(
        "model_version", version
    )
    day.warehouse.assignments.write(assignments, day.date)


def compare_contents(day: ScoringDay) -> None:
    """Write the pairwise similarities between live and past contents."""
    day.require("old_tags")
    day.require("new_tags")
    day.warehouse.similarities.write(similarity_table(day.tag_sets.rows), day.date)


def total_cluster_ctr(day: ScoringDay) -> None:
    """Write clicks, impressions and CTR for every cluster and past content."""
    assignments = day.require("assignments")
    day.warehouse.cluster_ctr.write(cluster_ctr_table(assignments, day.facts), day.date)


def score_users(day: ScoringDay) -> None:
    """Write every user's score for every live content."""
    day.warehouse.scores.write(to_score_table(day.fresh_scores()), day.date)


def publish_scores(day: ScoringDay) -> None:
    """Upsert one entry with a TTL per scored user into the serving store."""
    entries = serialize_entries(
        day.require_scores(), day.published_at, day.settings.ttl
    )
    store = upsert_entries(day.serving_store, entries, day.published_at)
    day.warehouse.serving_store.replace(store)
