"""The tables written by the daily jobs, under a single root folder."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.ids import USER_OFFER_KEYS
from offerscore.sources.dated import DatePartitionedTable
from offerscore.sources.folders import Folder
from offerscore.sources.inputs import SCHEMAS
from offerscore.sources.ledger import EventLedger
from offerscore.sources.versioned import STREAM_TIERS, KeyedTable, VersionedTable

CONTENT_SCHEMA = "page_id bigint, campaign_id bigint, offer_id bigint"
USER_OFFER_SCHEMA = "user_id bigint, campaign_id bigint, offer_id bigint"
COUNTS_SCHEMA = "clicks bigint, impressions bigint"
USER_OFFER_COUNTS_SCHEMA = f"{USER_OFFER_SCHEMA}, {COUNTS_SCHEMA}"
SIMILARITY_SCHEMA = "new_content string, old_content string, sim double"
FEED_REJECT_SCHEMA = (
    "response_id bigint, fetched_at timestamp, part string, campaign_position int,"
    " offer_position int, reason string, text string"
)
# Training runs are versioned in multiples of this; incremental centroid updates go in between.
VERSIONS_PER_TRAINING = 10**9


def get_training_number(version: int | None) -> int:
    """Return the training run that a model version derives from; 0 means the source model."""
    return (version or 0) // VERSIONS_PER_TRAINING


class ModelTable(VersionedTable):
    """Saved models, versioned so that updating an old model never supersedes a retrained one."""

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Save a newly trained model."""
        next_training_version = (
            get_training_number(self.latest()) + 1
        ) * VERSIONS_PER_TRAINING
        super().write(rows, next_training_version if version is None else version)

    def write_move(self, rows: DataFrame, base_version: int | None) -> None:
        """Save a model produced by incrementally updating the centroids of ``base_version``."""
        self.write(rows, (base_version or 0) + 1)


class Warehouse:
    """The warehouse table definitions. Nothing is created until a job writes."""

    def __init__(self, spark: SparkSession, path: str, model_path: str | None = None):
        self.folder = root = Folder(spark, str(path))
        tags_schema = f"{CONTENT_SCHEMA}, tag string, exec_date date"

        self.snapshots = DatePartitionedTable(
            root / "offer_snapshots",
            f"{CONTENT_SCHEMA}, offer_tags array<string>, valid_from string, valid_to string",
            "snapshot_date",
        )
        self.old_content_tags = DatePartitionedTable(
            root / "old_content_tags", tags_schema
        )
        self.new_content_tags = DatePartitionedTable(
            root / "new_content_tags", tags_schema
        )
        self.facts = DatePartitionedTable(
            root / "monthly_ctr_facts",
            f"user_id bigint, {CONTENT_SCHEMA}, offer_tags array<string>,"
            f" {COUNTS_SCHEMA}, ctr double",
        )
        self.tag_ctr = DatePartitionedTable(
            root / "user_tag_ctr",
            "user_id bigint, tag string, ctr double, exec_date date",
        )
        self.tag_ctr_history = DatePartitionedTable(
            root / "user_tag_ctr_history",
            "user_id bigint, tag string, ctr double",
            "exec_date",
        )
        self.matrix = DatePartitionedTable(root / "user_tag_matrix", None)
        self.trainings = DatePartitionedTable(
            root / "train_user_clusters",
            f"{SCHEMAS['cluster_model']}, members bigint, k int",
        )
        # ``profile`` is the user's sparse feature vector, keyed by tag.
        self.assignments = DatePartitionedTable(
            root / "assign_user_clusters",
            "user_id bigint, profile map<string,double>, cluster_id bigint, distance double,"
            " model_version bigint",
        )
        self.similarities = DatePartitionedTable(
            root / "content_similarity", SIMILARITY_SCHEMA
        )
        self.cluster_ctr = DatePartitionedTable(
            root / "cluster_content_ctr",
            "cluster_id bigint, content_id string, members bigint, total_impressions bigint,"
            " total_clicks bigint, clicks_ratio double",
        )
        self.scores = DatePartitionedTable(
            root / "user_offer_scores",
            "user_id string, page_id string, campaign_id string, offer_id string, score double",
        )

        model_folder = (
            Folder(spark, str(model_path)) if model_path else root / "cluster_model"
        )
        self.model = ModelTable(model_folder, SCHEMAS["cluster_model"])
        self.serving_store = KeyedTable(
            root / "serving_store",
            SCHEMAS["serving_store"],
            ["store_key"],
            STREAM_TIERS,
        )

        # Tables that are updated incrementally instead of being rebuilt each day.
        self.counted_events = EventLedger(root / "counted_events")
        self.daily_counts = DatePartitionedTable(
            root / "daily_counts", USER_OFFER_COUNTS_SCHEMA, "event_date"
        )
        self.window_tallies = KeyedTable(
            root / "window_tallies", USER_OFFER_COUNTS_SCHEMA, USER_OFFER_KEYS
        )
        self.window_ctr = KeyedTable(
            root / "window_ctr",
            f"{USER_OFFER_COUNTS_SCHEMA}, ctr double",
            USER_OFFER_KEYS,
        )
        self.current_similarities = KeyedTable(
            root / "current_similarities",
            SIMILARITY_SCHEMA,
            ["new_content", "old_content"],
        )

        self.feed_quarantine = DatePartitionedTable(
            root / "quarantine" / "campaign_feed", FEED_REJECT_SCHEMA, "fetched_date"
        )
        self.serving_quarantine = DatePartitionedTable(
            root / "quarantine" / "serving_store",
            f"{SCHEMAS['serving_store']}, reason string",
        )
