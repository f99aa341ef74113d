"""The inputs and intermediate results that jobs and reports use for one run date."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.errors import EmptyInputError, require_non_empty
from offerscore.functions.clicks import COUNT_COLUMNS
from offerscore.functions.dates import (
    DateRange,
    catalog_history_range,
    event_month_range,
    following_week_range,
    single_day_range,
    utc_datetime,
)
from offerscore.functions.ids import CONTENT_KEYS
from offerscore.operators.affinity import affinity_by_similarity, affinity_by_tags
from offerscore.operators.catalog import explode_content_tags, get_earliest_versions
from offerscore.operators.clusters import assign_nearest_cluster
from offerscore.operators.events import Activity, filter_valid_events
from offerscore.operators.facts import (
    cluster_ratios,
    tag_rates_by_user,
    user_content_facts,
)
from offerscore.operators.model import ClusterModel
from offerscore.operators.profiles import build_profiles, from_wide, get_normalized_tags
from offerscore.operators.scoring import Scorer
from offerscore.operators.similarity import build_run_tag_sets
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import (
    Measured,
    checkpoint,
    checkpoint_with_size,
    repartition_by_keys,
)
from offerscore.sources.inputs import SourceTables
from offerscore.sources.warehouse import Warehouse
from offerscore.threads import computed_once, run_in_parallel

# Cached results that do not depend on the cluster model.
MODEL_INDEPENDENT_STEPS = (
    "activity",
    "past_contents",
    "profile_tags",
    "profiles",
    "tag_sets",
)


@dataclass(frozen=True)
class Settings:
    """Input locations, output locations and options for a run."""

    source_dir: str
    warehouse_dir: str
    # If less than 2, the number of clusters is derived from the number of users.
    clusters: int = 0
    # When scores are published on the run date, in UTC.
    publish_time: time = time(6)
    # Time to live of a published entry: one day, plus five hours for the next run to finish.
    ttl: timedelta = timedelta(seconds=104_400)
    # Sources to read from Spark catalog tables instead of the source directory.
    catalog_tables: Mapping[str, str] = field(default_factory=dict)
    # Where the cluster model is saved and loaded; defaults to the warehouse.
    model_dir: str | None = None


class ScoringDay:
    """Lazily computes each step's result from the source tables.

    Nothing is written to the warehouse, and tables that are mostly zeros stay sparse. Any job or
    report can therefore run on it without running the upstream jobs first.
    """

    def __init__(self, spark: SparkSession, run_date: date, settings: Settings):
        self.spark = spark
        self.date = run_date
        self.settings = settings
        self.sources = SourceTables(spark, settings.source_dir, settings.catalog_tables)
        self.warehouse = Warehouse(spark, settings.warehouse_dir, settings.model_dir)

    def on(self, run_date: date) -> "ScoringDay":
        """Return an instance for another run date with the same sources and warehouse."""
        return type(self)(self.spark, run_date, self.settings)

    def with_model_at(self, model_dir: str) -> "ScoringDay":
        """Return this day with another model directory, reusing model-independent results."""
        other = ScoringDay(
            self.spark, self.date, replace(self.settings, model_dir=model_dir)
        )
        vars(other).update(
            {name: getattr(self, name) for name in MODEL_INDEPENDENT_STEPS}
        )
        return other

    def prepare(self, *names: str) -> None:
        """Precompute the named results in parallel, skipping those already cached."""
        pending = [name for name in names if name not in vars(self)]
        run_in_parallel(self.spark, lambda name: getattr(self, name), pending)

    def require(self, name: str) -> DataFrame:
        """Return the named DataFrame, or raise if it is empty."""
        return require_non_empty(
            getattr(self, name), f"the {name.replace('_', ' ')} of {self.date}"
        )

    @property
    def published_at(self) -> datetime:
        """The nominal publication timestamp of the run date's scores."""
        return utc_datetime(self.date, self.settings.publish_time)

    @property
    def events(self) -> DataFrame:
        """Valid events in the month ending on the run date."""
        return filter_valid_events(
            self.sources.read("ad_events"), event_month_range(self.date)
        )

    @property
    def later_events(self) -> DataFrame:
        """Valid events in the week after the run date."""
        return filter_valid_events(
            self.sources.read("ad_events"), following_week_range(self.date)
        )

    def snapshots(self, date_range: DateRange) -> DataFrame:
        """Return the snapshots in a date range. Ingested dates take precedence over the source."""
        source_df = self.sources.read("offer_snapshots").filter(
            date_range.includes("snapshot_date")
        )
        ingested_dates = self.warehouse.snapshots.days(date_range)
        if not ingested_dates:
            return source_df
        source_only_df = source_df.filter(~F.col("snapshot_date").isin(ingested_dates))
        return source_only_df.unionByName(
            self.warehouse.snapshots.read_days(ingested_dates)
        )

    @property
    def past_snapshots(self) -> DataFrame:
        """Snapshots in the catalog history window before the run date."""
        return self.snapshots(catalog_history_range(self.date))

    @property
    def live_snapshot(self) -> DataFrame:
        """The snapshot of the run date; empty if there is none."""
        return self.snapshots(single_day_range(self.date))

    @computed_once
    def model_version(self) -> int | None:
        """The latest saved model version at first access; None means the source model."""
        return self.warehouse.model.latest()

    @computed_once
    def model(self) -> ClusterModel:
        return self.load_model(self.model_version)

    def load_model(self, version: int | None) -> ClusterModel:
        """Load a saved model, or raise if it is missing or empty."""
        if version is None:
            return ClusterModel.from_weights(self.sources.read("cluster_model"))
        return ClusterModel.from_weights(self.warehouse.model.require(version))

    @property
    def serving_store(self) -> DataFrame:
        """The latest published serving store, or the source table if none has been published."""
        store_table = self.warehouse.serving_store
        if store_table.latest() is None:
            return self.sources.read("serving_store")
        return store_table.read()

    @computed_once
    def activity(self) -> Activity:
        """The month's users and the offers that they clicked."""
        return Activity.of(self.events)

    @computed_once
    def past_contents(self) -> Measured:
        """The contents of the catalog history, each with its earliest tags."""
        return checkpoint_with_size(
            get_earliest_versions(self.past_snapshots).select(
                *CONTENT_KEYS, "offer_tags"
            )
        )

    @property
    def old_tags(self) -> DataFrame:
        """One row per past content and raw tag."""
        return explode_content_tags(self.past_contents.rows)

    @property
    def new_tags(self) -> DataFrame:
        """One row per live content and raw tag."""
        return explode_content_tags(self.live_snapshot)

    @property
    def facts(self) -> SparseMatrix:
        """A sparse matrix of clicks and impressions by user and past content."""
        return user_content_facts(self.activity, self.past_contents)

    @property
    def tag_rates(self) -> DataFrame:
        """CTR per user and raw tag; every user has at least one row."""
        return tag_rates_by_user(self.activity, self.past_contents)

    @computed_once
    def profile_tags(self) -> Measured:
        """The columns of the user-by-tag matrix."""
        return checkpoint_with_size(get_normalized_tags(self.old_tags))

    @computed_once
    def profiles(self) -> DataFrame:
        """The rows of the user-by-tag matrix."""
        self.prepare("activity", "profile_tags")
        return self.profiles_from(self.tag_rates)

    def profiles_from(self, tag_rates: DataFrame) -> DataFrame:
        """Build user profiles from tag CTRs. The result is empty if there are no profile tags."""
        has_tags = self.profile_tags.count > 0
        return checkpoint(build_profiles(tag_rates if has_tags else tag_rates.limit(0)))

    def profiles_of(self, activity: Activity) -> DataFrame:
        """Build user profiles from the given activity, using this run date's past contents."""
        return self.profiles_from(tag_rates_by_user(activity, self.past_contents))

    @property
    def assignments(self) -> DataFrame:
        """Every user's profile, nearest cluster and distance to it."""
        self.prepare("model", "profiles")
        return assign_nearest_cluster(self.profiles, self.model)

    @property
    def assigned_profiles(self) -> DataFrame:
        """The profiles of users assigned to a cluster."""
        return self.profiles

    @computed_once
    def tag_sets(self) -> Measured:
        """The tagged past and live contents with their normalized tags."""
        return checkpoint_with_size(build_run_tag_sets(self.old_tags, self.new_tags))

    @property
    def scored_contents(self) -> DataFrame:
        """The live contents eligible for scoring: those with at least one tag."""
        return self.tag_sets.rows.filter("is_new").select("content_id")

    @computed_once
    def cluster_ratios(self) -> DataFrame:
        """CTR per cluster and past content; zeros may be omitted."""
        return checkpoint(cluster_ratios(self.assignments, self.facts))

    @property
    def affinity(self) -> DataFrame:
        """The clusters' non-zero affinities for the live contents."""
        self.prepare("cluster_ratios", "tag_sets")
        tag_sets = self.tag_sets.rows
        return affinity_by_tags(
            tag_sets.filter("is_new"), tag_sets.filter("is_old"), self.cluster_ratios
        )

    @computed_once
    def scorer(self) -> Scorer:
        """A scorer for any profiles, built from the model and the cluster affinities."""
        self.prepare("cluster_ratios", "tag_sets")
        return Scorer(self.model, self.scored_contents, self.affinity)

    def fresh_scores(self) -> DataFrame:
        """Return new scores, or raise if empty. Checks the inputs to avoid computing the scores."""
        if not self.scorer.contents.count:
            raise EmptyInputError(f"found no tagged live contents on {self.date}")
        return self.scorer.score(self.require("assigned_profiles"))

    def require_scores(self) -> DataFrame:
        """Return the scores to publish."""
        return self.fresh_scores()


class StoredDay(ScoringDay):
    """Reads each step's result from the date partition that its job wrote to the warehouse."""

    def require(self, name: str) -> DataFrame:
        """Return the named DataFrame, or raise if empty. Stored tables are validated on read."""
        return getattr(self, name) if name in vars(StoredDay) else super().require(name)

    @computed_once
    def old_tags(self) -> DataFrame:
        return self.warehouse.old_content_tags.require(self.date)

    @computed_once
    def new_tags(self) -> DataFrame:
        return self.warehouse.new_content_tags.require(self.date)

    @property
    def facts(self) -> SparseMatrix:
        facts_df = self.warehouse.facts.require(self.date).select(
            "user_id", *CONTENT_KEYS, *COUNT_COLUMNS
        )
        return SparseMatrix.of_dense(
            facts_df, ["user_id"], CONTENT_KEYS, F.col("clicks") > 0
        )

    @property
    def tag_rates(self) -> DataFrame:
        return self.warehouse.tag_ctr.require(self.date)

    @computed_once
    def profiles(self) -> DataFrame:
        return checkpoint(
            repartition_by_keys(
                from_wide(self.warehouse.matrix.require(self.date)), "user_id"
            )
        )

    @computed_once
    def assignments(self) -> DataFrame:
        return self.warehouse.assignments.require(self.date)

    @property
    def assigned_profiles(self) -> DataFrame:
        return self.assignments.select("user_id", "profile")

    @computed_once
    def similarities(self) -> DataFrame:
        return self.warehouse.similarities.require(self.date)

    @property
    def scored_contents(self) -> DataFrame:
        return self.similarities.select(
            F.col("new_content").alias("content_id")
        ).distinct()

    @property
    def cluster_ratios(self) -> DataFrame:
        return self.warehouse.cluster_ctr.require(self.date)

    @property
    def affinity(self) -> DataFrame:
        return affinity_by_similarity(self.similarities, self.cluster_ratios)

    @computed_once
    def scorer(self) -> Scorer:
        """A scorer using the assignments' model version, as newer ones may renumber clusters."""
        assignment = self.assignments.select("model_version").first()
        model = self.load_model(assignment.model_version)
        return Scorer(model, self.scored_contents, self.affinity)

    def require_scores(self) -> DataFrame:
        return self.warehouse.scores.require(self.date)
