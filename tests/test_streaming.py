"""Tests for the streaming jobs with out-of-order input, multiple micro-batches and restarts."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from offerscore.cli import STREAMS, main
from offerscore.errors import MissingInputError
from offerscore.plans import jobs, upkeep
from offerscore.plans.day import ScoringDay, Settings
from offerscore.sources.versioned import CHANGE_SETS_PER_MERGE
from offerscore.streaming.catalog import CatalogUpsert
from offerscore.streaming.centroids import CentroidUpdates
from offerscore.streaming.events import EventLanding
from offerscore.streaming.job import StreamingJob
from offerscore.streaming.serving import ServingRefresh
from offerscore.streaming.users import UserRescoring
from tests import example, odd_tables
from tests.example import RUN_DATE
from tests.support import Tables, assert_rows, write_source_file, utc

REFRESHED_AT = utc("2024-01-28")


def create_job(
    spark, settings: Settings, job_class: type[StreamingJob]
) -> StreamingJob:
    """Create a job as a new process would, with no in-memory state from a previous run."""
    day = ScoringDay(spark, RUN_DATE, settings)
    return (
        job_class(day, lambda: REFRESHED_AT)
        if issubclass(job_class, ServingRefresh)
        else job_class(day)
    )


def fail_after_batch(
    spark, settings: Settings, job_class: type[StreamingJob], last_batch_id: int
) -> None:
    """Run until the given batch has written its output, then fail before Spark commits it."""

    class FailingJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == last_batch_id:
                raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        create_job(spark, settings, FailingJob).catch_up(files_per_batch=1)


def run_interrupted(spark, base_dir, job_class: type[StreamingJob]) -> StreamingJob:
    """Stream the edge-case rows in three batches. The second fails after writing and is replayed."""
    tables = odd_tables.build_tables()
    rows = tables.pop(job_class.source)
    Random(0).shuffle(rows)
    sources = Tables.write(
        base_dir / "sources", **tables, **{job_class.source: rows[0::3]}
    )
    for part in (1, 2):
        write_source_file(sources.path, job_class.source, rows[part::3], part)
    settings = Settings(sources.path, str(base_dir / "stored"))
    if job_class is ServingRefresh:
        jobs.publish_scores(ScoringDay(spark, RUN_DATE, settings))
    fail_after_batch(spark, settings, job_class, 1)
    job = create_job(spark, settings, job_class)
    job.catch_up()
    return job


def test_replaying_first_batch_updates_centroids_exactly_once(spark, settings):
    fail_after_batch(spark, settings, CentroidUpdates, 0)
    job = create_job(spark, settings, CentroidUpdates)
    # Cluster 0 has a prior weight of three users at 0.5 and gains points at 0.5 and 0.
    # Cluster 2 has a prior weight of two.
    expected = [
        (0, "cine", 0.4, 2),
        (2, "cine", 1.0, 1),
        (2, "futbol", 2 / 3, 1),
        (7, "golf", 9.0, 0),
    ]
    assert_rows(job.catch_up().filter("weight > 0"), expected)
    assert_rows(job.day.warehouse.model.read(), job.read().drop("members"))


def test_centroid_updates_resume_from_model_retrained_between_batches(spark, settings):
    job = create_job(spark, settings, CentroidUpdates)
    model_table = job.day.warehouse.model
    stale_weights = job.catch_up()
    stale_version = model_table.latest()
    model_table.write(
        spark.createDataFrame([(0, "cine", 0.0), (1, "cine", 0.8)], model_table.schema)
    )
    model_table.write_move(stale_weights, stale_version)
    write_source_file(
        settings.source_dir,
        "ad_events",
        example.events((1, 10, 100, "click"), first_id=99),
        1,
    )
    job.catch_up()
    assert_rows(model_table.read(), [(0, "cine", 0.0), (1, "cine", (3 * 0.8 + 1) / 4)])


def test_only_changed_users_are_republished(spark, settings):
    later_events = [
        (1, 10, 100, "click"),
        (2, 10, 100, "impression"),
        (3, 10, 100, ""),
        (4, 1, 1, ""),
    ]
    write_source_file(
        settings.source_dir,
        "ad_events",
        example.events(*later_events, at="2024-01-21", first_id=99),
        1,
    )
    with pytest.raises(MissingInputError, match="published"):
        create_job(spark, settings, ServingRefresh)
    jobs.publish_scores(ScoringDay(spark, RUN_DATE, settings))
    assert create_job(spark, settings, ServingRefresh).catch_up().count() == 5
    changes = spark.read.parquet(f"{settings.warehouse_dir}/serving_store/changes")
    value_template = "[{ 1: { 20: [ {200: %s} ] },2: { 20: [ {201: 0.000000} ] } } ]"
    expiry = utc("2024-01-29 05:00")
    expected = [
        ("1", value_template % "2.414214", expiry),
        ("4", value_template % "1.632456", expiry),
    ]
    assert_rows(changes.drop("action", "version"), expected)

    job = create_job(spark, settings, ServingRefresh)
    scores = job.day.warehouse.scores
    scores.write(spark.createDataFrame([], scores.schema), date(2024, 1, 21))
    write_source_file(
        settings.source_dir,
        "ad_events",
        example.events(*later_events, at="2024-01-22"),
        2,
    )
    with pytest.raises(StreamingQueryException, match="have been replaced"):
        job.catch_up()


@pytest.mark.parametrize("name", ["impression_outcomes", "user_tag_ctr"])
def test_rows_read_per_batch_do_not_grow_with_history(spark, settings, event_log, name):
    for batch in range(20):
        users = range(10 * batch, 10 * batch + 20)
        event_specs = [
            (user, 10, 100, event_type)
            for user in users
            for event_type in ("impression", "click")
        ]
        event_time = f"{date(2024, 1, 1) + timedelta(days=batch // 2)} {6 + batch % 2 * 12:02}:00"
        events = example.events(*event_specs, at=event_time, first_id=99 * batch)
        write_source_file(settings.source_dir, "ad_events", events, batch)
    batch_metrics = []

    class InstrumentedJob(STREAMS[name]):
        def store(self, batch, batch_id):
            start = event_log.position()
            super().store(batch, batch_id)
            batch_metrics.append(
                (event_log.rows_read(start), len(event_log.events("TaskEnd", start)))
            )

    create_job(spark, settings, InstrumentedJob).start(
        files_per_batch=1
    ).awaitTermination()
    rows_read, task_counts = map(list, zip(*batch_metrics, strict=True))
    # One batch also compacts the accumulated change sets (20 rows each), which reads only those rows.
    rows_read[CHANGE_SETS_PER_MERGE] -= 20 * CHANGE_SETS_PER_MERGE
    del task_counts[CHANGE_SETS_PER_MERGE]
    assert rows_read[1:] == [rows_read[1]] * 19 and max(task_counts[5:]) <= 1.2 * max(
        task_counts[1:5]
    )


def test_catalog_stream_and_backfill_quarantine_same_records(spark, odd, tmp_path):
    job = create_job(spark, Settings(odd.path, str(tmp_path)), CatalogUpsert)
    job.catch_up()
    upkeep.backfill_catalog(job.day)
    expected = odd.expected("feed_rejects")
    for quarantined in (
        spark.read.parquet(job.quarantine.path),
        job.day.warehouse.feed_quarantine.read_days(),
    ):
        assert_rows(quarantined.select(expected.column_names), expected)


def test_stream_with_date_scoped_state_requires_run_date(spark, settings):
    path_args = [
        "--sources",
        settings.source_dir,
        "--warehouse",
        settings.warehouse_dir,
    ]
    assert main(["stream", "user_tag_ctr", *path_args]) == 1


def test_event_landing_quarantines_incomplete_rows(spark, odd, tmp_path):
    path_args = ["--sources", odd.path, "--warehouse", str(tmp_path)]
    assert main(["stream", "event_landing", *path_args]) == 0
    job = EventLanding(ScoringDay(spark, RUN_DATE, Settings(odd.path, str(tmp_path))))
    incomplete_sql = """
        SELECT * FROM result
        WHERE user_id IS NULL OR campaign_id IS NULL OR offer_id IS NULL OR created_at IS NULL
    """
    quarantined = spark.read.parquet(job.quarantine.path).drop("batch")
    assert_rows(quarantined, odd.expected("utc_events", incomplete_sql))
    assert "2024-01-20" in job.events.folder.partition_values("event_date")


@pytest.mark.parametrize("kind", [UserRescoring, CentroidUpdates])
def test_stream_raises_when_required_model_is_missing(spark, tmp_path, kind):
    day = ScoringDay(spark, RUN_DATE, Settings(str(tmp_path), str(tmp_path / "stored")))
    with pytest.raises(MissingInputError, match="cluster_model"):
        kind(day)
