"""Tests for the nine jobs and their entry point, using an example with hand-computed scores."""

import dataclasses
from datetime import timedelta
from math import sqrt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offerscore.cli import main
from offerscore.errors import (
    ClusterCountError,
    EmptyInputError,
    MissingInputError,
    UnknownJobError,
    UnreadableFeedError,
)
from offerscore.plans import jobs
from offerscore.plans.day import ScoringDay, Settings, StoredDay
from offerscore.plans.runner import PIPELINES, run
from offerscore.queries.scores import unscorable_live_offers
from offerscore.sources.warehouse import Warehouse
from tests import example
from tests.example import RUN_DATE
from tests.support import (
    Tables,
    assert_rows,
    list_data_files,
    write_source_file,
    utc,
    write_uncommitted,
)

NEXT_DAY = RUN_DATE + timedelta(days=1)
# Offer 200 has affinity 0.5 for cluster 0 and 1 / sqrt(2) for cluster 2. User 1 is at distance 0
# from centroid 0, so that cluster adds nothing to their score. Offer 201 has no similar past offer.
EXPECTED_SCORES = [
    ("1", "1", "20", "200", 1.0),
    ("2", "1", "20", "200", 0.5 / sqrt(1.25) + sqrt(0.5) / 0.5),
    ("3", "1", "20", "200", 0.5 / 0.5 + sqrt(0.5) / sqrt(1.25)),
    *[(user, "2", "20", "201", 0.0) for user in "123"],
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Warehouse:
    """Run the daily pipeline through the CLI with a settings file and return the warehouse."""
    folder = tmp_path_factory.mktemp("day")
    sources = Tables.write(folder / "sources", **example.TABLES)
    (folder / "settings").write_text(
        f"--sources={sources.path}\n--warehouse={folder / 'stored'}\n"
    )
    assert (
        main(["run", "daily", "--date", str(RUN_DATE), f"@{folder / 'settings'}"]) == 0
    )
    return Warehouse(spark, folder / "stored")


def test_facts_exclude_impressions_of_unclicked_offers(finished):
    offer_100 = (1, 10, 100, ["Cine"])
    offer_101 = (1, 10, 101, ["Cine", "Fútbol"])
    unclicked = [(1, *offer_101), (2, *offer_100), (3, *offer_100), (3, *offer_101)]
    assert_rows(
        finished.facts.read(RUN_DATE),
        [
            (1, *offer_100, 1, 2, 0.5),
            (2, *offer_101, 1, 1, 1.0),
            *[(*row, 0, 0, 0.0) for row in unclicked],
        ],
    )


def test_matrix_has_one_column_per_normalised_tag(finished):
    matrix_df = finished.matrix.read(RUN_DATE)
    assert matrix_df.columns == ["user_id", "ctr_cine", "ctr_futbol"]
    assert_rows(matrix_df, [(1, 0.5, 0.0), (2, 1.0, 1.0), (3, 0.0, 0.0)])


def test_assignments_include_feature_vector(finished):
    user_1_features = [("cine", 0.5)]
    user_2_features = [("cine", 1.0), ("futbol", 1.0)]
    expected = [
        (1, user_1_features, 0, 0.0),
        (2, user_2_features, 2, 0.5),
        (3, [], 0, 0.5),
    ]
    assert_rows(finished.assignments.read(RUN_DATE).drop("model_version"), expected)


def test_scores_match_hand_computed_values(finished):
    assert_rows(finished.scores.read(RUN_DATE), EXPECTED_SCORES)


def test_publish_upserts_scored_users_and_drops_expired_entries(finished):
    value_template = "[{ 1: { 20: [ {200: %s} ] },2: { 20: [ {201: 0.000000} ] } } ]"
    expiry = utc("2024-01-21 11:00")
    assert_rows(
        finished.serving_store.read(),
        [
            ("1", value_template % "1.000000", expiry),
            ("2", value_template % "1.861427", expiry),
            ("3", value_template % "1.632456", expiry),
            ("alive", "y", utc("2024-01-20 06:00:01")),
        ],
    )


def test_resume_reruns_only_incomplete_or_stale_jobs(spark, settings):
    warehouse = Warehouse(spark, settings.warehouse_dir)
    for job in PIPELINES["scoring"][:-1]:
        run(spark, job, RUN_DATE, settings)
    partial_scores_df = spark.createDataFrame(
        EXPECTED_SCORES[:2], warehouse.scores.schema
    )
    warehouse.scores.write(partial_scores_df, NEXT_DAY)
    committed_files = list_data_files(settings.warehouse_dir)
    write_uncommitted(partial_scores_df, warehouse.scores.day_folder(RUN_DATE).path)
    with pytest.raises(MissingInputError):
        run(spark, "publish_scores", RUN_DATE, settings)

    assert run(spark, "scoring", RUN_DATE, settings, resume=True) == ["score_users"]
    assert_rows(warehouse.scores.read(RUN_DATE), EXPECTED_SCORES)
    assert committed_files < list_data_files(settings.warehouse_dir)
    assert run(spark, "scoring", RUN_DATE, settings, resume=True) == []

    # Scores older than an input are recomputed with the model used for the cluster assignments.
    warehouse.model.write(
        spark.createDataFrame([(0, "cine", 9.0)], warehouse.model.schema)
    )
    run(spark, "total_cluster_ctr", RUN_DATE, settings)
    assert run(spark, "scoring", RUN_DATE, settings, resume=True) == ["score_users"]
    assert_rows(warehouse.scores.read(RUN_DATE), EXPECTED_SCORES)


def test_publish_is_idempotent(spark, settings, finished):
    warehouse = Warehouse(spark, settings.warehouse_dir)
    warehouse.scores.write(finished.scores.read(RUN_DATE), RUN_DATE)
    for _ in range(2):
        run(spark, "publish_scores", RUN_DATE, settings)
    assert_rows(warehouse.serving_store.read(), finished.serving_store.read())


def test_training_replaces_model_and_centroids_round_trip(spark, settings):
    with pytest.raises(ClusterCountError):
        jobs.train_clusters(ScoringDay(spark, RUN_DATE, settings))
    day = ScoringDay(spark, RUN_DATE, dataclasses.replace(settings, clusters=2))
    jobs.train_clusters(day)
    centroids = day.on(NEXT_DAY).model.centroids
    assert centroids.tags.to_pylist() == ["cine", "futbol"]
    assert_rows(
        day.warehouse.trainings.read(RUN_DATE).drop("members", "k"),
        centroids.to_table(),
    )


def test_clustered_users_without_facts_are_grouped_under_null_content(
    spark, settings, finished
):
    warehouse = Warehouse(spark, settings.warehouse_dir)
    warehouse.facts.write(finished.facts.read(RUN_DATE), RUN_DATE)
    assignments = [
        (2, {}, 2, 0.0, None),
        (98, {}, 2, 0.0, None),
        (99, {}, 4, 0.0, None),
    ]
    warehouse.assignments.write(
        spark.createDataFrame(assignments, warehouse.assignments.schema), RUN_DATE
    )
    run(spark, "total_cluster_ctr", RUN_DATE, settings)
    assert_rows(
        warehouse.cluster_ctr.read(RUN_DATE),
        [
            (2, "1_10_100", 1, 0, 0, 0.0),
            (2, "1_10_101", 1, 1, 1, 1.0),
            (2, None, 1, None, 0, 0.0),
            (4, None, 1, None, 0, 0.0),
        ],
    )


def test_fact_table_is_scanned_once(spark, settings, finished, event_log):
    warehouse = Warehouse(spark, settings.warehouse_dir)
    warehouse.assignments.write(finished.assignments.read(RUN_DATE), RUN_DATE)
    user_ids = F.expr("explode(sequence(0L, 4999L))")
    single_user_df = finished.facts.read(RUN_DATE).filter("user_id = 1")
    warehouse.facts.write(single_user_df.withColumn("user_id", user_ids), RUN_DATE)
    log_offset = event_log.position()
    run(spark, "total_cluster_ctr", RUN_DATE, settings)
    assert 10_000 <= event_log.rows_read(log_offset) < 15_000


def test_unscorable_live_offers_reports_each_reason(spark, settings):
    extra_snapshots = [
        (RUN_DATE - timedelta(days=1), 1, 10, 102, ["Golf"], None, None),
        (RUN_DATE, 1, 20, 202, ["golf"], None, None),
        (RUN_DATE, 1, 20, 203, [None], None, None),
    ]
    write_source_file(settings.source_dir, "offer_snapshots", extra_snapshots, part=1)
    assert_rows(
        unscorable_live_offers(spark, settings.source_dir).select("offer_id", "reason"),
        [(201, "nothing_similar"), (202, "similar_unclicked"), (203, "untagged")],
    )


def test_rejects_unknown_job(spark, settings):
    with pytest.raises(UnknownJobError, match="score_users"):
        run(spark, "score", RUN_DATE, settings)


@pytest.mark.parametrize("job", PIPELINES["retrain"][2:])
def test_job_fails_on_missing_upstream_output(spark, settings, job):
    with pytest.raises(MissingInputError):
        run(spark, job, RUN_DATE, settings)
    assert not Path(settings.warehouse_dir).exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.build_matrix, "tag_ctr"),
        (jobs.train_clusters, "matrix"),
        (jobs.assign_clusters, "matrix"),
        (jobs.compare_contents, "old_content_tags"),
        (jobs.compare_contents, "new_content_tags"),
        (jobs.total_cluster_ctr, "assignments"),
        (jobs.total_cluster_ctr, "facts"),
        (jobs.score_users, "assignments"),
        (jobs.score_users, "similarities"),
        (jobs.score_users, "cluster_ctr"),
        (jobs.publish_scores, "scores"),
    ],
)
def test_job_fails_on_empty_input(spark, settings, finished, job, table):
    day = StoredDay(
        spark, RUN_DATE, Settings(settings.source_dir, finished.folder.path)
    )
    empty_table = getattr(Warehouse(spark, settings.warehouse_dir), table)
    empty_table.write(getattr(finished, table).read(RUN_DATE).limit(0), RUN_DATE)
    setattr(day.warehouse, table, empty_table)
    files_before = list_data_files(finished.folder.path)
    with pytest.raises(EmptyInputError):
        job(day)
    assert list_data_files(finished.folder.path) == files_before


@pytest.mark.parametrize(
    "lack",
    [
        {"ad_events": []},
        {"offer_snapshots": []},
        {"campaign_feed": [(1, utc("2024-01-20"), "[]")]},
    ],
    ids=["events", "past offers", "live offers"],
)
def test_no_fact_tables_are_written_if_any_would_be_empty(spark, settings, lack):
    Tables.write(Path(settings.source_dir), **{**example.TABLES, **lack})
    with pytest.raises(EmptyInputError):
        run(spark, "daily", RUN_DATE, settings)
    written_dirs = {folder.name for folder in Path(settings.warehouse_dir).iterdir()}
    assert written_dirs == {"offer_snapshots", "quarantine"}


def test_scoring_fails_without_model(spark, tmp_path):
    for name in ("ad_events", "offer_snapshots"):
        write_source_file(tmp_path, name, example.TABLES[name])
    day = ScoringDay(spark, RUN_DATE, Settings(str(tmp_path), str(tmp_path / "stored")))
    with pytest.raises(MissingInputError, match="cluster_model"):
        jobs.score_users(day)


def test_ingest_quarantines_invalid_records_and_keeps_valid_ones(spark, settings):
    # These synthetic payloads are intentionally malformed.
    payload = """[
        {"id": 1, "from": "2024-01-01", "to": "2024-01-31", "offers": [{"id": 8}, {}]},
        {"id": 2, "pageId": 4, "pageId": 5, "status": "PAUSED",
         "from": "2024-01-20T23:00", "to": "2024-01-20",
         "offers": [{"id": "x"}, {"id": 9, "tags": [{"name": "a"}, {}, {"name": "b"}]}]}
    ]"""
    fetched_at = utc("2024-01-20 06:00")
    write_source_file(
        settings.source_dir,
        "campaign_feed",
        [(3, fetched_at, payload), (4, fetched_at, payload[:50])],
    )
    day = ScoringDay(spark, RUN_DATE, settings)
    assert jobs.ingest_catalog(day) == {"payload": 1, "campaign": 1, "offer": 2}
    assert_rows(
        day.warehouse.snapshots.read(RUN_DATE),
        [(5, 2, 9, ["b", None, "a"], "2024-01-20T23:00", "2024-01-20")],
    )
    assert_rows(
        day.warehouse.feed_quarantine.read(RUN_DATE).drop("fetched_at", "text"),
        [
            (3, "campaign", 0, None, "no page_id"),
            (3, "offer", 0, 1, "no offer_id"),
            (3, "offer", 1, 0, "no offer_id"),
            (4, "payload", None, None, "malformed"),
        ],
    )


def test_ingest_fails_if_no_response_is_readable(spark, settings):
    # Simulate an HTML error page returned instead of the campaign JSON.
    write_source_file(
        settings.source_dir,
        "campaign_feed",
        [(1, utc("2024-01-20"), "<html>Busy</html>")],
    )
    with pytest.raises(UnreadableFeedError):
        run(spark, "daily", RUN_DATE, settings)
    assert Warehouse(spark, settings.warehouse_dir).snapshots.days() == []


def test_cli_returns_nonzero_exit_code_on_failure(spark, settings):
    path_args = [
        "--sources",
        settings.source_dir,
        "--warehouse",
        settings.warehouse_dir,
    ]
    assert main(["run", "publish_scores", *path_args]) == 1


def test_reads_source_from_catalog_table(spark, settings):
    events_df = spark.read.parquet(f"{settings.source_dir}/ad_events.parquet")
    events_df.filter("user_id = 2").createOrReplaceTempView("tracker_log")
    args = ["run", "merge_daily_counts", "--date", "2024-01-15", "--sources", "unused"]
    args += ["--warehouse", settings.warehouse_dir, "--table", "ad_events"]
    assert main([*args, "no_such_log"]) == 1
    assert main([*args, "tracker_log"]) == 0
    counts_df = Warehouse(spark, settings.warehouse_dir).daily_counts.read_days()
    assert_rows(counts_df.drop("event_date"), [(2, 10, 101, 1, 1)])


def test_cli_writes_query_result_for_given_date(spark, settings, tmp_path):
    output_path = str(tmp_path / "answer")
    args = [
        "--sources",
        settings.source_dir,
        "--date",
        "2024-02-14",
        "--output",
        output_path,
    ]
    assert main(["query", "clicked_offer_ctr", *args]) == 0
    assert_rows(
        spark.read.parquet(output_path),
        [(1, 10, 100, 1, 2, 0.5), (2, 10, 101, 1, 1, 1.0)],
    )


def test_cli_prints_query_result_without_output_path(spark, settings, capsys):
    assert main(["query", "clicked_offer_ctr", "--sources", settings.source_dir]) == 0
    assert "|1|10|100|1|2|0.5|" in capsys.readouterr().out.replace(" ", "")
