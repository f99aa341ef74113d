"""Tests that validate fitted models against NumPy reference fits and held-out clicks."""

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from offerscore.errors import ClusterCountError
from offerscore.functions.vectors import Centroids, SparseLines
from offerscore.learning import factors, kmeans, propensity
from offerscore.learning.refit import refine_centroids
from offerscore.learning.themes import find_themes
from offerscore.operators.model import ClusterModel
from offerscore.plans import promotion, upkeep
from offerscore.plans.day import ScoringDay, Settings
from offerscore.plans.runner import run
from offerscore.queries import clusters, daily, predictors, similarity
from offerscore.sources.inputs import SCHEMAS
from offerscore.sources.warehouse import USER_OFFER_SCHEMA
from tests import brute_force, example, odd_tables
from tests.brute_force import pivot
from tests.example import RUN_DATE
from tests.support import (
    Tables,
    assert_rows,
    write_source_file,
    collect_sorted_rows,
    session_settings,
    utc,
)


@pytest.mark.parametrize(
    ("users", "requested", "expected"),
    [(6, 0, 2), (13, 1, 2), (14, 0, 3), (150, 0, 9), (5, 3, 3)],
)
def test_resolve_cluster_count(users, requested, expected):
    assert kmeans.resolve_cluster_count(users, requested) == expected


@pytest.mark.parametrize(("users", "requested"), [(5, 0), (5, 5), (2, 2), (100, 101)])
def test_invalid_cluster_count_raises(users, requested):
    with pytest.raises(ClusterCountError):
        kmeans.resolve_cluster_count(users, requested)


def assert_good_fit(points, centroids, slack):
    cost = brute_force.cost(points, centroids)
    nearest = brute_force.squared_distances(points, centroids).argmin(axis=1)
    assert brute_force.within_cluster_sse(points, nearest) >= 0.99 * cost
    # Skip the baseline comparison on small datasets, where one outlier dominates a run's cost.
    if len(points) >= 300:
        assert cost <= slack * brute_force.median_kmeans_cost(points, len(centroids))


def test_training_converges_to_good_centroids(spark, tables):
    profiles = brute_force.profiles(tables)
    result = daily.train_user_clusters(spark, tables.path).toArrow()
    centroids = pivot(result, "cluster_id", "tag", "weight")
    num_clusters = round((len(profiles.lines) // 2) ** 0.5)
    assert (centroids.lines, centroids.columns) == (
        list(range(num_clusters)),
        profiles.columns,
    )
    assert result["k"].unique().to_pylist() == [num_clusters]
    nearest = brute_force.squared_distances(profiles.values, centroids.values).argmin(
        axis=1
    )
    cluster_sizes = pivot(result, "cluster_id", "tag", "members").values[:, 0]
    assert list(cluster_sizes) == list(np.bincount(nearest, minlength=num_clusters))
    assert_good_fit(profiles.values, centroids.values, slack=1.25)


@pytest.mark.parametrize(
    ("rates", "expected"),
    [([0.0] * 9, 1), ([0.0, 1.0, 2.0] * 3, 3), ([1e3**power for power in range(9)], 8)],
)
def test_cluster_count_is_capped_at_distinct_profile_count(spark, rates, expected):
    rows = [(user, {"cine": rate} if rate else {}) for user, rate in enumerate(rates)]
    profiles = spark.createDataFrame(rows, "user_id bigint, profile map<string,double>")
    tags = spark.sql("SELECT 'cine' AS tag")
    assert len(kmeans.train(profiles, tags, 8).centroids.ids) == expected


def assert_trains(spark, tables, num_clusters):
    result = daily.train_user_clusters(spark, tables.path, clusters=num_clusters)
    centroids = pivot(result.toArrow(), "cluster_id", "tag", "weight")
    assert centroids.lines == list(range(num_clusters))
    assert_good_fit(brute_force.profiles(tables).values, centroids.values, slack=1.25)


@pytest.mark.parametrize("count", [50, 150])
def test_training_many_clusters(spark, sample, count):
    assert_trains(spark, sample, count)


@pytest.mark.parametrize("count", [50, 150])
@pytest.mark.usefixtures("nothing_fits")
def test_training_when_model_exceeds_matrix_limit(spark, sample, count):
    assert_trains(spark, sample, count)


def test_training_with_small_seeding_sample(spark, sample, monkeypatch):
    monkeypatch.setattr("offerscore.learning.seeding.SAMPLE_BASE", 0)
    monkeypatch.setattr("offerscore.learning.seeding.SAMPLE_PER_CLUSTER", 10)
    assert_trains(spark, sample, 8)


def test_sweep_reports_cost_of_each_fit(spark, tables):
    profiles = brute_force.profiles(tables)
    result = clusters.cluster_count_sweep(spark, tables.path).toArrow()
    cluster_counts = [
        k for k in (2, 4, 8, 16) if k < len(np.unique(profiles.values, axis=0))
    ]
    assert sorted(result["k"].unique().to_pylist()) == cluster_counts
    for num_clusters in cluster_counts:
        fit = result.filter(pc.field("k") == num_clusters)
        centroids = pivot(fit, "cluster_id", "tag", "weight")
        assert (centroids.lines, centroids.columns) == (
            list(range(num_clusters)),
            profiles.columns,
        )
        cost = brute_force.cost(profiles.values, centroids.values)
        assert fit["cost"].unique().to_pylist() == [pytest.approx(cost)]
        assert_good_fit(profiles.values, centroids.values, slack=1.4)


def assert_refines_like_numpy(spark, tables):
    stored_weights = tables.sql("SELECT * FROM cluster_model")
    model = pivot(stored_weights, "cluster_id", "tag", "weight")
    profiles = brute_force.profiles(tables)
    points = profiles.values @ np.equal.outer(profiles.columns, model.columns)
    centroids, nearest, iterations = brute_force.run_lloyd(
        points, model.values, tolerance=0.01
    )
    assert_rows(
        clusters.refine_stored_centroids(spark, tables.path),
        [
            (
                cluster,
                tag,
                float(centroids[row, column]),
                int((nearest == row).sum()),
                iterations,
            )
            for row, cluster in enumerate(model.lines)
            for column, tag in enumerate(model.columns)
        ],
    )


def test_refinement_matches_lloyds_algorithm(spark, tables):
    assert_refines_like_numpy(spark, tables)


@pytest.mark.usefixtures("nothing_fits")
def test_refinement_when_model_exceeds_matrix_limit(spark, odd):
    assert_refines_like_numpy(spark, odd)


def test_refinement_scans_profiles_once_across_iterations(
    spark, event_log, monkeypatch
):
    monkeypatch.setattr("offerscore.learning.refit.TASK_PROFILES", 100)
    user_ids = np.arange(20_000)
    points = np.column_stack([user_ids**2 % 97, user_ids % 13]) / 4
    profiles = spark.range(len(user_ids)).selectExpr(
        "id AS user_id", "map('cine', id * id % 97 / 4, 'golf', id % 13 / 4) AS profile"
    )
    seeds = Centroids(
        np.array([2, 5, 9]), pa.array(["cine", "golf"]), points[[0, 2, 4]]
    )
    model = ClusterModel.from_weights(spark.createDataFrame(seeds.to_table()))
    start = event_log.position()
    fit = refine_centroids(profiles, model)
    assert event_log.rows_read(start) == len(user_ids)
    centroids, nearest, iterations = brute_force.run_lloyd(
        points, seeds.points, tolerance=0.01
    )
    assert fit.rounds == iterations > 5
    assert fit.model.centroids.points == pytest.approx(centroids, rel=1e-12)
    cluster_sizes = zip(seeds.ids.tolist(), np.bincount(nearest).tolist(), strict=True)
    assert_rows(
        fit.weights.select("cluster_id", "members").distinct(), list(cluster_sizes)
    )


@pytest.mark.parametrize(("drift", "measured_share"), [(0, 0.1), (40, 1.0)])
def test_iteration_prunes_only_centroids_that_cannot_be_nearest(
    monkeypatch, drift, measured_share
):
    rng = np.random.default_rng(0)
    tags = ["cine", "golf"]
    # On a grid, many profiles are equidistant from two or four centroids.
    points = np.indices((48, 48), float).reshape(2, -1).T
    seeds = points[(points % 4 == 0).all(axis=1)]
    assignments = brute_force.squared_distances(points, seeds).argmin(axis=1)
    user_counts = rng.integers(1, 9, len(points))
    entries = [
        [entry for entry in zip(tags, point, strict=True) if entry[1]]
        for point in points
    ]
    profiles = pa.array(entries, pa.map_(pa.string(), pa.float64()))
    batch = pa.record_batch(
        {"profile": profiles, "users": user_counts, "cluster_id": assignments}
    )
    centroids = Centroids(np.arange(len(seeds)), pa.array(tags), seeds)
    shifted = centroids._replace(
        points=seeds + rng.integers(-drift, drift + 1, seeds.shape)
    )
    pair_counts = []
    original_distances = SparseLines.distances

    def spy_distances(vectors, centroid_points):
        pair_counts.append(len(vectors) * len(centroid_points))
        return original_distances(vectors, centroid_points)

    monkeypatch.setattr(SparseLines, "distances", spy_distances)
    totals = shifted.member_totals(
        centroids.neighbourhoods(batch.sort_by("cluster_id"))
    )
    nearest = brute_force.squared_distances(points, shifted.points).argmin(axis=1)
    weights = np.equal.outer(shifted.ids, nearest) * user_counts
    assert (
        totals.tolist()
        == np.column_stack([weights @ points, weights.sum(axis=1)]).tolist()
    )
    assert sum(pair_counts) <= measured_share * weights.size


def test_retrain_fits_model_saves_to_model_dir_and_publishes(spark, sample, tmp_path):
    settings = Settings(
        sample.path, str(tmp_path / "stored"), model_dir=str(tmp_path / "model")
    )
    day = ScoringDay(spark, date(2024, 1, 21), settings)
    run(spark, "retrain", day.date, settings)
    assert not (tmp_path / "stored" / "cluster_model").exists()
    matrix = day.warehouse.matrix.read(day.date).toPandas()
    assert_good_fit(matrix.to_numpy()[:, 1:], day.model.centroids.points, slack=1.25)
    unexpired_sql = "SELECT store_key FROM result WHERE coalesce(expires_at > '2024-01-21 06:00', true)"
    keys = {
        *map(str, matrix["user_id"]),
        *sample.expected("utc_store", unexpired_sql)[0].to_pylist(),
    }
    assert_rows(day.serving_store.select("store_key"), [(key,) for key in keys])
    published = day.serving_store.where("expires_at = '2024-01-22 11:00:00Z'")
    assert published.count() == len(matrix)


def test_refine_model_saves_returned_model(spark, settings):
    refined = upkeep.refine_model(ScoringDay(spark, RUN_DATE, settings))
    saved = ScoringDay(spark, RUN_DATE, settings).model.weights
    assert_rows(saved, refined.drop("members", "rounds"))
    assert_rows(
        saved.where("tag = 'cine'").drop("tag"), [(0, 0.25), (2, 1.0), (7, 0.0)]
    )


@pytest.mark.parametrize(("clicked", "is_promoted"), [(202, True), (200, False)])
def test_candidate_model_is_promoted_only_if_better(
    spark, settings, clicked, is_promoted
):
    # The only centroid equals user 2's profile, so all their scores are 0 and offer 202 ranks last.
    write_source_file(
        settings.source_dir, "cluster_model", [(0, "cine", 1.0), (0, "futbol", 1.0)]
    )
    write_source_file(
        settings.source_dir,
        "offer_snapshots",
        [(RUN_DATE, 1, 20, 202, ["Cine"], "", "")],
        part=1,
    )
    later_events = example.events(
        (2, 20, clicked, "click"), at="2024-01-22", first_id=100
    )
    write_source_file(settings.source_dir, "ad_events", later_events, part=1)
    day = ScoringDay(spark, RUN_DATE, replace(settings, clusters=2))
    evaluation = promotion.promote_candidate(day)
    assert_rows(
        day.warehouse.model.read(), evaluation.candidate.weights if is_promoted else []
    )
    assert day.warehouse.trainings.days() == day.warehouse.scores.days() == []


def test_find_themes_uses_one_dimension_per_tag(spark):
    tag_sets = [[f"{prefix}{i}" for i in range(20_000)] for prefix in "ab"]
    rows = [
        ("a", tag_sets[0]),
        ("b", tag_sets[1]),
        ("c", tag_sets[0]),
        ("d", tag_sets[0][1:]),
    ]
    result = find_themes(
        spark.createDataFrame(rows, "content_id string, tags array<string>"), 8
    )
    a, b, c, d = (theme for *_, theme in collect_sorted_rows(result))
    assert a == c and sorted([a, b, d]) == [0, 1, 2]


def test_theme_sse_reduction_is_comparable_to_reference_kmeans(spark, tables):
    tag_vectors = brute_force.unit_tag_vectors(tables)
    result = (
        similarity.content_theme_clusters(spark, tables.path)
        .toArrow()
        .sort_by("content_id")
    )
    themes = result["theme"].to_numpy()
    points = tag_vectors.values
    assert result["content_id"].to_pylist() == tag_vectors.lines
    assert result["tag_count"].to_pylist() == list((points > 0).sum(axis=1))
    assert set(themes) <= set(range(8))
    distinct_assignments = np.unique(np.column_stack([points, themes]), axis=0)
    assert len(distinct_assignments) == len(np.unique(points, axis=0))
    total_sse = brute_force.within_cluster_sse(points, np.zeros(len(points)))
    sse_reduction = total_sse - brute_force.within_cluster_sse(points, themes)
    assert sse_reduction >= 0.6 * (
        total_sse - brute_force.median_kmeans_cost(points, 8)
    )


def test_theme_clustering_with_fewer_items_than_themes(spark, settings):
    rows = collect_sorted_rows(
        similarity.content_theme_clusters(spark, settings.source_dir)
    )
    assert sorted(theme for _, _, theme in rows) == [0, 1]


def assert_near_best_rank(preferences, rank):
    result = preferences.selectExpr(
        "*", "concat(campaign_id, '_', offer_id) AS offer"
    ).toArrow()
    click_matrix = pivot(result, "user_id", "offer", "clicked").values
    predicted = pivot(result, "user_id", "offer", "preference").values
    assert len(result) == click_matrix.size
    assert np.linalg.matrix_rank(predicted, tol=1e-8) <= rank
    optimal_error = np.square(
        np.linalg.svd(click_matrix, compute_uv=False)[rank:]
    ).sum()
    assert np.square(click_matrix - predicted).sum() <= 1.05 * optimal_error + 1e-6


def test_factorization_error_is_close_to_truncated_svd(spark, tables):
    result = predictors.click_factor_scores(spark, tables.path)
    clicks_sql = (
        "SELECT DISTINCT user_id, campaign_id, offer_id FROM result WHERE click = 1"
    )
    clicked_pairs = result.where("clicked").drop("clicked", "preference")
    assert_rows(clicked_pairs, tables.expected("month_events", clicks_sql))
    assert_near_best_rank(result, 8)


def test_factorization_reconstructs_low_rank_matrix(spark):
    rows = [
        (user, 1, offer)
        for user in range(200)
        for offer in range(40)
        if offer % 3 == user % 3
    ]
    clicks = spark.createDataFrame([*rows, (999, 2, 1)], USER_OFFER_SCHEMA)
    assert_near_best_rank(factors.predict_preferences(clicks, 8), 8)


@pytest.mark.usefixtures("nothing_fits")
def test_both_predictors_split_skewed_user_id_across_tasks(spark, event_log):
    events = spark.range(0, 40_000, 1, 16).selectExpr(
        "id * (id % 2) AS user_id",
        "1L AS campaign_id",
        "id AS offer_id",
        "'impression' AS event_type",
        "timestamp '2024-01-22' AS created_at",
        "array(1D) AS factors",
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    empty_snapshots = spark.createDataFrame([], SCHEMAS["offer_snapshots"])
    start = event_log.position()
    with session_settings(spark, small_partition_conf):
        assert (
            len(propensity.build_examples(events, empty_snapshots, RUN_DATE).collect())
            == 40_000
        )
        assert (
            factors._propagate_factors(events, 1).where("factors[0] = 20000").count()
            == 20_000
        )
    task_metrics = [task["Task Metrics"] for task in event_log.events("TaskEnd", start)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        < 10_000
    )


def test_propensity_predicts_held_out_week(spark, tables):
    result = predictors.click_propensity_model(spark, tables.path).toArrow()
    impressions_sql = """
        SELECT user_id, campaign_id, offer_id, max(click) = 1 FROM result
        GROUP BY ALL HAVING max(impression) = 1
    """
    assert_rows(
        result.drop_columns("probability"),
        tables.expected("later_events", impressions_sql),
    )
    probabilities = result["probability"].to_numpy()
    clicked = result["clicked"].to_numpy()
    assert ((probabilities > 0) & (probabilities < 1)).all()
    if len(result) >= 1000:
        assert brute_force.auc(probabilities, clicked) >= 0.58
        assert probabilities.mean() == pytest.approx(clicked.mean(), abs=0.08)


@pytest.mark.parametrize(("weeks", "examples"), [(None, 3), (2, 2), (1, 1)])
def test_propensity_trains_on_full_history_unless_weeks_is_set(
    spark, settings, weeks, examples
):
    days = [
        "2023-06-01",
        "2024-01-13",
        "2024-01-14",
        "2024-01-20",
        "2024-01-21",
        "2024-01-28",
    ]
    impressions = [
        example.events((1, 10, 100, "impression"), at=day)[0] for day in days
    ]
    write_source_file(settings.source_dir, "ad_events", impressions)
    read = ScoringDay(spark, RUN_DATE, settings).sources.read
    result = propensity.build_examples(
        read("ad_events"), read("offer_snapshots"), RUN_DATE, weeks
    )
    assert_rows(result.groupBy("is_training").count(), [(True, examples), (False, 1)])


def test_propensity_does_not_leak_clicks_after_run_date(spark, odd, tmp_path):
    rows = odd_tables.build_tables()
    rows["ad_events"] = [
        event
        for event in rows["ad_events"]
        if not (event[4] == "click" and event[5] and event[5] >= utc("2024-01-21"))
    ]
    with_clicks, without_clicks = (
        predictors.click_propensity_model(spark, tables.path).drop("clicked")
        for tables in (odd, Tables.write(tmp_path, **rows))
    )
    assert_rows(with_clicks, without_clicks)
