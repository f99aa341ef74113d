"""Tests for tag normalization, date ranges and distance calculations."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from offerscore.functions.dates import DateRange, event_month_range
from offerscore.functions.tags import standard_tag
from offerscore.functions.vectors import SparseLines
from offerscore.operators.clusters import assign_nearest_cluster
from offerscore.operators.model import ClusterModel
from offerscore.operators.scoring import Scorer, score_sort_key
from offerscore.session import MATRIX_LIMIT
from tests import brute_force
from tests.support import assert_rows, session_settings


def test_standard_tags(spark):
    expected = [
        ("FÚTBOL Sala", "futbol_sala"),
        (" España\t", "_españa\t"),
        ("Güè", "güè"),
    ]
    tags = spark.createDataFrame([row[:1] for row in expected], "tag string")
    assert_rows(tags.select("tag", standard_tag("tag")), expected)
    assert_rows(tags.select("tag", standard_tag(standard_tag("tag"))), expected)


@pytest.mark.parametrize(
    ("run_date", "first"),
    [
        ("2024-01-20", "2023-12-21"),
        ("2024-03-28", "2024-02-29"),
        ("2024-03-31", "2024-03-01"),
    ],
)
def test_event_month_range_spans_one_calendar_month(run_date, first):
    run_date = date.fromisoformat(run_date)
    first = date.fromisoformat(first)
    assert event_month_range(run_date) == DateRange(first, run_date)


RATES = st.builds(
    lambda clicks, impressions: clicks / impressions,
    st.integers(0, 10**6),
    st.integers(1, 50),
)


@settings(deadline=None)
@given(arrays(float, (6, 4), elements=RATES), arrays(float, (3, 4), elements=RATES))
def test_sparse_distances_preserve_exact_ties_and_zeros(points, other_points):
    centroids = np.vstack([other_points, points[:2], other_points])
    sparse = SparseLines(*points.nonzero(), points[points != 0], points.shape)
    ((_, actual),) = sparse.distances(centroids)
    expected = brute_force.squared_distances(points, centroids)
    assert actual == pytest.approx(expected, rel=1e-7, abs=0)
    assert list(actual.argmin(axis=1)) == list(expected.argmin(axis=1))


def test_scorer_scores_all_offers_and_ignores_unknown_tags(spark):
    num_offers = 1_025
    weights = spark.sql("SELECT 3L AS cluster_id, 'a' AS tag, 2D AS weight")
    model = ClusterModel.from_weights(weights)
    affinity = spark.range(num_offers).selectExpr(
        "concat('1_1_', id) AS content_id", "3L AS cluster_id", "double(id) AS affinity"
    )
    profiles = spark.createDataFrame(
        [(1, {}), (2, {"a": 6.0, "unknown": 1.0})],
        "user_id bigint, profile map<string,double>",
    )
    assert_rows(
        Scorer(model, affinity, affinity)
        .score(profiles)
        .select("user_id", "offer_id", "score"),
        [
            (user, offer, offer / (2 * user))
            for user in (1, 2)
            for offer in range(num_offers)
        ],
    )


@pytest.mark.parametrize(
    "limit", [MATRIX_LIMIT.default, 8 * 2**20], ids=["whole", "in blocks"]
)
def test_scoring_5000_clusters_and_1000_offers_avoids_pairwise_shuffle(
    spark, event_log, limit
):
    user_rates = np.arange(1, 201) + 0.25
    clusters = np.arange(5_000)
    num_offers = 1_000
    cluster_df = spark.range(len(clusters)).selectExpr(
        "id AS cluster_id",
        "'a' AS tag",
        "double(id) AS weight",
        f"concat('1_1_', id % {num_offers}) AS content_id",
        "1D AS affinity",
    )
    rows = [(user, {"a": float(rate)}) for user, rate in enumerate(user_rates, 1)]
    profiles = spark.createDataFrame(rows, "user_id bigint, profile map<string,double>")
    start = event_log.position()
    with session_settings(spark, {MATRIX_LIMIT.setting: str(limit)}):
        model = ClusterModel.from_weights(cluster_df)
        scorer = Scorer(model, cluster_df.select("content_id").distinct(), cluster_df)
        scores = brute_force.pivot(
            scorer.score(profiles).toArrow(), "user_id", "offer_id", "score"
        )
        assert assign_nearest_cluster(profiles, model).filter(
            "user_id = cluster_id"
        ).count() == len(user_rates)
    weights = 1 / np.abs(user_rates[:, None] - clusters)
    np.testing.assert_allclose(
        scores.values, weights.reshape(len(user_rates), -1, num_offers).sum(axis=1)
    )
    task_metrics = [task["Task Metrics"] for task in event_log.events("TaskEnd", start)]
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 50_000
    )


def test_score_with_tallies_joins_all_counts_for_skewed_user_id(spark):
    affinity = spark.range(90_000).selectExpr(
        "concat('1_1_', id) AS content_id", "0L AS cluster_id", "1D AS affinity", "id"
    )
    event_counts = affinity.filter("id % 3 > 0").selectExpr(
        "7L AS user_id",
        "1L AS campaign_id",
        "id AS offer_id",
        "id AS clicks",
        "1L AS impressions",
    )
    model = ClusterModel.from_weights(
        spark.sql("SELECT 0L cluster_id, 'a' tag, 1D weight")
    )
    profiles = spark.sql("SELECT 7L AS user_id, map('a', 2D) AS profile")
    # Checkpoint both sides so Spark cannot constant-fold user_id out of the join.
    profiles = profiles.localCheckpoint()
    event_counts = event_counts.localCheckpoint()
    result = Scorer(model, affinity, affinity).score_with_tallies(
        profiles, event_counts, "left"
    )
    assert (
        result.filter("clicks <=> if(offer_id % 3 > 0, offer_id, NULL)").count()
        == 90_000
    )


def test_score_sort_key_matches_published_rounding(spark):
    scores = [
        0.0078125,
        0.0078128,
        0.0078124,
        1.0000005,
        2.0000005,
        5e-7,
        0.0,
        123456.7890125,
    ]
    df = spark.createDataFrame([(score,) for score in scores], "score double")
    published = df.selectExpr("double(cast(score AS decimal(20, 6)) * 1000000)")
    assert df.select(score_sort_key()).collect() == published.collect()
