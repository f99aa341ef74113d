"""Tests for the approximate queries against exact results."""

from collections import Counter
from math import ceil, floor

import numpy as np
import pytest

from offerscore.operators.estimates import reach
from offerscore.queries import clusters, events, scores, similarity
from tests import brute_force
from tests.support import collect_sorted_rows


def test_approx_reach_is_within_tolerance(spark, tables):
    exact_query = """
        SELECT ['offer', 'campaign', '', 'total'][grouping(campaign_id, offer_id) + 1],
            campaign_id, offer_id, count(*), count(DISTINCT user_id)
        FROM result WHERE impression = 1 GROUP BY ROLLUP (campaign_id, offer_id)
    """
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2))
        for row in collect_sorted_rows(tables.expected("month_events", exact_query))
    ]
    assert (
        collect_sorted_rows(events.approx_offer_reach(spark, tables.path)) == expected
    )


def test_reach_is_invariant_to_duplicates_and_partitioning(spark):
    def estimate_reach(num_rows: int, num_partitions: int) -> set[int]:
        events_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "id % 100000 AS user_id", "1L AS campaign_id", "1L AS offer_id"
        )
        return {row.reach for row in reach(events_df).collect()}

    (baseline,) = estimate_reach(100_000, 1)
    assert baseline == pytest.approx(100_000, rel=0.05)
    assert estimate_reach(250_000, 7) == {baseline}


def test_approx_monthly_users_is_within_tolerance(spark, tables):
    exact_query = """
        SELECT run_date, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT event_date AS run_date FROM result)
        JOIN result ON event_date > run_date - INTERVAL 1 MONTH AND event_date <= run_date
        GROUP BY run_date
    """
    result = collect_sorted_rows(events.approx_monthly_users(spark, tables.path))
    assert [row[:3] for row in result] == [
        (day, event_count, pytest.approx(user_count, rel=0.03, abs=2))
        for day, event_count, user_count in collect_sorted_rows(
            tables.expected("complete_events", exact_query)
        )
    ]
    for *_, user_count, default_k in result:
        assert default_k == (
            round((user_count // 2) ** 0.5) if user_count > 5 else None
        )


def test_nearest_offers_approximate_brute_force(spark, tables):
    tag_vectors = brute_force.unit_tag_vectors(tables)
    row_index = {content: index for index, content in enumerate(tag_vectors.lines)}
    cosines = tag_vectors.values @ tag_vectors.values.T
    np.fill_diagonal(cosines, 0)
    result = collect_sorted_rows(similarity.approx_nearest_offers(spark, tables.path))
    assert len({row[:2] for row in result}) == len(result)
    assert max(Counter(row[0] for row in result).values()) == 5
    for content, neighbour, sim in result:
        assert (
            0 < sim == pytest.approx(cosines[row_index[content], row_index[neighbour]])
        )
    assert sum(row[2] for row in result) >= 0.9 * np.sort(cosines)[:, -5:].sum()


def assert_finds_lookalikes(spark, tables):
    profile_matrix = brute_force.profiles(tables)
    profiles = zip(profile_matrix.lines, profile_matrix.values, strict=True)
    user_vectors = {user: vector for user, vector in profiles if vector.any()}
    feature_matrix = np.array(list(user_vectors.values()))
    sorted_distances = np.sqrt(
        np.sort(brute_force.squared_distances(feature_matrix, feature_matrix))
    )
    fifth_nearest_distance = dict(
        zip(user_vectors, sorted_distances[:, 5], strict=True)
    )
    result = collect_sorted_rows(clusters.approx_lookalike_users(spark, tables.path))
    assert Counter(row[0] for row in result) == dict.fromkeys(user_vectors, 5)
    assert len({row[:2] for row in result if row[0] != row[1]}) == len(result)
    for user, neighbour, distance in result:
        assert distance == pytest.approx(
            np.linalg.norm(user_vectors[user] - user_vectors[neighbour])
        )
    assert (
        np.mean(
            [
                distance <= 1.1 * fifth_nearest_distance[user]
                for user, _, distance in result
            ]
        )
        >= 0.85
    )


def test_lookalike_users_approximate_brute_force(spark, tables):
    assert_finds_lookalikes(spark, tables)


@pytest.mark.usefixtures("nothing_fits")
def test_lookalike_users_when_cells_exceed_matrix_limit(spark, odd):
    assert_finds_lookalikes(spark, odd)
