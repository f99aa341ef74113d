"""Test the reports against the hand-computed example plus a week of synthetic follow-up data.

For all three users, offer 200 scores above 0 and offer 201 scores 0. Users 1 and 3 are in cluster 0.
"""

import json
from datetime import date
from math import log2, sqrt

import pytest

from offerscore import queries
from offerscore.queries.scores import cold_start_validation
from tests import example
from tests.example import RUN_DATE, campaign
from tests.support import Tables, assert_rows, write_source_file, utc

RANK_2_DISCOUNT = 1 / log2(3)
LATER_EVENTS = example.events(
    *[(user, 20, offer, "impression") for user in (1, 3) for offer in (200, 201)],
    (1, 20, 201, "click"),
    (3, 20, 200, "click"),
    (3, 20, 200, "click"),
    (2, 20, 200, "impression"),
    (1, 30, 300, "impression"),
    at="2024-01-22",
    first_id=100,
)
# User 3 has an impression and a click on offer 201 this month, making it the most popular offer.
POPULAR_OFFER_EVENTS = example.events(
    (3, 20, 201, "impression"), (3, 20, 201, "click"), first_id=50
)
BOOKED_PAYLOAD = json.dumps([campaign(1, 30, {300: ["Golf"]}, status="DRAFT")])
TWO_PAGE_ENTRY = "[{ 1: { 10: [ {100: 0.9},{101: 0.7} ] },2: { 10: [ {101: 0.1} ] } } ]"
STORE = [
    (
        "1",
        "[{ 1: { 10: [ {100: 0.5},{101: 0.7} ],20: [ {200: 0.25} ] } } ]",
        utc("2024-01-22"),
    ),
    ("2", TWO_PAGE_ENTRY, utc("2024-01-16")),
    ("3", "[{ 1: { 10: [ {100: 0.5} ] } } ]", utc("2024-01-16 17:00")),
]
EXPECTED = {
    "ranking_backtest": [(1, 1, 2, 1, RANK_2_DISCOUNT), (3, 1, 1, 1, 1.0)],
    "popularity_baseline_backtest": [
        (1, 1, 1, 1, 1.0, 2, 1, RANK_2_DISCOUNT),
        (3, 1, 2, 1, RANK_2_DISCOUNT, 1, 1, 1.0),
    ],
    # Five exposures, ordered by score: users 2, 3 and 1 on offer 200, then users 1 and 3 on offer 201.
    "score_decile_lift": [
        (decile, 1, 1, clicks, float(clicks), clicks / 0.6)
        for decile, clicks in [(1, 0), (3, 2), (5, 0), (7, 1), (9, 0)]
    ],
    # One positive outranks both negatives; the other ties with one negative.
    "score_auc_by_cluster": [(0, 2, 2, 2.5 / 4), (2, 0, 1, None)],
    "score_explanation": [
        (1, 1, "1_20_200", "1_10_101", 1.0),
        (2, 1, "1_20_200", "1_10_101", sqrt(0.5) / 0.5),
        (2, 2, "1_20_200", "1_10_100", 0.5 / sqrt(1.25)),
        (3, 1, "1_20_200", "1_10_100", 1.0),
        (3, 2, "1_20_200", "1_10_101", sqrt(0.5) / sqrt(1.25)),
    ],
    "first_place_shares": [(1, 20, 200, 3, 1.0), (2, 20, 201, 3, 1.0)],
    "score_drift": [
        (1, 1, 1, 2, 0.75, 0.75),
        (2, 0, 2, 3, None, None),
        (3, 0, 2, 1, None, None),
    ],
    # Users 1 and 3 are 0.25 apart, at distances 1.25 and 2 from user 2 (a singleton cluster).
    "cluster_silhouette": [(0, 2, (1 / 1.25 + 1.75 / 2) / 2), (2, 1, 0.0)],
    # In cluster 0, offers 200, 201 and 300 rank 3, 1.5 and 1.5 by estimate, and 3, 2 and 1 by observed rate.
    "cold_start_validation": [(0, 3, 3, 5, round(sqrt(0.75), 9)), (2, 1, 0, 1, None)],
    # Boundary cases: user 1's entry expires just as their later events occur; user 3's has just become valid.
    "serving_log_replay": [
        (9, 2, 10, 101, 2, 1, 0.1, True),
        (50, 3, 20, 201, None, None, None, True),
    ],
    "catalog_version_history": [
        (1, 10, 100, 1, date(2024, 1, 10), date(2024, 1, 10), ["cine"], False),
        (1, 10, 100, 2, date(2024, 1, 11), date(2024, 1, 11), ["retagged"], False),
        (
            1,
            10,
            101,
            1,
            date(2024, 1, 10),
            date(2024, 1, 10),
            ["cine", "futbol"],
            False,
        ),
        (1, 20, 200, 1, RUN_DATE, date(2024, 1, 21), ["cine"], True),
        (2, 20, 201, 1, RUN_DATE, date(2024, 1, 21), ["motor"], True),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory, all_at_once):
    rows_by_table = example.TABLES | {
        "ad_events": example.TABLES["ad_events"] + POPULAR_OFFER_EVENTS + LATER_EVENTS,
        "campaign_feed": [
            *example.TABLES["campaign_feed"],
            (3, utc("2024-01-21"), BOOKED_PAYLOAD),
        ],
        "serving_store": STORE,
    }
    source_dir = Tables.write(tmp_path_factory.mktemp("reports"), **rows_by_table).path
    return all_at_once(
        test_by_hand,
        lambda name: queries.get_query_registry()[name](spark, source_dir).toArrow(),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_by_hand(reports, name):
    assert_rows(reports[name].result(), EXPECTED[name])


def test_cold_start_validation_skips_offers_without_impressions(
    spark, settings, event_log
):
    unserved_offers = {offer: ["cine"] for offer in range(1_000, 1_300)}
    payload = json.dumps([campaign(1, 40, unserved_offers)])
    write_source_file(
        settings.source_dir, "campaign_feed", [(3, utc("2024-01-21"), payload)], part=1
    )
    write_source_file(settings.source_dir, "ad_events", LATER_EVENTS, part=1)
    log_offset = event_log.position()
    assert_rows(
        cold_start_validation(spark, settings.source_dir),
        [(0, 2, 3, 4, 1.0), (2, 1, 0, 1, None)],
    )
    # Two clusters have clicks on the tag, so estimating these offers would produce two rows per offer.
    assert max(event_log.rows_made(log_offset)) < 2 * len(unserved_offers)


def test_cold_start_validation_handles_missing_incomplete_and_duplicate_events(
    spark, settings
):
    assert cold_start_validation(spark, settings.source_dir).isEmpty()

    campaigns = [
        campaign(1, 30, {300: ["Golf"], 301: [None]}),
        campaign(2, 30, {300: ["Cine", None]}),
    ]
    later_events = example.events(
        # The impression and the click on offer 300 come from different users in the same cluster.
        (1, 30, 300, "impression"),
        (3, 30, 300, "click"),
        (1, 20, 201, "impression"),
        # None of these events produces a validation sample.
        (1, 20, 200, "click"),
        (1, 20, 200, None),
        (None, 20, 200, "impression"),
        (2, 20, None, "impression"),
        (2, 30, 301, "impression"),
        at="2024-01-22",
        first_id=100,
    )
    write_source_file(
        settings.source_dir,
        "campaign_feed",
        [(3, utc("2024-01-21"), json.dumps(campaigns))],
        part=1,
    )
    write_source_file(settings.source_dir, "ad_events", later_events * 2, part=1)
    assert_rows(cold_start_validation(spark, settings.source_dir), [(0, 2, 2, 4, 1.0)])
