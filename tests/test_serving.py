"""Tests for the serialized entry format that the ad server reads."""

from datetime import timedelta

from pyspark.sql import functions as F

from offerscore.operators.serving import (
    get_invalid_entries,
    serialize_entries,
    parse_entries,
)
from offerscore.sources.inputs import SourceTables
from tests.support import assert_rows, utc

SCORE_SCHEMA = (
    "user_id bigint, page_id bigint, campaign_id bigint, offer_id bigint, score double"
)


def serialize_scores(scores):
    return serialize_entries(scores, utc("2024-01-20 06:00"), timedelta(hours=1))


def test_ids_are_sorted_lexicographically_and_scores_have_six_decimals(spark):
    rows = [
        (4, 1, 1, 1e40),
        (30, 7, 4, 1e-9),
        (30, 7, 30, 1234567.5),
        (30, 7, 3, 0.1234567),
        (30, 10, 1, 2.0),
    ]
    expected = (
        "[{ 30: { 10: [ {1: 2.000000} ],7: [ {3: 0.123457},{30: 1234567.500000},{4: 0.000000} ] },"
        f"4: {{ 1: [ {{1: {10**40}.000000}} ] }} }} ]"
    )
    scores = spark.createDataFrame([(8, *row) for row in rows], SCORE_SCHEMA)
    assert_rows(serialize_scores(scores), [("8", expected, utc("2024-01-20 07:00"))])


def test_large_entry_round_trips(spark):
    scores = (
        spark.range(20_000)
        .selectExpr("0L", "id % 3", "id % 7", "id * 100000000000000", "id / 8")
        .toDF("user_id", "page_id", "campaign_id", "offer_id", "score")
    )
    assert_rows(parse_entries(serialize_scores(scores)), scores)


def test_invalid_entries_are_reported_with_reason(spark, odd):
    invalid_entries = get_invalid_entries(
        SourceTables(spark, odd.path).read("serving_store")
    )
    assert_rows(
        invalid_entries.groupBy("reason").agg(
            F.sort_array(F.collect_list("store_key"))
        ),
        [
            ("foreign key", ["-4", "09", str(2**63), "x:1"]),
            ("malformed value", ["10", "11", "12", "15", "17"]),
            ("id out of range", ["13"]),
        ],
    )
