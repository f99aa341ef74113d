"""Tests for source mixing: targets against hand-computed values, order against schedule integrals."""

from collections import Counter

import pytest

from offerscore.llm.curriculum import (
    expand_to_training_order,
    schedule_documents,
    assign_schedules_round_robin,
    count_scheduled_words,
)
from offerscore.llm.recipe import schedule_by_recipe
from offerscore.session import PARTITIONS_SETTING
from tests.llm.corpus import documents, edge_case_rows, split_words
from tests.support import assert_rows, collect_sorted_rows, session_settings


def make_corpus(spark, docs_per_source: dict[str | None, int]):
    """Build a corpus with the given number of ten-word documents per source."""
    rows = [
        (doc_id, "w " * 10, source)
        for doc_id, source in enumerate(Counter(docs_per_source).elements())
    ]
    return documents(spark, rows, "source string")


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    docs_df = make_corpus(spark, {"é": 1, None: 1, "a10": 1, "a2": 2, "Z": 1})
    expected = [
        ("Z", [5.0]),
        ("a10", [2.0]),
        ("a2", [1.0]),
        ("é", [5.0]),
        (None, [2.0]),
    ]
    assert_rows(assign_schedules_round_robin(docs_df, [[5], [2], [1]]), expected)


def test_redistributes_capped_source_shortfall_deterministically(spark):
    # Of 3,000 words, a is capped at 200. That pushes b over its cap of 1,000 and leaves 1,800 for
    # the null source.
    docs_df = make_corpus(spark, {"a": 10, "b": 50, None: 140})
    word_counts_df = count_scheduled_words(schedule_by_recipe(docs_df))
    assert_rows(
        word_counts_df.groupBy("row.source", "source_size", "target").sum("taken"),
        [("a", 100, 200.0, 200), ("b", 500, 1000.0, 1000), (None, 1400, 1800.0, 1800)],
    )
    assert_rows(word_counts_df.select("taken").distinct(), [(10,), (20,)])
    with session_settings(spark, {PARTITIONS_SETTING: "9"}):
        assert_rows(
            count_scheduled_words(schedule_by_recipe(docs_df.repartition(3))),
            word_counts_df,
        )


def test_training_order_follows_schedules(spark):
    schedule_rows = [
        ("rising", [0.0, 2.0]),
        ("steady", [1.0]),
        ("pausing", [3.0, 0.0, 0.0, 3.0]),
    ]
    schedules_df = spark.createDataFrame(
        schedule_rows, "source string, schedule array<double>"
    )
    docs_df = make_corpus(
        spark, {"rising": 400, "steady": 400, "pausing": 400, "unlisted": 300}
    )
    ordered_df = expand_to_training_order(
        schedule_documents(docs_df, schedules_df, budget=0.6)
    )
    rows = ordered_df.select("progress", "row.source").collect()
    assert [row.progress for row in rows] == sorted(row.progress for row in rows)
    for progress, pausing_fraction in [
        (1 / 6, 0.375),
        (1 / 3, 0.5),
        (2 / 3, 0.5),
        (1, 1),
    ]:
        actual = Counter(row.source for row in rows if row.progress <= progress)
        expected = {
            "rising": 300 * progress**2,
            "steady": 300 * progress,
            "pausing": 300 * pausing_fraction,
        }
        assert actual == pytest.approx(expected, abs=0.51)


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [(*row, None) for row in edge_case_rows()], "source string"
    )
    scheduled = schedule_documents(
        docs_df, assign_schedules_round_robin(docs_df, [[1]]), budget=9, max_epochs=3
    )
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in edge_case_rows()]
    expected = [(doc_id, size, 3 * size) for doc_id, size in sizes]
    assert_rows(
        count_scheduled_words(scheduled).select("row.doc_id", "size", "taken"), expected
    )
    rows_with_words = [
        row for row in collect_sorted_rows(docs_df) if split_words(row[1])
    ]
    assert_rows(
        expand_to_training_order(scheduled).select("row.*"), rows_with_words * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_handles_corpus_without_words(spark, rows):
    word_counts_df = count_scheduled_words(
        schedule_by_recipe(documents(spark, rows, "source string"))
    )
    assert_rows(word_counts_df.drop("row"), [(0, 0, 0.0, 0, None)] * len(rows))
