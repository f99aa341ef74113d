"""Tests that incremental jobs are idempotent and leave unaffected data unchanged."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from offerscore.errors import MissingInputError
from offerscore.operators.similarity import similarity_table
from offerscore.plans import jobs, upkeep
from offerscore.plans.day import ScoringDay, Settings
from offerscore.sources.versioned import VersionedTable
from tests import example
from tests.example import RUN_DATE
from tests.support import (
    assert_rows,
    list_data_files,
    write_source_file,
    collect_sorted_rows,
    write_uncommitted,
)

CLICK = (1, 10, 100, "click")
IMPRESSION = (1, 10, 100, "impression")


@pytest.fixture
def day(spark, settings) -> ScoringDay:
    return ScoringDay(spark, RUN_DATE, settings)


def test_catalog_backfill_is_idempotent(day):
    snapshots = day.warehouse.snapshots
    upkeep.backfill_catalog(day)
    initial_rows = collect_sorted_rows(snapshots.read_days())
    partition_path = snapshots.day_folder(date(2024, 1, 10)).path
    initial_files = list_data_files(partition_path)
    upkeep.backfill_catalog(day)
    assert [snapshot_date.day for snapshot_date in snapshots.days()] == [10, 11, 20, 21]
    assert_rows(snapshots.read_days(), initial_rows)
    assert list_data_files(partition_path) == initial_files


def test_tag_ctr_backfill_overwrites_only_partitions_in_range(day):
    table = day.warehouse.tag_ctr_history
    stale_dates = [date(2024, 1, 13), date(2024, 1, 14)]
    for stale_date in stale_dates:
        table.write(
            day.spark.createDataFrame([(9, "Stale", 1.0)], table.schema), stale_date
        )
    upkeep.backfill_tag_ctr(day)
    assert len(table.days()) == 8
    assert_rows(table.read_days(stale_dates), [(stale_dates[0], 9, "Stale", 1.0)])
    assert_rows(
        table.read(RUN_DATE), [(1, "Cine", 0.5), (2, "Cine", 1.0), (2, "Fútbol", 1.0)]
    )


def test_appending_new_users_is_idempotent(day):
    new_events = example.events(
        CLICK, (4, 10, 100, "close"), at="2024-01-22", first_id=100
    )
    write_source_file(day.settings.source_dir, "ad_events", new_events, part=1)
    jobs.score_users(day)
    files_before_append = list_data_files(day.settings.warehouse_dir)

    appended_df = upkeep.append_newcomers(day)
    scores_df = day.warehouse.scores.read(RUN_DATE)
    assert_rows(scores_df.filter("user_id = 4"), appended_df)
    assert_rows(
        appended_df.drop("user_id"), scores_df.filter("user_id = 3").drop("user_id")
    )
    files_after_append = list_data_files(day.settings.warehouse_dir)
    assert files_before_append < files_after_append

    assert upkeep.append_newcomers(day).isEmpty()
    assert list_data_files(day.settings.warehouse_dir) == files_after_append


def test_partial_append_is_not_visible_and_recovers_on_retry(day, monkeypatch):
    new_events = example.events((4, 10, 100, "close"), at="2024-01-22", first_id=100)
    write_source_file(day.settings.source_dir, "ad_events", new_events, part=1)
    jobs.score_users(day)

    def simulate_partial_write(table, df):
        write_uncommitted(df.limit(1), table.version_folder(0).path)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "write", simulate_partial_write)
        upkeep.append_newcomers(day)
    assert day.warehouse.scores.read(RUN_DATE).filter("user_id = 4").isEmpty()
    upkeep.append_newcomers(day)
    new_user_scores_df = day.warehouse.scores.read(RUN_DATE).filter("user_id = 4")
    assert_rows(new_user_scores_df.select("offer_id"), [("200",), ("201",)])


def test_merge_handles_replayed_extended_out_of_order_and_interrupted_loads(day):
    table = day.warehouse.daily_counts
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    schema = day.sources.read("ad_events").schema
    initial_events = example.events(CLICK, IMPRESSION, at="2024-01-01")
    loads = {
        1: initial_events + example.events(IMPRESSION, at="2024-01-02", first_id=10),
        2: example.events(CLICK, at="2024-01-01", first_id=20),
        3: initial_events + example.events(IMPRESSION, at="2024-01-01", first_id=30),
    }

    def merge(load_id: int) -> None:
        upkeep.merge_load(
            day.warehouse, day.spark.createDataFrame(loads[load_id], schema), load_id
        )

    merge(1)
    second_day_files = list_data_files(table.day_folder(second_day).path)
    for load_id in (3, 3, 2):
        merge(load_id)
    assert_rows(
        table.read_days(),
        [(first_day, 1, 10, 100, 2, 2), (second_day, 1, 10, 100, 0, 1)],
    )

    loads[3] += example.events(
        IMPRESSION, (2, 10, 100, "click"), at="2024-01-01", first_id=40
    )
    merge(3)
    expected = [(1, 10, 100, 2, 3), (2, 10, 100, 1, 0)]
    assert_rows(table.read(first_day), expected)

    Path(table.day_folder(first_day).path, "_SUCCESS").unlink()
    merge(2)
    assert_rows(table.read(first_day), expected)
    assert list_data_files(table.day_folder(second_day).path) == second_day_files


def test_incremental_ctr_window_matches_full_recompute(spark, odd, tmp_path):
    day = ScoringDay(spark, RUN_DATE, Settings(odd.path, str(tmp_path)))
    for days_back in (9, 1, 0):
        upkeep.roll_ctr_window(day.on(RUN_DATE - timedelta(days=days_back)))
    assert_rows(
        day.warehouse.window_ctr.read().drop("ctr"), odd.expected("known_monthly_ctr")
    )
    files_before_rerun = list_data_files(tmp_path)
    assert upkeep.roll_ctr_window(day).isEmpty()
    assert list_data_files(tmp_path) == files_before_rerun


def test_ctr_window_recovers_from_failure_between_table_writes(day, monkeypatch):
    upkeep.roll_ctr_window(day.on(date(2024, 1, 1)))
    monkeypatch.setattr(day.warehouse.window_tallies, "apply", lambda *_: None)
    assert upkeep.roll_ctr_window(day).count() == 2
    changes_df = upkeep.roll_ctr_window(day.on(date(2024, 3, 1)))
    assert_rows(changes_df.select("user_id", "action"), [(1, "delete"), (2, "delete")])
    assert day.warehouse.window_ctr.read().isEmpty()


def test_ctr_window_rejects_incomplete_day(day):
    with pytest.raises(MissingInputError, match="has not ended"):
        upkeep.roll_ctr_window(day.on(date.today() + timedelta(days=1)))


def test_merged_similarities_match_full_recompute(spark, odd, tmp_path):
    day = ScoringDay(spark, RUN_DATE, Settings(odd.path, str(tmp_path)))
    upkeep.merge_similarities(day.on(date(2024, 1, 19)))
    changes_df = upkeep.merge_similarities(day)
    assert_rows(
        changes_df.select("action").distinct(), [("insert",), ("update",), ("delete",)]
    )
    assert_rows(
        day.warehouse.current_similarities.read(), similarity_table(day.tag_sets.rows)
    )
    assert upkeep.merge_similarities(day).isEmpty()
