"""Tests for stored tables: partition overwrites, upserts, and recovery from partial writes."""

from datetime import date

import pytest

from offerscore.operators.profiles import from_wide, unpivot_matrix, to_wide
from offerscore.sources.dated import DatePartitionedTable
from offerscore.sources.folders import Folder
from offerscore.sources.versioned import KeyedTable, VersionedTable
from tests.support import assert_rows, write_uncommitted

DAYS = [date(2024, 1, day_of_month) for day_of_month in (1, 2, 3)]


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "table"))


def test_write_days_overwrites_only_matching_partitions(spark, folder):
    table = DatePartitionedTable(folder, "value int")
    assert table.read_days().isEmpty()
    for rows in ([(DAYS[0], 1), (DAYS[1], 2)], [(DAYS[1], 3), (DAYS[2], 4)], []):
        written_days = table.write_days(
            spark.createDataFrame(rows, "run_date date, value int")
        )
        assert written_days == [day for day, _ in rows]
    assert_rows(table.read_days(), [(DAYS[0], 1), (DAYS[1], 3), (DAYS[2], 4)])


def test_read_ignores_uncommitted_version(spark, folder):
    table = VersionedTable(folder, "id bigint")
    table.write(spark.range(1))
    write_uncommitted(spark.range(5), table.version_folder(1).path)
    assert_rows(table.read(), [(0,)])
    table.write(spark.range(7, 8))
    assert_rows(table.read(), [(7,)])


@pytest.mark.parametrize(("tiers", "sets_per_merge"), [(1, 3), (1, 99), (2, 2), (3, 2)])
def test_keyed_table_applies_inserts_updates_and_deletes(
    spark, folder, tiers, sets_per_merge
):
    table, state = (
        KeyedTable(folder, "key int, value int", ["key"], tiers, sets_per_merge),
        {},
    )
    change_sets = [
        {1: 1, 2: 2, 3: 3},
        {1: 4, 2: None},
        {2: 5, 1: None},
        {4: 6},
        {4: 7, 9: None},
    ]
    for version, changes in enumerate(change_sets):
        rows = [
            (
                key,
                value,
                "delete" if not value else "update" if key in state else "insert",
            )
            for key, value in changes.items()
        ]
        table.apply(
            spark.createDataFrame(rows, "key int, value int, action string"), version
        )
        assert_rows(table.read(before=version), list(state.items()))
        state = {key: value for key, value in (state | changes).items() if value}
    table.upsert(spark.createDataFrame([(1, 99)], "key int, value int"), version=2)
    assert_rows(table.read(), list(state.items()))


@pytest.mark.parametrize("more_tags", [0, 2_492])
def test_wide_matrix_round_trips_special_characters_and_large_vocabulary(
    spark, folder, more_tags
):
    tags = ["", "a.b", "a`b", "s", "user_id", "x,(y)\t", "ſ", "🎬"]
    rows = [
        (1, {tag: float(index + 1) for index, tag in enumerate(tags[:-1])}),
        (2, {}),
    ]
    profiles_df = spark.createDataFrame(
        rows, "user_id bigint, profile map<string,double>"
    )
    tags += [f"🎬{i:04}" for i in range(more_tags)]
    tags_df = spark.createDataFrame([(tag,) for tag in reversed(tags)], "tag string")
    table = DatePartitionedTable(folder, None)
    table.write(to_wide(profiles_df, tags_df), DAYS[0])
    assert len(table.read(DAYS[0]).columns) == 9 + more_tags
    assert sorted(map(tuple, from_wide(table.read(DAYS[0])).collect())) == rows
    assert_rows(
        unpivot_matrix(table.read(DAYS[0])),
        [
            (user_id, tag, index, profile.get(tag, 0.0))
            for user_id, profile in rows
            for index, tag in enumerate(tags)
        ],
    )
