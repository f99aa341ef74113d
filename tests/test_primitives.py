"""Tests for the primitives on skewed input that spans multiple partitions."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from offerscore.errors import ConfigurationError
from offerscore.primitives.components import connected_components
from offerscore.primitives.ordering import add_row_index, add_prefix_sum
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import (
    CHECKPOINT_SETTING,
    checkpoint,
    checkpoint_with_size,
    new_scratch_dir,
    get_shared_dir,
)
from offerscore.primitives.tiles import (
    broadcast_or_tiled_join,
    pairs_within_groups,
    tiled_join,
)
from offerscore.primitives.timeline import forward_range_join
from offerscore.session import BROADCAST_LIMIT, with_settings
from tests.support import assert_rows, collect_sorted_rows, session_settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("count", [0, 2, 500])
def test_row_index_is_contiguous_across_partitions(spark, count):
    indexed = add_row_index(spark.range(count).repartition(3), "number", [F.desc("id")])
    assert indexed.count == count
    assert_rows(indexed.rows, [(value, count - 1 - value) for value in range(count)])


def test_prefix_sum_accumulates_across_partitions(spark):
    totals = add_prefix_sum(spark.range(300).repartition(3), "id", "before", ["id"])
    assert_rows(
        totals, list(zip(range(300), accumulate(range(299), initial=0), strict=True))
    )


def test_sparse_to_dense_fills_missing_cells(spark):
    rows = spark.createDataFrame(
        [(1, "one"), (2, "two"), (3, "three")], "line int, name string"
    )
    columns = spark.createDataFrame([("a",), (None,), ("",)], "label string")
    nonzero_cells = {(1, "a"): 5, (1, None): 6, (1, ""): 7, (3, None): 8}
    cells = spark.createDataFrame(
        [(*key, value) for key, value in nonzero_cells.items()],
        "line int, label string, value int",
    )
    assert_rows(
        SparseMatrix(rows, columns, cells).dense(value=0),
        [
            (row_id, name, label, nonzero_cells.get((row_id, label), 0))
            for row_id, name in collect_sorted_rows(rows)
            for label in ("a", None, "")
        ],
    )


def test_dense_to_sparse_handles_nulls_duplicates_and_missing_cells(spark):
    nonzero_cells = [(1, "a", 5), (1, None, 6), (None, "a", 7), (None, None, 8)]
    rows = [*nonzero_cells, *nonzero_cells, (2, "a", 0), (3, "b", None)]
    dense_df = spark.createDataFrame(rows, "line int, label string, value int")
    matrix = SparseMatrix.of_dense(dense_df, ["line"], ["label"], F.col("value") > 0)
    assert_rows(matrix.rows, [(1,), (2,), (3,), (None,)])
    assert_rows(matrix.columns, [("a",), ("b",), (None,)])
    assert_rows(matrix.cells, nonzero_cells)
    empty = SparseMatrix.of_dense(
        dense_df.limit(0), ["line"], ["label"], F.col("value") > 0
    )
    assert empty.rows.isEmpty() and empty.columns.isEmpty() and empty.cells.isEmpty()


def test_dense_to_sparse_groups_empty_cells_by_labels_only(spark, event_log):
    dense_df = spark.range(1_000).selectExpr(
        "id div 10 AS line", "id % 10 AS label", "id AS value"
    )
    start = event_log.position()
    SparseMatrix.of_dense(dense_df, ["line"], ["label"], F.col("value") < 7)
    assert 2 * 1_000 + 7 in event_log.rows_made(start)


def test_tiled_join_balances_skewed_key_across_partitions(spark):
    key = F.greatest(F.col("id"), F.lit(399)).alias("key")
    left, right = (
        spark.range(410).select(key, F.col("id").alias(side)) for side in "ab"
    )
    joined = collect_sorted_rows(
        tiled_join(left, right, ["key"], 40).select("a", "b", F.spark_partition_id())
    )
    assert len(joined) == len({row[:2] for row in joined}) == 400 * 400 + 10
    fractions = [
        sum(row[2] == partition for row in joined) / len(joined)
        for partition in range(4)
    ]
    assert max(fractions) < 0.4


@pytest.mark.parametrize("limit", [-1, 1_000_000])
def test_lookup_join_balances_skewed_tag_across_partitions(spark, limit):
    left, right = (
        spark.range(0, size, 1, 1).withColumn("tag", F.lit("t")) for size in (20_000, 9)
    )
    with session_settings(spark, {BROADCAST_LIMIT.setting: str(limit)}):
        # Checkpoint so Spark cannot constant-fold the tag out of the join.
        joined = broadcast_or_tiled_join(
            left.localCheckpoint(), checkpoint_with_size(right), ["tag"]
        )
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 180_000 and max(partition_sizes) < 72_000


def test_lookup_join_output_is_aggregated_before_shuffle(spark, event_log):
    item_tags = spark.range(800).selectExpr("id div 8 AS item", "id % 8 AS tag")
    weights = checkpoint_with_size(
        spark.range(40).selectExpr("id div 8 AS cluster", "id % 8 AS tag")
    )
    start = event_log.position()
    counts = (
        broadcast_or_tiled_join(item_tags, weights, ["tag"])
        .groupBy("item", "cluster")
        .count()
    )
    assert_rows(
        counts, [(item, cluster, 8) for item in range(100) for cluster in range(5)]
    )
    assert event_log.rows_shuffled(start) <= 800 + 100 * 5


def test_lookup_join_keeps_duplicates_and_null_items_but_drops_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "b")]
    item_tags = spark.createDataFrame(rows, "item int, tag string")
    weights = checkpoint_with_size(
        spark.createDataFrame([("a", 5), (None, 6)], "tag string, weight int")
    )
    assert_rows(
        broadcast_or_tiled_join(item_tags, weights, ["tag"]),
        [("a", 1, 5), ("a", 1, 5), ("a", None, 5)],
    )
    assert_rows(
        broadcast_or_tiled_join(item_tags.select("tag"), weights, ["tag"]),
        [("a", 5)] * 3,
    )
    assert broadcast_or_tiled_join(item_tags.limit(0), weights, ["tag"]).isEmpty()


def test_each_pair_in_skewed_group_is_emitted_once(spark):
    df = spark.range(64).select((F.col("id") < 60).alias("group"), "id")
    expected = [*combinations(range(60), 2), *combinations(range(60, 64), 2)]
    assert_rows(pairs_within_groups(df, "id", "group", tile_rows=7), expected)


def test_with_settings_does_not_modify_original_session(spark):
    df = with_settings(spark.range(3), {BROADCAST_LIMIT.setting: "1"})
    assert (df.count(), BROADCAST_LIMIT.of(df.sparkSession)) == (3, 1)
    assert BROADCAST_LIMIT.of(spark) == BROADCAST_LIMIT.default


@pytest.mark.usefixtures("nothing_fits")
def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(0, 60_000, 1, 12).withColumn(
        "key", F.col("id") * F.sign(F.col("id") % 2)
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, small_partition_conf):
        joined = df.join(
            checkpoint_with_size(df.groupBy("key").count()).for_join(), "key"
        )
        partition_sizes = Counter(
            row[-1]
            for row in collect_sorted_rows(joined.select("*", F.spark_partition_id()))
        )
    assert partition_sizes.total() == 60_000
    assert max(partition_sizes.values()) < 10_000


def test_forward_range_join_bounds_are_inclusive(spark):
    rng = Random(0)
    probes = [(rng.randrange(2), rng.randrange(-60, 60)) for _ in range(150)]
    events = [
        (rng.randrange(3), rng.randrange(-60, 60), event_id) for event_id in range(60)
    ]
    expected = []
    for key, ts in set(probes):
        if matches := [
            event[1:]
            for event in events
            if event[0] == key and 0 <= event[1] - ts <= 10
        ]:
            expected.append(
                (
                    key,
                    ts,
                    len(matches),
                    dict(zip(["at", "id"], min(matches), strict=True)),
                )
            )
    result = forward_range_join(
        spark.createDataFrame(probes, "key int, at bigint"),
        spark.createDataFrame(events, "key int, at bigint, id int"),
        ["key"],
        10,
    )
    assert_rows(result, expected)


@pytest.mark.parametrize("limit", [1_000, 1_000_000])
def test_connected_components_of_long_chain_star_and_pair(spark, limit):
    chain = Random(0).sample(range(1_000), 1_000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(-1, -leaf) for leaf in range(1, 500)],
    ]
    graph = spark.createDataFrame([*edges, (5_000, 5_001)], "a bigint, b bigint")
    with session_settings(spark, {BROADCAST_LIMIT.setting: str(limit)}):
        labels = connected_components(graph).rows
    summary = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(
        summary.drop("component"), [(0, 999, 1_000), (-499, -1, 499), (5_000, 5_001, 2)]
    )


def test_size_estimates_do_not_grow_across_checkpoints(spark):
    df = spark.range(1_000)
    for _ in range(6):
        df = checkpoint(df.join(df, "id"))
    assert df._jdf.logicalPlan().stats().sizeInBytes() < 2**63 and df.count() == 1_000


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get(CHECKPOINT_SETTING) + "/")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
