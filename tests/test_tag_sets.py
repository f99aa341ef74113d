"""Tests for tag set similarity search, checked against brute-force pairwise comparison."""

from itertools import combinations
from math import sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from offerscore.operators.neighbours import (
    BLOCK_ROWS,
    approximate_neighbours,
    nearest_past_contents,
)
from offerscore.operators.similarity import sort_tags_by_frequency
from offerscore.operators.variants import (
    MAX_RARE_TAG_FREQUENCY,
    find_variant_groups,
    find_variant_pairs,
)
from offerscore.session import BROADCAST_LIMIT, PARTITIONS_SETTING
from tests.support import assert_rows, collect_sorted_rows, session_settings


def make_tag_set_variants(seed: int) -> dict[str, set[str]]:
    """Generate sets of 1 to 30 tags with exact and near duplicates. A few tags are very common."""
    rng = Random(seed)
    tags = [f"t{i}" for i in range(40)]
    tag_sets = []
    for size in [*range(1, 17), *range(1, 13), 20, 30]:
        variant = set(rng.sample(tags[: size + 6], size))
        for _ in range(8):
            tag_sets.append(variant)
            variant = (
                variant ^ set(rng.sample(tags[: size + 6], rng.randint(0, 2)))
                or variant
            )
    return {f"c{i}": tag_set for i, tag_set in enumerate(tag_sets)}


def make_tag_sets_df(spark, tag_sets):
    rows = [(content_id, sorted(tags)) for content_id, tags in tag_sets.items()]
    return spark.createDataFrame(rows, "content_id string, tags array<string>")


def cosine(left, right):
    return len(left & right) / sqrt(len(left) * len(right))


def expected_similar_pairs(tag_sets):
    return [
        (a, b, len(tag_sets[a] & tag_sets[b]), cosine(tag_sets[a], tag_sets[b]))
        for a, b in combinations(sorted(tag_sets), 2)
        if 25 * len(tag_sets[a] & tag_sets[b]) ** 2
        >= 16 * len(tag_sets[a]) * len(tag_sets[b])
    ]


def test_variant_pairs_match_brute_force_across_set_sizes(spark):
    tag_sets = make_tag_set_variants(1)
    assert_rows(
        find_variant_pairs(make_tag_sets_df(spark, tag_sets)),
        expected_similar_pairs(tag_sets),
    )


@pytest.mark.parametrize("limit", [-1, 1_000_000])
def test_variant_pairs_match_brute_force_with_rare_and_common_tags(spark, limit):
    rng, tag_sets = Random(6), {}
    for group in range(90):
        size = group % 15 + 1
        group_tags = [f"f{group}t{i}" for i in range(rng.randint(0, size + 2))]
        tags = group_tags + [
            f"t{i}" for i in rng.sample(range(20), size + 2 - len(group_tags))
        ]
        base_tags = set(rng.sample(tags, size))
        for member in range(rng.randint(2, 2 * MAX_RARE_TAG_FREQUENCY)):
            toggled_tags = set(rng.sample(tags, rng.randint(0, 3)))
            tag_sets[f"c{group}m{member}"] = base_tags ^ toggled_tags or base_tags
    with session_settings(spark, {BROADCAST_LIMIT.setting: str(limit)}):
        assert_rows(
            find_variant_pairs(make_tag_sets_df(spark, tag_sets)),
            expected_similar_pairs(tag_sets),
        )


def test_subsets_of_rare_tags_are_not_shuffled(spark, event_log):
    tag_sets = {f"c{i}": {f"t{i + offset}" for offset in range(8)} for i in range(500)}
    start = event_log.position()
    assert_rows(
        find_variant_pairs(make_tag_sets_df(spark, tag_sets)),
        expected_similar_pairs(tag_sets),
    )
    # Ranking shuffles each tag of a set twice: to attach its frequency, then to regroup by set.
    ranking_shuffle_rows = 2 * sum(map(len, tag_sets.values()))
    assert event_log.rows_shuffled(start) - ranking_shuffle_rows < 25 * len(tag_sets)


def test_tag_ranking_uses_all_shuffle_partitions(spark):
    ranked_df = sort_tags_by_frequency(
        make_tag_sets_df(spark, make_tag_set_variants(1)).coalesce(1), "content_id"
    )
    partition_ids = {
        row[-1]
        for row in collect_sorted_rows(ranked_df.select("*", F.spark_partition_id()))
    }
    assert len(partition_ids) == int(spark.conf.get(PARTITIONS_SETTING))


def test_variant_pairs_handle_nulls_empty_sets_and_duplicate_ids(spark):
    rows = [
        ("a", [None, "w", "x", "y", "z"]),
        ("b", [None, "v", "w", "x", "y"]),
        *[(content_id, [""]) for content_id in ("c", "c", "d", None)],
        *[(content_id, None) for content_id in "ef"],
        *[(content_id, []) for content_id in "gh"],
    ]
    contents_df = spark.createDataFrame(rows, "content_id string, tags array<string>")
    assert_rows(
        find_variant_pairs(contents_df),
        [
            ("a", "b", 4, 0.8),
            ("c", "d", 1, 1.0),
            ("c", "d", 1, 1.0),
            ("g", "h", 0, 1.0),
        ],
    )
    assert find_variant_pairs(make_tag_sets_df(spark, {})).isEmpty()


def test_variant_groups_are_connected_components_of_similar_pairs(spark):
    tag_sets = make_tag_set_variants(2)
    groups = {content_id: {content_id} for content_id in tag_sets}
    for a, b, *_ in expected_similar_pairs(tag_sets):
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (content_id, min(group), len(group)) for content_id, group in groups.items()
    ]
    assert_rows(find_variant_groups(make_tag_sets_df(spark, tag_sets)), expected)


@pytest.fixture
def crowd(spark):
    """Return 30,000 mutually similar content items, a third of which have identical tag sets."""
    contents_df = spark.range(30_000).withColumn(
        "content_id", F.col("id").cast("string")
    )
    variant_tag = F.when(F.col("id") < 10_000, "copy").otherwise(F.col("content_id"))
    return contents_df.select(
        "content_id", F.array(variant_tag, *map(F.lit, "wxyz")).alias("tags")
    )


def test_large_variant_group_avoids_pairwise_comparison(crowd):
    groups_df = find_variant_groups(crowd).groupBy("group_id", "group_size").count()
    assert_rows(groups_df, [("0", 30_000, 30_000)])


def test_large_variant_group_with_many_tags_avoids_pairwise_comparison(crowd):
    extended_df = crowd.withColumn(
        "tags", F.concat("tags", F.lit(list("abcdefghijklmno")))
    )
    groups_df = (
        find_variant_groups(extended_df).groupBy("group_id", "group_size").count()
    )
    assert_rows(groups_df, [("0", 30_000, 30_000)])


def test_neighbours_do_not_depend_on_batches_partitions_or_sections(spark, monkeypatch):
    contents_df = make_tag_sets_df(spark, make_tag_set_variants(5))
    expected = collect_sorted_rows(approximate_neighbours(contents_df, 5, reach=10))
    monkeypatch.setattr("offerscore.operators.neighbours.SECTION_ROWS", BLOCK_ROWS)
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
        PARTITIONS_SETTING: "7",
    }
    with session_settings(spark, conf_overrides):
        assert_rows(approximate_neighbours(contents_df, 5, reach=10), expected)


def test_every_item_in_large_variant_group_has_neighbours(crowd):
    neighbours_df = approximate_neighbours(crowd, 5).filter(
        "content_id != neighbour_id"
    )
    assert_rows(neighbours_df.agg(F.count("*"), F.min("sim")), [(150_000, 0.8)])


def test_nearest_past_contents_match_brute_force(spark):
    tag_sets = make_tag_set_variants(3)
    past_tag_sets = make_tag_set_variants(4)
    expected = []
    for content_id, tags in tag_sets.items():
        candidate_ids = [
            past_id
            for past_id in past_tag_sets
            if past_id != content_id and tags & past_tag_sets[past_id]
        ]
        matches = [
            (past_id, cosine(tags, past_tag_sets[past_id])) for past_id in candidate_ids
        ]
        matches.sort(key=lambda match: (-round(match[1], 9), match[0]))
        expected += [
            (content_id, rank, *match) for rank, match in enumerate(matches[:5], 1)
        ]
    assert_rows(
        nearest_past_contents(
            make_tag_sets_df(spark, tag_sets), make_tag_sets_df(spark, past_tag_sets), 5
        ),
        expected,
    )
