"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerscore.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from offerscore.llm.kernels.rtree import CountTree, Points
from tests.llm.corpus import (
    documents,
    lowered,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def make_near_duplicate_rows() -> list[tuple]:
    """Build chains of edited texts, texts dominated by a shared passage, and edge-case rows."""
    rng, texts = Random(0), []
    for seed, size in enumerate([2, 4, 9, 12, 30, 60, 60, 120, 300]):
        words = split_words(generate_text(size, seed + 10))
        for _ in range(14):
            texts.append(" ".join(words))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abc", k=rng.randint(1, 2)
            )
    texts += [
        f"{generate_text(100, 30)} {generate_text(i % 25, i)}" for i in range(100)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, 100), *edge_case_rows(3000)]


def shingles(text, shingle_size):
    words = split_words(lowered(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def links(shingle_sets, percent):
    return [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(sorted(shingle_sets.items()), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def assert_finds_components(spark, config):
    rows = make_near_duplicate_rows()
    shingle_sets = {i: shingles(text, config.words) for i, (_, text) in enumerate(rows)}
    components = {i: frozenset([i]) for i in shingle_sets}
    for a, b, _ in links(shingle_sets, config.percent):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    min_ids = {
        i: min({rows[j][0] for j in components[i]} - {None}, default=None)
        for i in shingle_sets
    }
    result = find_near_duplicates(documents(spark, rows), config).toArrow()
    assert_rows(
        result.drop("kept"),
        [(rows[i][0], len(shingle_sets[i]), min_ids[i]) for i in shingle_sets],
    )
    retained_ids = result.filter(result["kept"]).select(["doc_id"])
    assert_rows(
        retained_ids,
        [(min_ids[min(component)],) for component in set(components.values())],
    )


def test_finds_connected_components(spark):
    assert_finds_components(spark, SimilarityConfig(words=3, percent=90))


@pytest.mark.usefixtures("nothing_fits")
def test_finds_connected_components_without_broadcast(spark):
    assert_finds_components(spark, SimilarityConfig(words=5, percent=80))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_rows()[: -len(edge_case_rows())]
    canonical_ids = {shingles(text, 2): doc_id for doc_id, text in reversed(rows)}
    members_df, pairs_df = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(words=2, percent=70)
    )
    assert_rows(
        members_df.drop("n_shingles"),
        [(doc_id, canonical_ids[shingles(text, 2)]) for doc_id, text in rows],
    )
    assert_rows(
        pairs_df,
        links(
            {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 70
        ),
    )


def test_deduplicates_large_component_without_enumerating_pairs(spark):
    text = F.concat(F.lit(generate_text(60) + " "), F.greatest("id", F.lit(7_000)))
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert_rows(drop_near_duplicates(docs_df), docs_df.filter("doc_id = 0"))


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 1, 9, 700])
def test_tree_search_returns_exactly_the_pairs_within_bound(count):
    randint = np.random.default_rng(count).integers
    counts = randint(0, 4, (count, 6))
    sizes = counts.sum(axis=1) + randint(1, 3, count)
    points = Points(randint(0, 3, count), randint(0, 40, count), sizes, counts)
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    is_candidate = 100 * overlap >= 60 * (points.size[:, None] + points.size - overlap)
    is_candidate &= np.equal.outer(points.cell, points.cell) & (
        points.label[:, None] != points.label
    )
    pairs = [
        pair for batch in CountTree(points).search(points, 60) for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(zip(*np.nonzero(is_candidate)))
