"""Tests for exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from offerscore.llm import exact_dedup
from offerscore.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, lowered, edge_case_rows
from tests.support import assert_rows, session_settings

MANY_SMALL_BATCHES = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def expected_duplicate_groups(rows, select_id):
    groups, expected = defaultdict(list), []
    for doc_id, text in rows:
        groups[sha256(lowered(text).encode()).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        canonical_idx = ids.index(canonical_id)
        expected += [
            (doc_id, canonical_id, len(ids), i == canonical_idx, digest)
            for i, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_finds_duplicates_across_batches_and_partitions(spark, keep, best):
    duplicate_rows = [
        (doc_id, "The same start. " * 4 + str(doc_id % 3 and doc_id % 50))
        for doc_id in range(10, 300)
    ]
    with session_settings(spark, MANY_SMALL_BATCHES):
        result_df = find_exact_duplicates(
            documents(spark, edge_case_rows() + duplicate_rows), keep
        )
        assert_rows(
            result_df,
            expected_duplicate_groups(edge_case_rows() + duplicate_rows, best),
        )


def test_skewed_group_is_range_partitioned_evenly(spark):
    docs_df = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    with session_settings(spark, MANY_SMALL_BATCHES):
        by_partition = exact_dedup._sort_by_content(docs_df, "smallest").groupBy(
            F.spark_partition_id()
        )
        assert max(size for _, size in by_partition.count().collect()) < 3000


def test_deduplication_keeps_one_full_row_per_text(spark):
    rows = [
        (2, "b", "y"),
        (2, "b", "x"),
        (3, "B", None),
        (None, None, None),
        (None, None, None),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows, "source string"))
    assert_rows(deduped_df, documents(spark, [rows[1], rows[3]], "source string"))


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
