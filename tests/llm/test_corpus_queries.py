"""Tests for the corpus queries on sample tables and for the pipeline with injected bad records."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from offerscore.llm import queries
from offerscore.llm.recipe import TOKENIZER_FILE, read_corpus_table
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.llm.test_substring_dedup import expected_deduplicated_rows
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_rows, sample_folder


@pytest.mark.parametrize(
    "name", ["jaccard_components", "quality_verdicts", "exact_copies"]
)
def test_query_matches_reference_sql(spark, sample_corpus, name):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sample_corpus}/documents.parquet'")
    expected = conn.sql(queries.get_reference_sql(name)).to_arrow_table()
    result_df = getattr(queries, name)(spark, sample_corpus)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)


def test_digests_match_reference(spark):
    corpus_dir = str(sample_folder("sf0.001"))
    rows = sorted(
        map(
            tuple,
            read_corpus_table(spark, corpus_dir).select("doc_id", "text").collect(),
        )
    )
    expected_stored = []
    expected_encoded = []
    offset = 0
    for (doc_id, text), token_ids in zip(
        rows, reference_token_ids(TOKENIZER_FILE, [text for _, text in rows])
    ):
        packed = np.array(token_ids, "<u4").tobytes()
        digests = [sha256(data).hexdigest() for data in (packed, text.encode())]
        expected_encoded.append((doc_id, len(token_ids), *digests))
        expected_stored.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(packed + bytes([2, 0, 0, 0])),
            )
        )
        offset += len(token_ids) + 1
    assert_rows(queries.bpe_round_trip(spark, corpus_dir), expected_encoded)
    assert_rows(queries.token_file_digests(spark, corpus_dir), expected_stored)
    assert_rows(
        queries.repeated_passages(spark, corpus_dir),
        [
            (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
            for doc_id, size, spans, deduped in expected_deduplicated_rows(rows, 100)
        ],
    )


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(200, doc_id), "abc"[doc_id % 3])
        for doc_id in range(100, 130)
    ]
    bad_rows = [
        (200, "buy now " * 80, "a"),
        (201, generate_text(200, 100).replace("a", "A"), "b"),
        (202, generate_text(200, 101) + " and a few more words", "c"),
    ]
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_rows(3000)]
    docs_df = documents(spark, clean_rows + bad_rows + edge_cases, "source string")
    ids_by_stage = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_output = duckdb.sql(f"SELECT doc_id FROM '{tmp_path / name}/*.parquet'")
        ids_by_stage[name] = [doc_id for (doc_id,) in stage_output.fetchall()]

    retained_ids = [*range(100, 130), 8, 8, None, None, -(2**63)]
    assert sorted(ids_by_stage["quality_rules"], key=str) == sorted(
        [*retained_ids, 8, 201, 202], key=str
    )
    assert sorted(ids_by_stage["exact_dedup"], key=str) == sorted(
        [*retained_ids, 202], key=str
    )
    assert sorted(ids_by_stage["jaccard_join"], key=str) == sorted(
        retained_ids, key=str
    )
    assert (
        set(ids_by_stage["source_mix"]) <= set(retained_ids)
        and ids_by_stage["source_mix"].count(102) == 2
    )
    expected = [
        (sequence, doc_id, True)
        for sequence, doc_id in enumerate(ids_by_stage["source_mix"])
    ]
    assert_rows(docs_df.select("sequence", "doc_id", "round_trip"), expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], "source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
