"""Tests for token IDs against reference tokenizers, including decoding and file round trips."""

from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerscore.errors import MissingInputError
from offerscore.llm import byte_bpe
from offerscore.llm.kernels.arrays import to_list_array
from offerscore.llm.kernels.merges import BpeMerger
from offerscore.llm.kernels.subwords import SubwordEncoder
from offerscore.llm.kernels.text import Texts
from offerscore.llm.recipe import TOKENIZER_FILE
from offerscore.llm.token_files import OrcLayout, read_token_files, write_token_files
from offerscore.llm.vocabularies import read_ranks, resolve_tokenizer_file
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows, session_settings

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0085\x1c",
    " ",
    "  ",
    "aa",
    "th",
    "'s",
    *"aÉ×7'—日",
]


def make_random_texts(count: int) -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(count)
    ]


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = read_ranks(resolve_tokenizer_file(name))
    rows = [*edge_case_rows(), *enumerate(make_random_texts(500))]
    reference = tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = documents(spark, rows).select(
        "doc_id", byte_bpe.encode("text", ranks).alias("ids")
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows(
        encoded_df.withColumn("text", byte_bpe.decode("ids", ranks)),
        [
            (
                doc_id,
                np.array(reference.encode_ordinary(text), "<u4").tobytes(),
                text.encode(),
            )
            for doc_id, text in texts
        ],
    )


@pytest.mark.parametrize("copies", [1, 40])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bb": 256,
        b"ab": 257,
        b"bbb": 258,
    }
    pieces = Texts.of(pa.array([b"abbb", b"bbbbb", b"abab", b"a", b""] * copies))
    expected = [[97, 258], [256, 258], [257, 257], [97], []]
    assert BpeMerger(ranks).encode(pieces).to_pylist() == expected * copies


def test_encoding_empty_input(spark, ranks):
    assert documents(spark, []).select(byte_bpe.encode("text", ranks)).collect() == []


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr("offerscore.llm.kernels.subwords.MEMO_PARTS", 200)
    texts = [*make_random_texts(1500), generate_text(500), None]
    encoder = SubwordEncoder(resolve_tokenizer_file(name).read_text(encoding="utf-8"))
    encoded_batches = [
        to_list_array(*encoder.encode(batch))
        for batch in Texts.of(pa.array(texts)).portions(3000)
    ]
    assert pa.concat_arrays(encoded_batches).to_pylist() == reference_token_ids(
        name, texts
    )


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    docs_df = documents(spark, edge_case_rows())
    texts_df = docs_df.select("doc_id", "text").fillna("")
    rows = texts_df.orderBy(F.asc_nulls_first("doc_id"), F.xxhash64("text")).collect()
    write_token_files(docs_df, str(tmp_path), resolve_tokenizer_file(TOKENIZER_FILE), 2)
    ids_per_doc = [
        [*ids, 2]
        for ids in reference_token_ids(TOKENIZER_FILE, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_stripes_are_indexed_read_in_parallel_and_pruned(spark, tmp_path):
    docs_df = spark.range(40_000).selectExpr(
        "2 * id AS doc_id", "md5(string(id)) AS text"
    )
    layout = OrcLayout(stripe_bytes=2**18)
    write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_file(TOKENIZER_FILE), 2, layout
    )
    files = sorted(Path(tmp_path, "shards").glob("*.orc"))
    assert (
        orc.ORCFile(files[0]).nstripes > 1
        and orc.ORCFile(files[0]).row_index_stride == 1000
    )

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(files[0])), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()
    assert (
        "BLOOM_FILTER_UTF8\n  column: 1\n" in footer and footer.count("DIRECT_V2") == 6
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        tokens_df = read_token_files(spark, str(tmp_path))
        assert tokens_df.select(F.spark_partition_id()).distinct().count() > len(files)
    for doc_id, expected_count, max_rows_scanned in [(4242, 1, 1000), (4243, 0, 0)]:
        lookup_df = tokens_df.filter(F.col("doc_id") == doc_id)
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert len(lookup_df.collect()) == expected_count
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= max_rows_scanned


def test_read_requires_completed_write_and_accepts_empty_output(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_file(TOKENIZER_FILE), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
