"""Queries that run each corpus operator on full tables, returning one row per document or page.

The source directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality) and ``pages`` (page_id, url, html). Where an operator returns texts or token ids, the query
returns their digests so that two runs can be compared cheaply.
"""

import zlib
from importlib.resources import files
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.llm import byte_bpe
from offerscore.llm.curriculum import count_scheduled_words
from offerscore.llm.documents import doc_id, is_held_out
from offerscore.llm.exact_dedup import find_exact_duplicates
from offerscore.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from offerscore.llm.kernels.arrays import from_list_array
from offerscore.llm.language_id import identify_languages, train_text_model
from offerscore.llm.lm_scoring import score_texts
from offerscore.llm.quality_classifier import score_quality, train_classifier
from offerscore.llm.quality_rules import evaluate_quality_rules
from offerscore.llm.recipe import (
    TOKENIZER_FILE,
    read_corpus_table,
    schedule_by_recipe,
    load_vocabulary_ranks,
)
from offerscore.llm.substring_dedup import remove_duplicate_substrings
from offerscore.llm.token_files import read_token_files, write_token_files
from offerscore.llm.vocabularies import resolve_tokenizer_file
from offerscore.primitives.staging import new_scratch_dir, repartition_small_scan
from offerscore.sources.folders import Folder

END_ID = 2
QUALITY_THRESHOLD = 0.3


def jaccard_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% or higher Jaccard similarity of 3-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, source_dir), SimilarityConfig(words=3, percent=90)
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_quality_rules(_read_texts(spark, source_dir))


def token_file_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids as ORC, read them back, and return each document's offset, length and CRC-32."""

    @F.arrow_udf("bigint")
    def compute_crc32(token_ids: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(token_ids)
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)
        ]
        return pa.array(checksums, pa.int64())

    path = new_scratch_dir(spark)
    tokenizer_file = resolve_tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, source_dir), path, tokenizer_file, END_ID
    )
    Folder(spark, path).remove_at_exit()
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", compute_crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, and return digests of the token ids and the decoded text."""
    ranks = load_vocabulary_ranks(tokenizer_dir)
    return byte_bpe.round_trip(
        _read_texts(spark, source_dir), ranks, keep=["doc_id"]
    ).select(
        "doc_id",
        byte_bpe.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using an 80% training split."""
    texts = _read_texts(spark, source_dir)
    held_out = is_held_out(folds=5)
    labels = read_corpus_table(spark, source_dir, "labels").filter(~held_out)
    model = train_classifier(
        texts, labels.select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(texts, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word count in the data mix and its start position in training order."""
    scheduled = schedule_by_recipe(
        read_corpus_table(spark, source_dir).select("doc_id", "text", "source")
    )
    word_counts = count_scheduled_words(
        scheduled.withColumn("row", F.col("row.doc_id").cast("bigint"))
    )
    return word_counts.withColumnRenamed("row", "doc_id")


def language_model_scores(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's log10 probability under a model trained on 90% of the documents."""
    docs = read_corpus_table(spark, source_dir)
    return score_texts(
        docs, is_held_out(folds=10), load_vocabulary_ranks(tokenizer_dir)
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus; return removal counts and digests."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, source_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on all documents."""
    model = train_text_model(
        repartition_small_scan(
            read_corpus_table(spark, source_dir).select("lang", "text")
        )
    )
    return identify_languages(
        repartition_small_scan(read_corpus_table(spark, source_dir, "pages")), model
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicate texts, choosing the document with the largest id as the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, source_dir), keep="largest")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, source_dir).select(doc_id(), "text")
    )
