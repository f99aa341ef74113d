"""Pipeline that converts raw documents into token ids for language model training.

Each stage takes the Spark session, the previous stage's output, and the source directory.
Its result is written to Parquet and read back, so executor loss recomputes at most part of a stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.llm import byte_bpe
from offerscore.llm.curriculum import expand_to_training_order
from offerscore.llm.documents import add_file_order_index, text_bytes
from offerscore.llm.exact_dedup import drop_exact_duplicates
from offerscore.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from offerscore.llm.quality_rules import drop_low_quality
from offerscore.llm.recipe import (
    read_corpus_table,
    schedule_by_recipe,
    load_vocabulary_ranks,
)
from offerscore.primitives.staging import repartition_small_scan, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short (including null or empty) and repetitive documents. Duplicate rows are kept."""
    return drop_low_quality(repartition_small_scan(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="smallest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Texts with no words are all kept."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows in training order, once per scheduled use. Texts with no words are excluded."""
    return expand_to_training_order(schedule_by_recipe(docs)).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids``, with its training ``sequence`` and a round-trip check.

    Null text yields no tokens. Duplicate rows are each encoded, and extra columns are dropped.
    """
    indexed_df = add_file_order_index(
        docs.select("doc_id", "source", text_bytes()), "sequence"
    )
    return byte_bpe.round_trip(
        indexed_df, load_vocabulary_ranks(), keep=indexed_df.columns
    ).select(
        "doc_id",
        "source",
        "sequence",
        byte_bpe.token_count("token_ids").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.col("text")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
