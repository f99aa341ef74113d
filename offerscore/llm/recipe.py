"""Table readers, vocabulary and data mix settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from offerscore.llm.curriculum import schedule_documents, assign_schedules_round_robin
from offerscore.llm.vocabularies import read_ranks, resolve_tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Mean weights of 5, 2 and 1: the main sources dominate early, and minor ones are upweighted later.
SCHEDULES = ([6.0, 5.0, 4.0], [2.0], [0.5, 0.75, 2.0])
BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{table_name}.parquet")


def load_vocabulary_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_file(RANK_FILE, tokenizer_dir))


def schedule_by_recipe(docs: DataFrame) -> DataFrame:
    """Schedule documents with the default weight schedules, assigned to sources round-robin."""
    return schedule_documents(
        docs, assign_schedules_round_robin(docs, SCHEDULES), BUDGET, MAX_EPOCHS
    )
