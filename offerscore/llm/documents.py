"""Shared helpers for document tables, which need only ``doc_id`` and ``text`` columns.

Both columns are nullable and neither has to be unique. Results are joined back to input rows on
``row_key``, a composite key of the id and a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.primitives.ordering import top_n_per_group, add_prefix_sum
from offerscore.primitives.staging import checkpoint_with_size

# A word is a run of characters other than ASCII whitespace (space, and tab to carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def row_key() -> Column:
    """Return a join key shared only by duplicate rows. As a struct, it also matches on null ids."""
    return F.struct(doc_id(), F.xxhash64(text_bytes()).alias("text_hash")).alias(
        "row_key"
    )


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def is_held_out(folds: int) -> Column:
    """Return true if the id is null or the CRC-32 of its string form is a multiple of ``folds``."""
    return F.coalesce(
        F.crc32(doc_id().cast("string").cast("binary")) % folds == 0, F.lit(True)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys``.

    Ties between rows that differ only in other columns are broken deterministically.
    """
    # A struct key would be cast for the join, preventing reuse of the window's shuffle.
    keyed_docs = docs.select(
        row_key().cast("string").alias("key"), F.struct("*").alias("row")
    )
    deduplicated = top_n_per_group(
        keyed_docs, ["key"], [F.to_json(F.col("row").dropFields("text"))], 1
    )
    join_keys = keys.select(F.col("row_key").cast("string").alias("key"))
    return deduplicated.join(join_keys, "key", "left_semi").select("row.*")


def add_file_order_index(scan: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index in file order, which a scan does not preserve."""
    split = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.spark_partition_id()
    )
    row_id = F.monotonically_increasing_id()
    with_splits = scan.select(
        F.struct("*").alias("row"), split.alias("split"), row_id.alias("slot")
    )
    splits = with_splits.groupBy("split").agg(
        F.min("slot").alias("first"), F.count("*").alias("rows")
    )
    offsets = checkpoint_with_size(add_prefix_sum(splits, "rows", "start", ["split"]))
    row_index = F.col("start") + F.col("slot") - F.col("first")
    return with_splits.join(offsets.for_join(), "split", "left").select(
        "row.*", row_index.alias(index_col)
    )
