"""Sort-based exact deduplication of texts.

Spark samples range boundaries, range-partitions the normalised texts and sorts each partition
externally. Duplicates are then adjacent, and comparing each full text with the previous one finds
the runs. The partition key includes the id, so a very large duplicate group is spread over many
partitions. Runs that touch a batch boundary are merged afterwards, again by their full text.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.llm.documents import (
    ROW_KEY_TYPE,
    select_rows_by_key,
    row_key,
    text_bytes,
)
from offerscore.llm.kernels.text import Texts
from offerscore.primitives.staging import checkpoint_with_size, stage

# Length of the text prefix in the range partition key, which also has a hash of the full text.
# This keeps the sample small for long texts, and still distinguishes texts with a common prefix.
SPLITTER_BYTES = 16
RUN_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, text_sha256 string, place bigint, keep_place bigint, keep_id bigint,"
    " group_size bigint, edge_content binary"
)


def find_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and a digest for each input row.

    Texts are compared after ASCII lowercasing, and ``text_sha256`` is computed on that form. A null
    text is treated as empty. Exactly one row per group is ``kept``, even among identical rows: the
    one with the smallest or largest id, according to ``keep``. A row with a null id is kept only if
    its group has no non-null id. Other columns are ignored, and empty input yields empty output.
    """
    return _mark_duplicates(docs, keep).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns unchanged."""
    return select_rows_by_key(docs, _mark_duplicates(docs, keep).filter("kept"))


def _mark_duplicates(docs: DataFrame, keep: str) -> DataFrame:
    runs = stage(_sort_by_content(docs, keep).mapInArrow(_find_runs, RUN_SCHEMA))
    merged_runs = runs.join(_merge_boundary_runs(runs), "keep_place", "left")
    return merged_runs.select(
        "row_key.doc_id",
        F.when(F.isnull("whole"), F.col("keep_id"))
        .otherwise(F.col("whole.id"))
        .alias("keep_id"),
        F.coalesce("whole.size", "group_size").alias("group_size"),
        (F.col("place") == F.coalesce("whole.place", "keep_place")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _sort_by_content(docs: DataFrame, keep: str) -> DataFrame:
    """Sort rows so that duplicate texts are adjacent and the row to keep comes first."""

    @F.arrow_udf("binary")
    def normalise(texts: pa.Array) -> pa.Array:
        return Texts.of(texts).lowered().to_arrow()

    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]
    range_keys = [F.substring("content", 1, SPLITTER_BYTES), F.xxhash64("content")]
    tie_breakers = [id_order("row_key.doc_id"), F.col("row_key.text_hash")]
    return (
        docs.select(row_key(), normalise(text_bytes()).alias("content"))
        .repartitionByRange(*range_keys, *tie_breakers)
        .sortWithinPartitions(*range_keys, "content", *tie_breakers)
        .withColumn("text_sha256", F.sha2("content", 256))
    )


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each row with its sort position (``place``) and its run's first row and size."""
    batch_offset = TaskContext.get().partitionId() << 33
    for batch in batches:
        content = batch["content"]
        indices = np.arange(len(batch))
        is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.r_[True, is_new_run])
        run_lengths = np.diff(run_starts, append=len(batch))
        keep_indices = np.repeat(run_starts, run_lengths)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "text_sha256": batch["text_sha256"],
                "place": batch_offset + indices,
                "keep_place": batch_offset + keep_indices,
                "keep_id": batch["row_key"].field("doc_id").take(keep_indices),
                "group_size": np.repeat(run_lengths, run_lengths),
                "edge_content": content.take(
                    pa.array(indices, mask=~np.isin(indices, run_starts[[0, -1]]))
                ),
            }
        )
        batch_offset += len(batch)


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Compute the full duplicate group (``whole``) for the first and last run of each batch."""
    group_stats = F.struct(
        F.min("place").alias("place"),
        F.min_by("keep_id", "place").alias("id"),
        F.sum("group_size").alias("size"),
    )
    boundary_runs = runs.filter(F.isnotnull("edge_content"))
    groups = boundary_runs.groupBy("edge_content").agg(group_stats.alias("whole"))
    return checkpoint_with_size(
        boundary_runs.join(groups, "edge_content").select("keep_place", "whole")
    ).for_join()
