"""Read and write token ids as ORC files sorted by document id.

``shards`` holds one file per id range. ORC stores the ids and list lengths in stripes with
integer run-length encoding, and keeps a row index and a Bloom filter on ``doc_id``. Spark reads
the stripes in parallel, and a filter on ``doc_id`` skips the files, stripes and row groups that
cannot match. ``manifest`` is written last and records each shard's global token offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.errors import MissingInputError
from offerscore.llm.documents import doc_id, text_bytes
from offerscore.llm.kernels.arrays import portions, enable_memory_reuse, to_list_array
from offerscore.llm.kernels.subwords import SubwordEncoder
from offerscore.llm.kernels.text import Texts
from offerscore.primitives.ordering import add_prefix_sum
from offerscore.primitives.staging import checkpoint_with_size
from offerscore.session import parallelism
from offerscore.sources.folders import Folder

ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
SHARD_SCHEMA = f"{ENCODED_SCHEMA}, shard int"
MANIFEST_SCHEMA = "shard int, n_documents bigint, n_tokens bigint, shard_start bigint"
CHUNK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride (at least 1,000) and Bloom filter false positive rate."""

    stripe_bytes: int = 8 * 2**20
    rows_per_index: int = 1000
    false_positive_rate: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 256,
            "orc.row.batch.size": 256,
            "orc.row.index.stride": self.rows_per_index,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: Path | str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids to the new directory ``path``.

    ``tokenizer_path`` is a JSON file from the ``tokenizers`` library. Null or empty text yields only
    ``eos_id``, and special token strings are encoded as ordinary text. Every row is written: null
    ids sort first, and rows with the same id are ordered by text hash. Extra columns are ignored,
    and empty input produces an empty table.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            enable_memory_reuse()
            tokenizer_bc.value["encoder"] = SubwordEncoder(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        tokens_written = 0
        for batch in batches:
            texts = Texts.of(batch["text"])
            for rows in portions(texts.sizes, CHUNK_BYTES):
                ids, offsets = encoder.encode(texts[rows])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets += np.arange(len(offsets))
                columns = [
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                    to_list_array(ids, offsets),
                ]
                names = ["doc_id", "offset", "n_tokens", "token_ids"]
                yield pa.record_batch([batch["doc_id"][rows], *columns], names=names)
                tokens_written += len(ids)

    # Use the input partition id as the last range key, so even a heavily duplicated row is spread out.
    folder = Folder(docs.sparkSession, path)
    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        docs.select(doc_id(), text_bytes())
        .repartitionByRange(
            parallelism(docs.sparkSession), *sort_keys, F.spark_partition_id()
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, ENCODED_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
        .write.options(**layout.options())
        .orc((folder / "shards").path)
    )
    aggregates = F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    shard_sizes = _read_shards(folder).groupBy("shard").agg(*aggregates)
    add_prefix_sum(shard_sizes, "n_tokens", "shard_start", ["shard"]).write.orc(
        (folder / "manifest").path
    )
    (folder / "manifest").mark_finished()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``."""
    folder = Folder(spark, path)
    if not (folder / "manifest").is_finished():
        raise MissingInputError(f"there are no finished token files at {path}")
    manifest = spark.read.schema(MANIFEST_SCHEMA).orc((folder / "manifest").path)
    shard_starts = checkpoint_with_size(
        manifest.select("shard", "shard_start")
    ).for_join()
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return (
        _read_shards(folder)
        .join(shard_starts, "shard")
        .select("doc_id", start, "n_tokens", "token_ids")
    )


def _read_shards(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(SHARD_SCHEMA).orc((folder / "shards").path)
