"""Sharded lookup of corpus-wide values for keys such as words or hashes.

Texts are partitioned into shards of a few megabytes. Each shard sends one request per distinct key,
so even a hot key costs only one entry per shard. Requests are hash-partitioned into buckets, packed
as one row per shard and bucket, and responses are routed back the same way. Spark shuffles the
texts once and reads the shuffle output twice.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerscore.llm.kernels.arrays import (
    changes,
    counts_to_offsets,
    to_contiguous_array,
    to_list_array,
)
from offerscore.session import parallelism

KEYS_PER_BUCKET = 2**20
ROW_OVERHEAD_BYTES = 32
MAX_GROUPS_PER_TASK = 64
ROUTING_KEYS = ["shard", "bucket"]


class ArrowStep(NamedTuple):
    """A function on Arrow tables and its output schema as a DDL string."""

    function: Callable
    schema: str


def run_sharded_lookup(
    df: DataFrame,
    request_step: ArrowStep,
    response_step: ArrowStep,
    merge_step: ArrowStep,
    shard_bytes: int,
    bytes_per_key: float,
    size: int | None = None,
) -> DataFrame:
    """Run a sharded lookup on ``df``, whose rows have a ``text`` and are keyed by the other columns.

    * ``request_step`` takes a shard and returns one request per distinct key, sorted by a 64-bit
      ``hash`` column that is dropped before the shuffle.
    * ``response_step`` takes all requests in a bucket, ordered by shard, and returns one response
      for each.
    * ``merge_step`` takes a shard and its responses, in request order, and returns the output rows.

    Each shard is sorted by a unique row ``number``. ``bytes_per_key`` only affects bucket sizing.
    Pass the approximate total bytes of the texts as ``size`` to skip the scan that measures them.
    """
    key_columns = [column for column in df.columns if column != "text"]
    size = estimate_size_bytes(df) if size is None else size
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_cores, ceil(size / shard_bytes))
    n_buckets = max(n_cores, ceil(size / bytes_per_key / KEYS_PER_BUCKET))
    output_schema = to_arrow_schema(StructType.fromDDL(merge_step.schema))

    def build_requests(shard: pa.Table) -> pa.Table:
        requests = request_step.function(shard.sort_by("number"))
        bucket_ids = ((requests["hash"].to_numpy() >> 32) * n_buckets >> 32).astype(
            np.int32
        )
        starts = np.flatnonzero(changes(bucket_ids))
        routing_keys = pa.table(
            [pa.repeat(shard["shard"][0], len(starts)), bucket_ids[starts]],
            ROUTING_KEYS,
        )
        return _pack(
            routing_keys, requests.drop("hash"), np.append(starts, len(requests))
        )

    def build_responses(packed_requests: pa.Table) -> pa.Table:
        packed_requests = packed_requests.sort_by("shard")
        offsets = counts_to_offsets(
            pc.list_value_length(packed_requests.columns[-1]).to_numpy()
        )
        return _pack(
            packed_requests.select(ROUTING_KEYS),
            response_step.function(_unpack_rows(packed_requests)),
            offsets,
        )

    def merge_responses(shard: pa.Table, packed_responses: pa.Table) -> pa.Table:
        responses = _unpack_rows(packed_responses.sort_by("bucket"))
        return merge_step.function(shard.sort_by("number"), responses).cast(
            output_schema
        )

    # Row ids spread even duplicate rows across shards. Sort first to keep ids stable on task retry.
    row_id = F.monotonically_increasing_id()
    with_row_ids = df.sortWithinPartitions(key_columns).withColumn("number", row_id)
    shard_id = F.pmod(F.xxhash64("number"), F.lit(n_shards)).cast("int")
    by_shard = group_evenly_across_tasks(
        with_row_ids.withColumn("shard", shard_id), "shard", n_shards
    )
    requests_df = by_shard.applyInArrow(
        build_requests, _packed_schema(request_step.schema)
    )
    responses_df = group_evenly_across_tasks(
        requests_df, "bucket", n_buckets
    ).applyInArrow(build_responses, _packed_schema(response_step.schema))
    return by_shard.cogroup(
        group_evenly_across_tasks(responses_df, "shard", n_shards)
    ).applyInArrow(merge_responses, merge_step.schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the total size of the texts in bytes, plus a fixed overhead per row."""
    return df.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0


def group_evenly_across_tasks(
    df: DataFrame, group_col: str, n_groups: int
) -> GroupedData:
    """Group by a column of integer ids below ``n_groups``, spreading groups evenly across tasks."""
    n_tasks = max(
        min(n_groups, parallelism(df.sparkSession)),
        ceil(n_groups / MAX_GROUPS_PER_TASK),
    )
    return df.repartitionById(n_tasks, group_col).groupBy(group_col)


def factorise_keys(keys: pa.ChunkedArray) -> np.ndarray:
    """Encode keys as zero-based integer ids, in order of first appearance."""
    return to_contiguous_array(keys).dictionary_encode().indices.to_numpy()


def _packed_schema(schema: str) -> str:
    fields = StructType.fromDDL(schema)
    array_fields = [
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    ]
    return ", ".join([f"{name} int" for name in ROUTING_KEYS] + array_fields)


def _pack(table: pa.Table, payload: pa.Table, offsets: np.ndarray) -> pa.Table:
    for name in payload.column_names:
        table = table.append_column(
            name, to_list_array(to_contiguous_array(payload[name]), offsets)
        )
    return table


def _unpack_rows(packed: pa.Table) -> pa.Table:
    return pa.table(
        {name: pc.list_flatten(packed[name]) for name in packed.column_names[2:]}
    )
