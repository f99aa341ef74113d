"""Sum per-partition NumPy vectors by tree aggregation, without collecting them all on one node."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of partial sums that the per-partition vectors are reduced to before being collected.
GROUPS = 8


def sum_over_partitions(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``vector_fn(batches)`` over the partitions of ``df``, or return zeros if it has none."""

    def compute_partition_vector(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"vector": [vector_fn(batches).astype(np.float64).tobytes()]}
        )

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vectors = (
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["vector"]
        )
        return sum(vectors, np.zeros(size))

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"vector": [sum_vectors(batches).tobytes()]})

    vectors = df.mapInArrow(compute_partition_vector, "vector binary").withColumn(
        "task", F.spark_partition_id()
    )
    partial_sums = vectors.repartitionById(GROUPS, "task").mapInArrow(
        sum_group, "vector binary"
    )
    return sum_vectors(partial_sums.toArrow().to_batches())
