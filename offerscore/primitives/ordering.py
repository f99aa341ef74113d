"""Row indexes, prefix sums and top-N per group, without single-partition sorts."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscore.functions.columns import nested_literal
from offerscore.primitives.staging import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    size_metrics,
)

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest bits.
ROW_BITS = 33


def add_row_index(
    df: DataFrame, index_col: str, order_by: Sequence[Column | str] = ()
) -> Measured:
    """Add a contiguous zero-based row index, sorted by ``order_by`` or else in arbitrary order.

    Each partition indexes its own rows, offset by the row count of the preceding partitions.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    with_ids = ordered_df.withColumn(index_col, F.monotonically_increasing_id())
    indexed_df, metrics = checkpoint_with_metrics(
        with_ids, last=F.max(index_col), **size_metrics(with_ids)
    )
    if metrics["count"] and metrics["last"] >= metrics["count"]:
        partition_id = F.shiftright(index_col, ROW_BITS).cast("int")
        offset = _partition_offset(indexed_df, partition_id, F.lit(1))
        indexed_df = indexed_df.withColumn(
            index_col, offset + F.col(index_col).bitwiseAND(2**ROW_BITS - 1)
        )
    return Measured(indexed_df, metrics["count"], metrics["size"])


def add_prefix_sum(
    df: DataFrame, value_col: str, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``value_col``, sorted by ``order_by``."""
    partitioned_df = checkpoint(
        df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = _partition_offset(partitioned_df, F.col("_range"), F.col(value_col))
    prefix_sum = offset + F.sum(value_col).over(running_window) - F.col(value_col)
    return partitioned_df.withColumn(output_col, prefix_sum).drop("_range")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
    keep_repeats: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the limit map-side, so even a skewed group shuffles few rows.
    With ``keep_repeats``, rows tied on ``order_by`` share a dense rank and count as one.
    """
    rank_function = F.dense_rank() if keep_repeats else F.row_number()
    rank = rank_function.over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def _partition_offset(df: DataFrame, partition_id: Column, value: Column) -> Column:
    totals = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return nested_literal(list(offsets), "array<bigint>")[partition_id]
