"""Forward time-range join that uses window functions to avoid materializing matching pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket_start(ts: Column, bucket_size: int) -> Column:
    """Round an integer timestamp down to the start of its time bucket."""
    return ts - F.pmod(ts, F.lit(bucket_size))


def forward_range_join(
    left: DataFrame, right: DataFrame, keys: list[str], lookahead: int
) -> DataFrame:
    """Match each left row to right rows with the same key in ``[at, at + lookahead]``.

    Both inputs need an integer timestamp ``at``, and ``right`` also needs an integer ``id``.
    Returns one row per left key and ``at`` that has a match, with the match count in ``marks``
    and the earliest match's ``at`` and ``id`` in ``first``. Ties are broken by the lowest id.

    Timestamps are grouped into buckets of width ``lookahead``. A left row's range covers the rest
    of its bucket plus the next bucket, minus the out-of-range part, so running totals resolve a
    whole bucket in one pass. Rows are pre-aggregated by key and timestamp, so even for a hot key
    a window partition holds at most the distinct timestamps of two buckets.
    """
    ts, count = F.col("at"), F.col("count")
    aggregated_df = (
        left.select(*keys, ts, F.lit(None).alias("id"))
        .union(right.select(*keys, ts, "id"))
        .groupBy(*keys, ts)
        .agg(
            F.bool_or(F.isnull("id")).alias("probed"),
            F.count("id").alias("count"),
            F.min("id").alias("id"),
        )
    )
    # Copy right rows into the previous bucket, at the latest timestamp whose range excludes them.
    copy_flags = F.when(count > 0, F.lit([False, True])).otherwise(F.lit([False]))
    is_copy = F.col("is_copy")
    bucket_start = time_bucket_start(ts, lookahead)
    bucketed_df = aggregated_df.withColumn(
        "is_copy", F.explode(copy_flags)
    ).withColumns(
        {
            "slot": F.when(is_copy, bucket_start - lookahead).otherwise(bucket_start),
            "place": F.when(is_copy, ts - lookahead - 1).otherwise(ts),
            "mark": F.when(count > 0, F.struct(ts, "id")),
        }
    )

    running_window = Window.partitionBy(*keys, "slot").orderBy(F.desc("place"))
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_bucket_count = F.sum(F.when(is_copy, count).otherwise(0)).over(bucket_window)
    match_count = next_bucket_count + F.sum(
        F.when(is_copy, -count).otherwise(count)
    ).over(running_window)
    first_match = F.coalesce(
        F.min(F.when(~is_copy, F.col("mark"))).over(running_window),
        F.min(F.when(is_copy, F.col("mark"))).over(bucket_window),
    )
    result_df = bucketed_df.withColumns({"marks": match_count, "first": first_match})
    is_matched_left_row = F.col("probed") & ~is_copy & (F.col("marks") > 0)
    return result_df.filter(is_matched_left_row).select(*keys, ts, "marks", "first")
