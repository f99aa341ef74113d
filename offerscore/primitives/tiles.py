"""Skew-resistant many-to-many joins that salt hot keys into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.tags import cosine
from offerscore.primitives.staging import (
    Measured,
    checkpoint,
    checkpoint_with_size,
    repartition_by_keys,
)
from offerscore.session import BROADCAST_LIMIT

# Average number of rows per tile from each side of the join.
TILE_ROWS = 256
TILE_COLUMNS = ["_left_tile", "_right_tile"]


def partition_into_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Co-partition both sides on a salted join key and return them along with that key.

    Each side's rows for a key are hashed into buckets, and each bucket is replicated once per
    bucket on the other side. Every matching pair of rows lands in exactly one tile, and only hot
    keys are replicated. Both inputs are read twice, so they should be cheap or checkpointed.
    """
    keys_df = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts = keys_df.groupBy(*keys).agg(
        F.ceil(F.count_if("_is_left") / tile_rows).alias(TILE_COLUMNS[0]),
        F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias(TILE_COLUMNS[1]),
    )
    hot_keys = checkpoint_with_size(
        bucket_counts.filter(F.greatest(*TILE_COLUMNS) > 1)
    ).for_join()

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        num_buckets = F.greatest(salt_col, F.lit(1))
        num_other_buckets = F.greatest(other_salt_col, F.lit(1))
        salted_df = (
            df.join(hot_keys, keys, "left")
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*_hashable_columns(df)), num_buckets)
            )
            .withColumn(
                other_salt_col, F.explode(F.sequence(F.lit(0), num_other_buckets - 1))
            )
        )
        return repartition_by_keys(salted_df, *keys, *TILE_COLUMNS)

    return (
        add_salt(left, *TILE_COLUMNS),
        add_salt(right, *reversed(TILE_COLUMNS)),
        keys + TILE_COLUMNS,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on salted keys, keeping the output balanced even when both sides are skewed."""
    left, right, salted_keys = partition_into_tiles(left, right, keys, tile_rows)
    return left.join(right.hint("merge"), salted_keys).drop(*TILE_COLUMNS)


def broadcast_or_tiled_join(
    left: DataFrame, right: Measured, keys: list[str]
) -> DataFrame:
    """Join many-to-many without skew: broadcast the right side if it fits, else use a tiled join.

    The left side is repartitioned first because each row may fan out. For a broadcast join, rows
    that differ only in their join key are co-located so their matches can be aggregated locally.
    """
    if right.fits(BROADCAST_LIMIT):
        return repartition_by_keys(left, *_hashable_columns(left.drop(*keys))).join(
            right.for_join(), keys
        )
    return tiled_join(left, right.rows, keys)


def pairs_within_groups(
    df: DataFrame, item: str, group: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all item pairs ``a`` < ``b`` per group by self-joining the upper triangle of tiles."""
    bucket_counts = df.groupBy(group).agg(
        F.ceil(F.count("*") / tile_rows).alias("_bands")
    )
    hot_keys = checkpoint_with_size(bucket_counts.filter("_bands > 1")).for_join()
    num_buckets = F.coalesce("_bands", F.lit(1))
    salted_df = df.join(hot_keys, group, "left").withColumn(
        "_band", F.pmod(F.xxhash64(item), num_buckets)
    )
    upper_buckets = F.sequence("_band", num_buckets - 1)
    lower_buckets = F.sequence(F.lit(0), "_band")
    left = salted_df.select(group, "_band", F.explode(upper_buckets), item).toDF(
        group, *TILE_COLUMNS, "one"
    )
    right = salted_df.select(group, F.explode(lower_buckets), "_band", item).toDF(
        group, *TILE_COLUMNS, "other"
    )
    salted_keys = [group, *TILE_COLUMNS]
    return (
        repartition_by_keys(left, *salted_keys)
        .join(repartition_by_keys(right, *salted_keys).hint("merge"), salted_keys)
        .filter(
            (F.col(TILE_COLUMNS[0]) < F.col(TILE_COLUMNS[1]))
            | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
    )


def cooccurrence(memberships: DataFrame, item: str, group: str) -> DataFrame:
    """Compute the cosine similarity of co-occurring items from distinct (item, group) rows.

    Returns ``a`` < ``b``, the number of ``shared`` groups and ``sim``. This is a sparse matrix
    product: items with no group in common are never paired, and each tile is pre-aggregated.
    """
    checkpointed_df = checkpoint(memberships.select(group, item))
    item_counts = checkpoint_with_size(checkpointed_df.groupBy(item).count())
    pairs = (
        pairs_within_groups(checkpointed_df, item, group)
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    for side in "ab":
        pairs = pairs.join(item_counts.for_join().toDF(side, f"size_{side}"), side)
    similarity = cosine(F.col("shared"), F.col("size_a"), F.col("size_b"))
    return pairs.select("a", "b", "shared", similarity.alias("sim"))


def _hashable_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if "map<" not in data_type]
