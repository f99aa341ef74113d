"""User interest vectors over normalized tags.

A *profile* is a sparse map from normalized tag to click-through rate, with zeros omitted. It has
at most one entry per catalog tag, regardless of how many events the user has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.columns import nested_literal
from offerscore.functions.tags import standard_tag

# Prevents a tag such as "user id" from colliding with the wide table's key column.
TAG_COLUMN_PREFIX = "ctr_"


def get_normalized_tags(tags: DataFrame) -> DataFrame:
    """Return the distinct normalized ``tag`` values, which are the profile dimensions."""
    return (
        tags.filter(F.isnotnull("tag"))
        .select(standard_tag("tag").alias("tag"))
        .distinct()
    )


def build_profiles(tag_rates: DataFrame) -> DataFrame:
    """Build a ``profile`` for each ``user_id`` from a table of rates per raw tag.

    If several raw tags normalize to the same tag, the highest rate is kept. Rows with a null rate
    collapse to one per user before any shuffle; users with only such rows get an empty profile.
    """
    rated_tag = F.when(F.isnotnull("ctr"), standard_tag("tag")).alias("tag")
    entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("tag"), F.struct("tag", "ctr")))
    )
    return (
        tag_rates.groupBy("user_id", rated_tag)
        .agg(F.max("ctr").alias("ctr"))
        .groupBy("user_id")
        .agg(F.map_from_entries(entries).alias("profile"))
    )


def explode_profiles(profiles: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode profiles into one (``tag``, ``ctr``) row per non-zero entry, with ``keep_cols``."""
    return profiles.select(*keep_cols, F.explode("profile").alias("tag", "ctr"))


def dense_rates(tags: list[str]) -> Column:
    """Convert a profile to a dense array with one rate per given tag, including zeros.

    Checkpoint the profiles first, or Spark may recompute each one for every tag.
    """
    return F.transform(
        nested_literal(tags, "array<string>"),
        lambda tag: F.coalesce(F.col("profile")[tag], F.lit(0.0)),
    )


def to_wide(profiles: DataFrame, tags: DataFrame) -> DataFrame:
    """Pivot to one row per user and one zero-filled column per tag, in code point order."""
    tag_names = sorted(row.tag for row in tags.collect())
    return (
        profiles.withColumn("rates", dense_rates(tag_names))
        .selectExpr("user_id", *[f"rates[{index}]" for index in range(len(tag_names))])
        .toDF("user_id", *[TAG_COLUMN_PREFIX + name for name in tag_names])
    )


def from_wide(wide: DataFrame) -> DataFrame:
    """Convert the output of ``to_wide`` back to sparse profiles."""
    nonzero = F.filter(F.arrays_zip("tags", "rates"), lambda entry: entry["rates"] != 0)
    return _wide_to_arrays(wide).select(
        "user_id", F.map_from_entries(nonzero).alias("profile")
    )


def unpivot_matrix(wide: DataFrame) -> DataFrame:
    """Unpivot ``to_wide`` output to one row per user and tag, indexing tags in code point order."""
    rates = _wide_to_arrays(wide).select(
        "*", F.posexplode("rates").alias("tag_index", "ctr")
    )
    return rates.select(
        "user_id", F.get("tags", "tag_index").alias("tag"), "tag_index", "ctr"
    )


def _wide_to_arrays(wide: DataFrame) -> DataFrame:
    tags = [name.removeprefix(TAG_COLUMN_PREFIX) for name in wide.columns[1:]]
    # Tags can contain dots, quotes and other special characters, so address columns by position.
    positional_cols = [f"c{index}" for index in range(len(tags))]
    return wide.toDF("user_id", *positional_cols).select(
        "user_id",
        nested_literal(tags, "array<string>").alias("tags"),
        F.expr(f"array({', '.join(positional_cols)})").alias("rates"),
    )
