"""Cosine similarity between contents, based on their sets of standardized tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.ids import CONTENT_KEYS, content_id
from offerscore.functions.tags import collect_tag_set, cosine
from offerscore.primitives.ordering import add_row_index
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import (
    checkpoint,
    checkpoint_with_size,
    repartition_by_keys,
)
from offerscore.primitives.tiles import cooccurrence, broadcast_or_tiled_join


def build_run_tag_sets(old_tags: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Build a run's tag sets, with columns ``content_id``, ``tags``, ``is_old`` and ``is_new``.

    A content is flagged as old or new only if it has a non-null tag in that input. A content in
    both inputs gets the union of its tags, so its similarity to itself is 1.
    """
    all_tags = old_tags.withColumn("is_new", F.lit(False)).unionByName(
        new_tags.withColumn("is_new", F.lit(True))
    )
    tag_sets = (
        all_tags.filter(F.isnotnull("tag"))
        .groupBy(*CONTENT_KEYS)
        .agg(
            collect_tag_set("tag").alias("tags"),
            F.bool_or(~F.col("is_new")).alias("is_old"),
            F.bool_or("is_new").alias("is_new"),
        )
    )
    return tag_sets.select(content_id(), "tags", "is_old", "is_new")


def explode_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Return one row per ``content_id`` and ``tag``, with the ``size`` of the content's tag set."""
    return tag_sets.select(
        "content_id", F.size("tags").alias("size"), F.explode("tags").alias("tag")
    )


def sort_tags_by_frequency(
    tag_sets: DataFrame, key: str, may_broadcast: bool = True
) -> DataFrame:
    """Sort the ``tags`` of each ``key`` by ascending frequency, with the frequencies in ``uses``."""
    exploded = tag_sets.select(key, F.explode("tags").alias("tag"))
    frequencies = checkpoint_with_size(
        exploded.groupBy("tag").agg(F.count("*").alias("uses"))
    )
    sorted_tags = F.sort_array(F.collect_list(F.struct("uses", "tag")))
    agg_exprs = [sorted_tags["tag"].alias("tags"), sorted_tags["uses"].alias("uses")]
    frequency_lookup = (
        frequencies.for_join() if may_broadcast else frequencies.rows.hint("merge")
    )
    return (
        repartition_by_keys(exploded.join(frequency_lookup, "tag"), key)
        .groupBy(key)
        .agg(*agg_exprs)
    )


def shared_tag_similarities(run_tag_sets: DataFrame) -> DataFrame:
    """Compute ``sim`` for each ``new_content`` and ``old_content`` pair that shares a tag."""
    new_tags = explode_tag_sets(run_tag_sets.filter("is_new")).toDF(
        "new_content", "new_size", "tag"
    )
    old_tags = explode_tag_sets(run_tag_sets.filter("is_old")).toDF(
        "old_content", "old_size", "tag"
    )
    joined = broadcast_or_tiled_join(new_tags, checkpoint_with_size(old_tags), ["tag"])
    return joined.groupBy("new_content", "old_content").agg(
        cosine(F.count("*"), F.max("new_size"), F.max("old_size")).alias("sim")
    )


def similarity_table(run_tag_sets: DataFrame) -> DataFrame:
    """Compute ``sim`` between every new content and every old content.

    Only contents that share a tag are compared; the remaining pairs are filled with 0 at the end.
    """
    return SparseMatrix(
        run_tag_sets.filter("is_new").select(F.col("content_id").alias("new_content")),
        run_tag_sets.filter("is_old").select(F.col("content_id").alias("old_content")),
        shared_tag_similarities(run_tag_sets),
    ).dense(sim=0.0)


def content_cosines(tag_sets: DataFrame) -> DataFrame:
    """Return content pairs that share a tag, with their shared tag count and cosine similarity."""
    pairs = cooccurrence(explode_tag_sets(tag_sets), item="content_id", group="tag")
    return pairs.toDF("content_a", "content_b", "shared_tags", "sim")


def tag_cosines(tag_sets: DataFrame) -> DataFrame:
    """Return co-occurring tag pairs, with their shared content count and cosine similarity."""
    pairs = cooccurrence(explode_tag_sets(tag_sets), item="tag", group="content_id")
    return pairs.toDF("tag_a", "tag_b", "shared_contents", "sim")


def coclick_cosines(clicks: DataFrame) -> DataFrame:
    """Return co-clicked offer pairs, with their shared user count and cosine similarity."""
    distinct_clicks = clicks.select("user_id", "campaign_id", "offer_id").distinct()
    user_offers = distinct_clicks.withColumn(
        "offer", F.struct("campaign_id", "offer_id")
    )
    return (
        cooccurrence(user_offers, item="offer", group="user_id")
        .select("a.*", "b.*", "shared", "sim")
        .toDF("campaign_a", "offer_a", "campaign_b", "offer_b", "shared_users", "sim")
    )


def build_tag_vectors(tag_sets: DataFrame) -> DataFrame:
    """Build each content's index and sparse binary tag vector, indexing both in code point order."""
    return (
        _index_tag_entries(tag_sets)
        .groupBy("content_id", "content_index")
        .agg(
            F.sort_array(F.collect_list("tag")).alias("tags"),
            F.sort_array(F.collect_list("tag_index")).alias("tag_indexes"),
        )
    )


def transpose(tag_sets: DataFrame) -> DataFrame:
    """Return the nonzero tag-by-content matrix entries, with their positions in each tag's list.

    A position is the entry's global index minus the index of the tag's first entry. This avoids
    sorting a skewed tag, such as one on a third of all contents, in a single task.
    """
    entries = checkpoint(
        _index_tag_entries(tag_sets).select("tag_index", "content_index", "tag")
    )
    indexed = add_row_index(entries, "cell", ["tag_index", "content_index"]).rows
    tag_offsets = checkpoint_with_size(
        indexed.groupBy("tag_index").agg(F.min("cell").alias("start"))
    )
    return indexed.join(tag_offsets.for_join(), "tag_index").select(
        *entries.columns, (F.col("cell") - F.col("start")).alias("list_position")
    )


def _index_tag_entries(tag_sets: DataFrame) -> DataFrame:
    contents = add_row_index(tag_sets, "content_index", ["content_id"]).rows
    entries = contents.select(
        "content_id", "content_index", F.explode("tags").alias("tag")
    )
    vocabulary = add_row_index(entries.select("tag").distinct(), "tag_index", ["tag"])
    return entries.join(vocabulary.for_join(), "tag")
