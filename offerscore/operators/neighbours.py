"""Nearest-neighbour search: exact over past contents, approximate over all contents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.columns import round_to_scaled_int
from offerscore.functions.ids import fingerprint
from offerscore.functions.tags import cosine, overlap
from offerscore.functions.vectors import set_cosines, smallest
from offerscore.operators.similarity import sort_tags_by_frequency, explode_tag_sets
from offerscore.primitives.ordering import add_row_index, top_n_per_group
from offerscore.primitives.staging import (
    checkpoint,
    checkpoint_with_size,
    repartition_by_keys,
)
from offerscore.primitives.tiles import tiled_join

# Similarities that are equal to this many decimal places are treated as ties.
SIM_DECIMALS = 9
# Default number of rows to compare on each side of a content's row.
SEARCH_WINDOW = 48
# Number of rows matched per matrix product.
BLOCK_ROWS = 96
# Number of rows a task processes at once, excluding the search window overlap at each end.
SECTION_ROWS = 32 * BLOCK_ROWS


def nearest_past_contents(
    contents: DataFrame, past_contents: DataFrame, k: int
) -> DataFrame:
    """Find the exact ``k`` most similar past contents for each content, excluding itself.

    Contents with the same tag count and the same previously seen tags share one query. A query
    scans the full posting lists of its rarer tags. For its most frequent tag it scans only the
    smallest tag sets, since a past content that shares no other tag cannot outrank them.
    """
    past_contents = checkpoint(
        past_contents.select(F.col("content_id").alias("old_content"), "tags")
    )
    postings = past_contents.select("*", F.explode("tags").alias("tag"))
    tag_counts = checkpoint_with_size(
        postings.groupBy("tag").agg(F.count("*").alias("uses"))
    )
    queries = checkpoint(
        explode_tag_sets(contents)
        .join(tag_counts.for_join(), "tag")
        .groupBy("content_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "tag")), asc=False)[
                "tag"
            ].alias("known")
        )
        .withColumn("search", fingerprint("size", "known"))
    )

    probes = (
        queries.drop("content_id")
        .distinct()
        .select("*", F.posexplode("known").alias("place", "tag"))
        .withColumn("is_commonest", F.col("place") == 0)
    )
    # Keep k + 1 matches throughout, because one may be a self-match.
    top_postings = top_n_per_group(
        postings, ["tag"], [F.size("tags"), "old_content"], k + 1
    ).drop("rank")
    inverted_index = postings.withColumn("is_commonest", F.lit(False)).union(
        top_postings.withColumn("is_commonest", F.lit(True))
    )
    sim = cosine(overlap("known", "tags"), F.col("size"), F.size("tags"))
    candidates = tiled_join(probes, inverted_index, ["tag", "is_commonest"]).select(
        "search", F.col("old_content").alias("id"), sim.alias("sim")
    )
    top_matches = _collect_top_matches(candidates, "search", k + 1)

    non_self_matches = F.filter(
        "matches", lambda match: match["id"] != F.col("content_id")
    )
    return (
        queries.join(checkpoint_with_size(top_matches).for_join(), "search")
        .select(
            "content_id",
            F.posexplode(F.slice(non_self_matches, 1, k)).alias("place", "match"),
        )
        .select("content_id", F.col("place") + 1, "match.id", "match.sim")
        .toDF("content_id", "match_rank", "old_content", "sim")
    )


def approximate_neighbours(
    contents: DataFrame, k: int, reach: int = SEARCH_WINDOW
) -> DataFrame:
    """Find each content's approximate ``k`` nearest neighbours, with exact cosine similarities.

    Uses the sorted neighbourhood method. Each content gets one sort key per tag: that tag followed
    by its more frequent tags. Sorting puts contents that share several tags close together, and each
    is compared with at least ``reach`` rows on either side. The cost is linear regardless of tag
    frequency, tags with at most ``reach`` contents are searched exhaustively, and the result does
    not depend on the partitioning.
    """
    postings = (
        checkpoint(
            sort_tags_by_frequency(checkpoint(contents), "content_id").drop("uses")
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.size("tags"))))
        .withColumn(
            "heading", F.array_join(F.slice("tags", "place", F.size("tags")), " ")
        )
    )
    indexed = add_row_index(
        postings, "row", ["heading", F.size("tags"), "content_id"]
    ).rows
    return (
        _collect_top_matches(_match_nearby_rows(indexed, k, reach), "content_id", k)
        .select("content_id", F.inline("matches"))
        .select("content_id", F.col("id").alias("neighbour_id"), "sim")
    )


def _match_nearby_rows(postings: DataFrame, k: int, reach: int) -> DataFrame:
    """Return ``id`` and ``sim`` of the top ``k`` other contents in each row's search window."""

    def match_block(batch: pa.RecordBatch, query_slice: slice) -> pa.RecordBatch:
        ids = batch["content_id"]
        codes = ids.dictionary_encode().indices.to_numpy()
        candidates = np.unique(codes, return_index=True)[1]
        sims = set_cosines(batch["tags"], query_slice, candidates) * (
            codes[query_slice, None] != codes[candidates]
        )
        top_indices = smallest(-sims, k)
        row_indices, positions = np.nonzero(
            np.take_along_axis(sims, top_indices, axis=1)
        )
        col_indices = top_indices[row_indices, positions]
        matches = [
            ids[query_slice].take(row_indices),
            ids.take(candidates[col_indices]),
            sims[row_indices, col_indices],
        ]
        return pa.record_batch(matches, names=["content_id", "id", "sim"])

    def match_section(section: pa.Table) -> pa.Table:
        (batch,) = section.sort_by("row").combine_chunks().to_batches()
        offset = batch["section"][0].as_py() * SECTION_ROWS - batch["row"][0].as_py()
        results = [match_block(batch[:1], slice(0))]
        for start in range(offset, min(offset + SECTION_ROWS, len(batch)), BLOCK_ROWS):
            lookback = min(start, reach)
            window = batch[start - lookback : start + BLOCK_ROWS + reach]
            results.append(match_block(window, slice(lookback, lookback + BLOCK_ROWS)))
        return pa.Table.from_batches(results)

    bounds = [
        F.expr(f"greatest(row + {step}, 0) div {SECTION_ROWS}")
        for step in (-reach, reach)
    ]
    sections = F.explode(F.sequence(*bounds)).alias("section")
    replicated = postings.select("row", "content_id", "tags", sections)
    schema = "content_id string, id string, sim double"
    return (
        repartition_by_keys(replicated, "section")
        .groupBy("section")
        .applyInArrow(match_section, schema)
    )


def _collect_top_matches(candidates: DataFrame, key: str, k: int) -> DataFrame:
    """Collect the top ``k`` distinct ``matches`` per key, breaking ties by the lower ``id``."""
    order = [round_to_scaled_int(F.col("sim"), SIM_DECIMALS).desc(), "id"]
    top_matches = top_n_per_group(candidates, [key], order, k, keep_repeats=True)
    return top_matches.groupBy(key).agg(
        F.sort_array(F.collect_set(F.struct("rank", "id", "sim"))).alias("matches")
    )
