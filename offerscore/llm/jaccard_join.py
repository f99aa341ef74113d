"""Jaccard similarity join on sets of word shingles, using R-trees over count vectors.

1. Convert each set to a count vector by hashing its shingles into buckets. Shingles unique to one
   document are excluded, as they cannot contribute to an overlap.
2. Assign the vectors to *blocks*, one for each of a set's rarest shingles (prefix filtering).
   Similar sets always share a block, so no tree has to span the corpus. Large blocks are
   partitioned into cells.
3. In each task, build an R-tree over its cells and bound overlaps by summed element-wise minima.
4. Verify the candidate pairs on their shingles, which are 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.errors import ConfigurationError
from offerscore.llm.documents import (
    ROW_KEY_TYPE,
    select_rows_by_key,
    row_key,
    text_bytes,
)
from offerscore.llm.kernels.arrays import (
    from_list_array,
    counts_to_offsets,
    concat_ranges,
    to_list_array,
    rebatch_by_key,
)
from offerscore.llm.kernels.rtree import CountTree, Points
from offerscore.llm.kernels.shingles import ShingleSets, shingle_sets
from offerscore.llm.kernels.text import Texts
from offerscore.llm.shards import ArrowStep, run_sharded_lookup, factorise_keys
from offerscore.primitives.components import connected_components
from offerscore.primitives.staging import (
    checkpoint,
    checkpoint_with_size,
    repartition_by_keys,
    stage,
)
from offerscore.session import parallelism

GROUPS = 64
SHARD_BYTES = 4 * 2**20
CELL_POINTS = 64, 4096
SET_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, node bigint, n_shingles bigint, n_private bigint,"
    " blocks array<bigint>, counts array<int>, shared array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match.

    Words are compared after ASCII lowercasing. A text shorter than the shingle size has a single
    shingle of all its words. A null text, or one without words, has none and never matches.
    """

    words: int = 5
    percent: int = 80


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    its ids are null. Exactly one row per component is ``kept``, and it has that id. Identical rows
    match like any other duplicates. Other columns are ignored, and empty input yields empty output.
    """
    return _SimilarityJoin(docs, config).groups().drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one copy of each row that ``find_near_duplicates`` keeps, with all its columns."""
    return select_rows_by_key(
        docs, _SimilarityJoin(docs, config).groups().filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as ``(members, pairs)``, grouping equal sets into equivalence classes.

    ``members`` maps each row to its ``class_id``, the smallest id with the same set. ``pairs`` has
    ``left_id``, ``right_id`` and ``jaccard`` for each pair of matching classes. The pair count is
    quadratic in the size of a near-duplicate cluster; ``find_near_duplicates`` avoids that cost.
    """
    join = _SimilarityJoin(docs, config)
    all_probes = join.postings.withColumns(
        {"label": F.col("node"), "probes": F.lit(True)}
    )
    pairs = join.links(all_probes)
    classes = checkpoint(
        join.rows.groupBy("head").agg(F.min("row_key.doc_id").alias("class_id"))
    )
    for side in "ab":
        pairs = pairs.join(classes.toDF(side, f"{side}_id"), side)
    id_cols = F.least("a_id", "b_id").alias("left_id"), F.greatest(
        "a_id", "b_id"
    ).alias("right_id")
    members = join.rows.join(classes, "head").select(
        "row_key.doc_id", "n_shingles", "class_id"
    )
    return members, pairs.select(*id_cols, "jaccard")


class _SimilarityJoin:
    """Intermediate tables for the similarity search.

    Each row is a ``node``, and equal sets share a representative, their ``head``. ``rows`` holds
    every node, ``points`` the representatives that share a block with another, and ``postings``
    their blocks. A block's ``hub`` is its member with the fewest unshared shingles.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        if config.words < 1 or not 0 < config.percent <= 100:
            raise ConfigurationError(
                f"{config} needs a word or more, and 1 to 100 percent"
            )
        self.percent = config.percent
        sets = stage(_build_set_features(docs, config))
        candidates = sets.filter(F.isnotnull("digest"))
        representatives = checkpoint_with_size(
            candidates.groupBy("digest").agg(F.min("node").alias("head"))
        )
        self.rows = sets.join(representatives.for_join(), "digest", "left").select(
            "row_key", "node", "n_shingles", F.coalesce("head", "node").alias("head")
        )
        distinct_sets = candidates.join(
            representatives.select(F.col("head").alias("node")).for_join(), "node"
        )
        postings = distinct_sets.select(
            F.explode("blocks").alias("block"), "node", "n_private"
        )
        self.postings = _deduplicate_blocks(checkpoint(postings))
        paired_nodes = checkpoint_with_size(
            self.postings.select("node").distinct()
        ).for_join()
        points = candidates.join(paired_nodes, "node").select(
            "node", "n_shingles", "counts", "shared"
        )
        self.points = stage(points)

    def groups(self) -> DataFrame:
        """Find connected components: match block members to their hub, then across components.

        In the second pass, a block's largest component is indexed but never probes, so the cost of
        a near-duplicate cluster is roughly linear in its size.
        """
        hub_members = self.postings.select(
            F.col("hub").alias("block"), "node"
        ).distinct()
        hub_probe_cols = {
            "label": F.col("node"),
            "probes": F.col("node") == F.col("block"),
        }
        edges = checkpoint(self.links(hub_members.withColumns(hub_probe_cols)))
        components = connected_components(edges)

        labelled = self.postings.join(components.for_join(), "node", "left")
        labelled = labelled.select(
            "block", "node", F.coalesce("component", "node").alias("label")
        )
        label_counts = labelled.groupBy("block", "label").count().groupBy("block")
        largest = F.max(F.struct("count", "label"))["label"].alias("largest")
        mixed_blocks = checkpoint_with_size(
            label_counts.agg(largest, F.count("*").alias("n")).filter("n > 1").drop("n")
        )
        is_probe = F.col("label") != F.col("largest")
        remaining = labelled.join(mixed_blocks.for_join(), "block").withColumn(
            "probes", is_probe
        )
        if (
            mixed_blocks.count
            and (new_edges := checkpoint_with_size(self.links(remaining))).count
        ):
            components = connected_components(edges.union(new_edges.rows))

        rows = self.rows.join(
            components.for_join().toDF("head", "component"), "head", "left"
        )
        rows = checkpoint(rows.withColumn("component", F.coalesce("component", "head")))
        sort_key = F.struct(
            F.isnull("row_key.doc_id").alias("no_id"), "row_key", "node"
        )
        canonical_rows = checkpoint(
            rows.groupBy("component").agg(F.min(sort_key).alias("first"))
        )
        return rows.join(canonical_rows, "component").select(
            "row_key.doc_id",
            "n_shingles",
            F.col("first.row_key.doc_id").alias("component_id"),
            (F.col("node") == F.col("first.node")).alias("kept"),
            "row_key",
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Match members flagged as ``probes`` to those in the same block with another ``label``."""
        cells = _partition_into_cells(members).join(self.points.drop("shared"), "node")
        sorted_cells = repartition_by_keys(cells, "cell").sortWithinPartitions("cell")
        search = partial(_search_cells, percent=self.percent)
        pairs = sorted_cells.mapInArrow(search, "a bigint, b bigint").distinct()
        for side in "ab":
            sets = self.points.select("node", F.struct("n_shingles", "shared"))
            pairs = pairs.join(sets.toDF(side, f"{side}_set"), side)
        overlap = F.size(F.array_intersect("a_set.shared", "b_set.shared")).cast(
            "bigint"
        )
        union_size = F.col("a_set.n_shingles") + F.col("b_set.n_shingles") - overlap
        matches = pairs.filter(100 * overlap >= self.percent * union_size)
        return matches.select("a", "b", (overlap / union_size).alias("jaccard"))


def _build_set_features(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's count vector, blocking keys and shared shingles.

    ``digest`` is null for rows that cannot match any other.
    """

    def build_shingles(shard: pa.Table) -> ShingleSets:
        return shingle_sets(Texts.of(shard["text"]).lowered(), config.words)

    def count_shingles(shard: pa.Table) -> pa.Table:
        hashes, _, hash_indices = build_shingles(shard)
        counts = np.bincount(hash_indices).astype(np.int32)
        return pa.table(
            {"hash": hashes, "key": hashes.astype(np.int32), "count": counts}
        )

    def aggregate_frequencies(shard_counts: pa.Table) -> pa.Table:
        # Key collisions can only overestimate a frequency, so they cause no false negatives.
        key_indices = factorise_keys(shard_counts["key"])
        totals = np.bincount(key_indices, shard_counts["count"].to_numpy())
        return pa.table({"commonness": np.log2(totals).astype(np.int8)[key_indices]})

    def build_features(shard: pa.Table, frequencies: pa.Table) -> pa.Table:
        hashes, row_indices, hash_indices = build_shingles(shard)
        log_freqs = frequencies["commonness"].to_numpy()[hash_indices]
        num_rows = len(shard)
        sizes = np.bincount(row_indices, minlength=num_rows)
        num_shared = np.bincount(row_indices[log_freqs > 0], minlength=num_rows)
        # Prefix filter: a set with enough overlap must contain one of this many shared shingles.
        prefix_sizes = np.clip(
            num_shared + (-config.percent * sizes // 100) + 1, 0, num_shared
        )
        can_match = (log_freqs > 0) & (prefix_sizes > 0)[row_indices]
        row_indices = row_indices[can_match]
        tokens = hashes[hash_indices[can_match]].view(np.int64)
        offsets = counts_to_offsets(num_shared * (prefix_sizes > 0))
        tokens_by_freq = tokens[np.lexsort((log_freqs[can_match], row_indices))]
        counts = np.bincount(
            row_indices * GROUPS + tokens % GROUPS, minlength=num_rows * GROUPS
        )
        counts = counts.reshape(num_rows, GROUPS)[prefix_sizes > 0].astype(np.int32)
        return pa.table(
            {
                "row_key": shard["row_key"],
                "node": shard["number"],
                "n_shingles": sizes,
                "n_private": sizes - num_shared,
                "blocks": to_list_array(
                    tokens_by_freq[concat_ranges(offsets[:-1], prefix_sizes)],
                    counts_to_offsets(prefix_sizes),
                ),
                "counts": to_list_array(
                    counts.ravel(), counts_to_offsets(GROUPS * (prefix_sizes > 0))
                ),
                "shared": to_list_array(tokens, offsets),
            }
        )

    sets = run_sharded_lookup(
        docs.select(row_key(), text_bytes()),
        ArrowStep(count_shingles, "key int, count int"),
        ArrowStep(aggregate_frequencies, "commonness tinyint"),
        ArrowStep(build_features, SET_SCHEMA),
        SHARD_BYTES,
        bytes_per_key=7,
    )
    # A set with unshared shingles cannot equal another, so include its node in the digest.
    digest_cols = "shared", F.when(F.col("n_private") > 0, F.col("node"))
    digest = F.struct(
        *[F.xxhash64(F.lit(salt), *digest_cols).alias(salt) for salt in ("high", "low")]
    )
    return sets.withColumn("digest", F.when(F.size("blocks") > 0, digest))


def _deduplicate_blocks(postings: DataFrame) -> DataFrame:
    """Drop singleton blocks and deduplicate blocks that have the same members."""
    member_hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "node")).alias(salt)
        for salt in ("high", "low")
    ]
    hub = F.min(F.struct("n_private", "node"))["node"].alias("hub")
    blocks = (
        postings.groupBy("block")
        .agg(hub, F.count("*").alias("n"), *member_hashes)
        .filter("n > 1")
    )
    unique_blocks = checkpoint_with_size(
        blocks.groupBy("hub", "high", "low").agg(F.min("block").alias("block"))
    )
    deduplicated = postings.join(
        unique_blocks.select("block", "hub").for_join(), "block"
    )
    return checkpoint(deduplicated.select("block", "node", "hub"))


def _partition_into_cells(members: DataFrame) -> DataFrame:
    """Partition each block into a grid: a member is indexed across a row and probes a column."""
    members = checkpoint(members)
    min_points, max_points = map(F.lit, CELL_POINTS)
    cell_size = F.least(
        F.greatest(F.count("*") / sqrt(parallelism(members.sparkSession)), min_points),
        max_points,
    )
    grids = members.groupBy("block").agg(
        F.ceil(F.count("*") / cell_size).alias("rows"),
        F.ceil(F.count_if("probes") / cell_size).alias("columns"),
    )

    def make_cell_entry(row: Column, column: Column, is_probe: bool) -> Column:
        cell = F.xxhash64("block", row, column)
        return F.struct(cell.alias("cell"), F.lit(is_probe).alias("probes"))

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)

    row, column = (
        F.pmod(F.xxhash64("node"), F.col(count_col))
        for count_col in ("rows", "columns")
    )
    index_entries = F.transform(
        index_range("columns"), lambda j: make_cell_entry(row, j, False)
    )
    probe_entries = F.transform(
        index_range("rows"), lambda i: make_cell_entry(i, column, True)
    )
    entries = F.when(F.col("probes"), F.concat(index_entries, probe_entries)).otherwise(
        index_entries
    )
    with_grids = members.join(checkpoint_with_size(grids).for_join(), "block")
    return with_grids.select("node", "label", F.inline(entries))


def _search_cells(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "cell"):
        scalars = (table[name].to_numpy() for name in ("cell", "label", "n_shingles"))
        points = Points(
            *scalars, from_list_array(table["counts"])[0].reshape(-1, GROUPS)
        )
        nodes = table["node"].to_numpy()
        is_probe = table["probes"].to_numpy()
        probe_nodes = nodes[is_probe]
        indexed_nodes = nodes[~is_probe]
        for probe_indices, match_indices in CountTree(points.take(~is_probe)).search(
            points.take(is_probe), percent
        ):
            endpoints = probe_nodes[probe_indices], indexed_nodes[match_indices]
            yield pa.record_batch(
                {"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)}
            )
