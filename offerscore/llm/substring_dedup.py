"""Exact substring deduplication using one suffix array per shard.

A *window* is a substring of ``length`` bytes within one document. It is a duplicate if an identical
window starts earlier in the corpus. A single suffix array cannot cover a large corpus, so identical
windows are co-located first: each window selects a content-defined anchor and is routed to the one
piece of text chosen as that anchor's owner. This keeps a copied passage together, and text whose
anchors are unique is not routed. Hashes are used only for routing; the suffix arrays compare bytes.

A skewed route is split across several shards. The first occurrences from each of those shards are
then compared in additional passes, until every route fits in one shard.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.errors import ConfigurationError
from offerscore.llm.documents import ROW_KEY_TYPE, row_key, text_bytes
from offerscore.llm.kernels.anchors import find_anchors
from offerscore.llm.kernels.arrays import (
    changes,
    counts_to_offsets,
    offsets_to_group_ids,
    portions,
    concat_ranges,
    enable_memory_reuse,
    find_true_runs,
    segment_sums,
    to_list_array,
)
from offerscore.llm.kernels.suffixes import permuted_lcp_array, suffix_array
from offerscore.llm.kernels.text import Texts
from offerscore.llm.shards import (
    ArrowStep,
    run_sharded_lookup,
    group_evenly_across_tasks,
    factorise_keys,
    estimate_size_bytes,
)
from offerscore.primitives.staging import (
    checkpoint_with_metrics,
    checkpoint_with_size,
    stage,
)

ANCHOR_BYTES = 32
LOOKUP_SHARD_BYTES = 2 * 2**20
SUFFIX_SHARD_BYTES = 2**20
PIECE_WINDOWS = 2**13
# Each part of a split route holds more windows than a piece, so every pass reduces their number.
PART_WINDOWS = 32 * PIECE_WINDOWS
PART_PASSAGES = 2 * PIECE_WINDOWS
NO_ROUTE = -1
PIECE_SCHEMA = f"row_key {ROW_KEY_TYPE}, start bigint, text binary"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each input row.

    A byte is removed if it is covered by a window that also occurs earlier, either under a smaller
    id or at a lower offset in the same text. Windows may overlap and are matched against the
    original input. Spans are maximal and measured in UTF-8 bytes, so ``kept`` is binary and may
    contain a partial character.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document and all receive its result. Extra columns
    are ignored, and empty input produces empty output.
    """
    if length < 2:
        raise ConfigurationError("a window needs two bytes or more")
    texts = docs.select(row_key(), text_bytes())
    pieces = texts.mapInArrow(
        lambda batches: _split_into_pieces(batches, length), PIECE_SCHEMA
    )
    duplicates, pieces = _search(
        _route_candidate_passages(
            pieces, length, ANCHOR_BYTES, estimate_size_bytes(texts)
        ),
        length,
    )
    while pieces is not None:
        # The remaining windows may share only their anchors, so route on the whole window instead.
        new_duplicates, pieces = _search(
            _route_candidate_passages(pieces, length, anchor=length), length
        )
        duplicates = duplicates.union(new_duplicates)

    spans = duplicates.groupBy("row_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(
        checkpoint_with_size(spans).for_join(), "row_key", "left"
    )
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, RESULT_SCHEMA)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping pieces of bounded size, with each window in exactly one."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        counts = np.maximum(Texts.of(batch["text"]).sizes - length + PIECE_WINDOWS, 0)
        counts //= PIECE_WINDOWS
        rows = offsets_to_group_ids(counts_to_offsets(counts))
        starts = PIECE_WINDOWS * concat_ranges(0, counts)
        positions = zip(rows.tolist(), starts.tolist(), strict=True)
        pieces = [
            texts[row][start : start + PIECE_WINDOWS + length - 1]
            for row, start in positions
        ]
        columns = [batch["row_key"].take(rows), starts, pa.array(pieces, pa.binary())]
        yield pa.record_batch(columns, names=["row_key", "start", "text"])


def _route_candidate_passages(
    pieces: DataFrame, length: int, anchor: int, size: int | None = None
) -> DataFrame:
    """Return passages whose anchors occur more than once, with the owner piece as ``route``."""
    anchor = min(anchor, length)

    def build_requests(shard: pa.Table) -> pa.Table:
        anchors = find_anchors(Texts.of(shard["text"]), length, anchor)
        hashes, anchor_ids = np.unique(anchors.hashes, return_inverse=True)
        owner_pieces, repeated = _resolve_anchor_owners(
            anchor_ids, shard["piece"].to_numpy()[anchors.owners], False
        )
        keys = hashes.astype(np.int32)
        return pa.table(
            {"hash": hashes, "key": keys, "piece": owner_pieces, "repeated": repeated}
        )

    def resolve_routes(requests: pa.Table) -> pa.Table:
        anchor_ids = factorise_keys(requests["key"])
        candidates = requests["piece"].to_numpy(), requests["repeated"].to_numpy()
        owner_pieces, repeated = _resolve_anchor_owners(anchor_ids, *candidates)
        return pa.table(
            {"route": np.where(repeated, owner_pieces, NO_ROUTE)[anchor_ids]}
        )

    def apply_routes(shard: pa.Table, responses: pa.Table) -> pa.Table:
        anchors = find_anchors(Texts.of(shard["text"]), length, anchor)
        routes = responses["route"].to_numpy()[
            np.unique(anchors.hashes, return_inverse=True)[1]
        ]
        is_boundary = changes(routes, anchors.owners)
        is_first = is_boundary & (routes != NO_ROUTE)
        is_last = np.roll(is_boundary, -1) & (routes != NO_ROUTE)
        passages = _extract_passages(
            shard, anchors.starts[is_first], anchors.ends[is_last] + length - 1
        )
        numbered = passages.append_column(
            "number", shard["number"].take(anchors.owners[is_first])
        )
        return numbered.append_column("route", pa.array(routes[is_first]))

    passages = run_sharded_lookup(
        pieces.withColumn(
            "piece", F.shiftrightunsigned(F.xxhash64("row_key", "start"), 1)
        ),
        ArrowStep(build_requests, "key int, piece bigint, repeated boolean"),
        ArrowStep(resolve_routes, "route bigint"),
        ArrowStep(
            apply_routes, f"{PIECE_SCHEMA}, end bigint, number bigint, route bigint"
        ),
        LOOKUP_SHARD_BYTES,
        bytes_per_key=(length - anchor) / 2 + 1,
        size=size,
    )
    return stage(passages)


def _resolve_anchor_owners(
    anchor_ids: np.ndarray, piece_ids: np.ndarray, repeated: np.ndarray | bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's lowest piece id and whether the anchor occurs more than once."""
    occurrences = np.bincount(anchor_ids, np.ones(len(anchor_ids)) + repeated)
    min_piece_ids = np.full(len(occurrences), np.iinfo(np.int64).max)
    np.minimum.at(min_piece_ids, anchor_ids, piece_ids)
    return min_piece_ids, occurrences > 1


def _extract_passages(
    pieces: pa.Table, starts: np.ndarray, ends: np.ndarray, with_text: bool = True
) -> pa.Table:
    """Extract byte ranges from the concatenated pieces, with document-relative offsets."""
    texts = Texts.of(pieces["text"])
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    shift = pieces["start"].to_numpy()[rows] - texts.offsets[rows]
    text = (
        texts.excerpts(starts, ends).to_arrow()
        if with_text
        else pa.nulls(len(rows), "binary")
    )
    columns = [pieces["row_key"].take(rows), starts + shift, text, ends + shift]
    return pa.table(columns, names=["row_key", "start", "text", "end"])


def _search(passages: DataFrame, length: int) -> tuple[DataFrame, DataFrame | None]:
    """Return the duplicate spans within each shard, and any pieces that need another pass."""
    size = F.col("end") - F.col("start")
    load = F.greatest(
        F.sum(size - length + 1) / PART_WINDOWS, F.count("*") / PART_PASSAGES
    )
    routes = passages.groupBy("route").agg(
        F.ceil(load).alias("parts"), F.sum(size).alias("size")
    )
    routes, metrics = checkpoint_with_metrics(routes, size=F.sum("size"))
    skewed_routes = checkpoint_with_size(routes.filter("parts > 1").drop("size"))
    num_cores = passages.sparkSession.sparkContext.defaultParallelism
    num_shards = max(num_cores, ceil((metrics["size"] or 0) / SUFFIX_SHARD_BYTES))
    salt = F.pmod(F.xxhash64("number", "start"), F.col("parts"))
    sharded = passages.join(skewed_routes.for_join(), "route", "left").select(
        "row_key",
        "start",
        "text",
        F.isnotnull("parts").alias("is_split"),
        F.pmod(
            F.xxhash64("route") % num_shards + F.coalesce(salt, F.lit(0)),
            F.lit(num_shards),
        )
        .cast("int")
        .alias("shard"),
    )
    results = group_evenly_across_tasks(sharded, "shard", num_shards).applyInArrow(
        lambda shard: _search_shard(shard, length), f"{PIECE_SCHEMA}, end bigint"
    )
    results = stage(results)
    unresolved = (
        results.filter(F.isnotnull("text")).drop("end") if skewed_routes.count else None
    )
    return results.filter(F.isnull("text")).drop("text"), unresolved


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return duplicate spans (null text) and first occurrences from split routes (with text)."""
    enable_memory_reuse()
    shard = _sort_by_corpus_order(shard)
    texts = Texts.of(shard["text"])
    suffixes = suffix_array(texts.data)
    group_starts = np.flatnonzero(
        permuted_lcp_array(texts.data, suffixes)[suffixes] < length
    )
    is_window = np.ones(len(suffixes), bool)
    is_window[(texts.offsets[1:, None] - np.arange(1, length)).ravel()] = False
    first_positions = np.minimum.reduceat(
        np.where(is_window[suffixes], suffixes, len(suffixes)), group_starts
    )
    is_first = np.zeros(len(suffixes), bool)
    is_first[first_positions[first_positions < len(suffixes)]] = True

    starts, ends = find_true_runs(is_window & ~is_first)
    duplicates = _extract_passages(shard, starts, ends + length - 1, with_text=False)
    starts, ends = find_true_runs(
        is_first & np.repeat(shard["is_split"].to_numpy(), texts.sizes)
    )
    return pa.concat_tables(
        [duplicates, _extract_passages(shard, starts, ends + length - 1)]
    )


def _sort_by_corpus_order(passages: pa.Table) -> pa.Table:
    """Sort passages so earlier windows come first, deduplicating those from duplicate rows."""
    sort_keys = (
        passages.select(["row_key", "start"])
        .flatten()
        .rename_columns(["id", "hash", "start"])
    )
    indexed = sort_keys.append_column("row", pa.array(np.arange(len(sort_keys))))
    distinct = indexed.group_by(sort_keys.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    order = [(name, "ascending") for name in sort_keys.column_names]
    return passages.take(distinct.sort_by(order)["row_min"])


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in portions(
            pc.binary_length(batch["text"]).to_numpy(), LOOKUP_SHARD_BYTES
        ):
            yield _remove_spans(batch[rows])


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    spans = batch["spans"].flatten()
    rows = offsets_to_group_ids(
        counts_to_offsets(pc.list_value_length(batch["spans"]).fill_null(0).to_numpy())
    )
    doc_offsets = texts.offsets[rows]
    # Merge intervals: sort starts and ends separately, then split where a start exceeds the prior end.
    starts, ends = (
        np.sort(doc_offsets + spans.field(name).to_numpy()) for name in ("start", "end")
    )
    is_new_span = changes(rows) | (starts > np.roll(ends, 1))
    starts, ends, doc_offsets = (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        doc_offsets[is_new_span],
    )
    span_offsets = np.searchsorted(rows[is_new_span], np.arange(len(batch) + 1))
    removed = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    deduped_offsets = counts_to_offsets(
        texts.sizes - segment_sums(ends - starts, span_offsets)
    )
    deduped = Texts(
        np.delete(texts.data, concat_ranges(starts, ends - starts)), deduped_offsets
    )
    columns = [
        batch["row_key"].field("doc_id"),
        texts.sizes,
        to_list_array(removed, span_offsets),
    ]
    return pa.record_batch(
        [*columns, deduped.to_arrow()], ["doc_id", "n_bytes", "removed", "kept"]
    )
