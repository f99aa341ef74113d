"""SA-IS suffix arrays (Nong, Zhang and Chan, 2009) and longest common prefix (LCP) arrays.

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix
preceded by an L-type suffix is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two scans
induce the order of all the others.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from offerscore.llm.kernels.arrays import changes, counts_to_offsets
from offerscore.llm.kernels.text import BYTE_PREFIX_MASKS, eight_byte_view

EMPTY = -1
LOW_32_BITS_MASK = 0xFFFFFFFF
MIN_REACH = 256
COMPARISONS_PER_BATCH = 2**18


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its suffix array predecessor.

    If both are preceded by the same byte, the LCP is one less than at the previous position, so
    only the remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size, words = len(data), eight_byte_view(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    pos = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    match_ends = np.zeros(size, np.int64)
    n_matched = 0
    n_words = 1
    while len(pos):
        pred_pos, word_offsets = predecessors[pos], n_matched + 8 * np.arange(n_words)
        left, right = (
            words[np.minimum(starts[:, None] + word_offsets, size)]
            for starts in (pos, pred_pos)
        )
        first_mismatch = (left != right).argmax(axis=1)
        diff_bits = (left ^ right)[np.arange(len(pos)), first_mismatch]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        lcp = n_matched + np.where(
            diff_bits != 0, 8 * first_mismatch + equal_bytes, 8 * n_words
        )
        max_lcp = size - np.maximum(pos, pred_pos)
        match_ends[pos] = pos + np.minimum(lcp, max_lcp)
        pos, n_matched = (
            pos[(diff_bits == 0) & (lcp < max_lcp)],
            n_matched + 8 * n_words,
        )
        n_words = min(2 * n_words, COMPARISONS_PER_BATCH // (len(pos) + 1) + 1)
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    run_starts = np.flatnonzero(changes(symbols))
    is_s_type_run = np.append(np.diff(symbols[run_starts]) > 0, True)
    is_s_type = np.repeat(is_s_type_run, np.diff(run_starts, append=len(symbols)))
    lms_starts = np.flatnonzero(is_s_type & ~np.roll(is_s_type, 1))

    induce = _make_induced_sorter(symbols, is_s_type, lms_starts)
    lms_indices = np.full(len(symbols), EMPTY, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    order = lms_indices.take(
        induce(
            np.sort(symbols[lms_starts].astype(int) << 32 | lms_starts)
            & LOW_32_BITS_MASK
        )
    )
    order = order.compress(order != EMPTY)
    ranks = _rank_lms_substrings(symbols, lms_starts, order)
    if ranks[order[-1]] + 1 < len(lms_starts):
        order = _sort_suffixes(ranks)
    return induce(lms_starts[order])


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Dense-rank the sorted LMS substrings, which span one LMS position to the next, inclusive."""
    starts = lms_starts[order]
    sizes = np.diff(lms_starts, append=lms_starts[-1])[order] + 1
    starts = starts * symbols.itemsize
    sizes = sizes * symbols.itemsize
    words = eight_byte_view(symbols.view(np.uint8))
    is_new = changes(sizes)
    n_compared = 0
    # Equal-length substrings finish in the same iteration, so potential duplicates stay adjacent.
    active = np.arange(len(order))
    while len(active):
        n_bytes = np.minimum(sizes[active] - n_compared, 8)
        is_new[active] |= changes(
            words[starts[active] + n_compared] & BYTE_PREFIX_MASKS[n_bytes]
        )
        n_compared += 8
        active = active[sizes[active] > n_compared]
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _make_induced_sorter(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> Callable:
    """Return a function that induces the L-type and then S-type order from sorted LMS suffixes."""
    alphabet_size = int(symbols.max()) + 1
    type_counts = np.bincount(2 * symbols + is_s_type, minlength=2 * alphabet_size)
    n_l_type, n_s_type = type_counts.reshape(alphabet_size, 2).T
    n_lms = np.bincount(symbols[lms_starts], minlength=alphabet_size)
    l_buckets = _Buckets.of(n_l_type, n_lms, (symbols + 1) * ~is_s_type - 1)
    # The second scan mirrors the first. The 0 sentinel is never induced, so it is prefilled.
    n_l_type[0], n_s_type[0] = 1, 0
    s_buckets = _Buckets.of(
        n_s_type[::-1], n_l_type[::-1], (alphabet_size - symbols) * is_s_type - 1
    )
    is_l_slot = ~l_buckets.is_given
    is_l_slot[0] = True
    return lambda sorted_lms: _induce_left_to_right(
        _induce_left_to_right(sorted_lms, l_buckets)[is_l_slot][::-1], s_buckets
    )[::-1]


class _Buckets(NamedTuple):
    """Bucket layout for one scan: each bucket has empty slots followed by prefilled slots.

    ``before[i]`` is the bucket of suffix ``i - 1``, or ``EMPTY`` if this scan does not induce it.
    """

    heads: np.ndarray
    is_given: np.ndarray
    before: np.ndarray

    @classmethod
    def of(
        cls, n_empty: np.ndarray, n_prefilled: np.ndarray, bucket_ids: np.ndarray
    ) -> "_Buckets":
        counts = np.stack([n_empty, n_prefilled], axis=1).ravel()
        prev_bucket_ids = np.roll(bucket_ids, 1)
        prev_bucket_ids[0] = EMPTY
        is_prefilled = np.tile([False, True], len(n_empty)).repeat(counts)
        return cls(counts_to_offsets(counts)[:-1:2], is_prefilled, prev_bucket_ids)


def _induce_left_to_right(prefilled: np.ndarray, buckets: _Buckets) -> np.ndarray:
    """Run one left-to-right induced sorting scan.

    For each suffix ``i``, insert suffix ``i - 1`` into the next empty slot of its bucket, if it has
    one. The suffixes up to the next empty slot are processed as one vectorised batch.
    """
    heads = buckets.heads.copy()
    is_prefilled = buckets.is_given
    prev_bucket_ids = buckets.before
    slots = np.full(len(is_prefilled) + 1, EMPTY, np.int32)
    slots[:-1][is_prefilled] = prefilled
    indices = np.arange(len(slots))
    pos = 0
    lookahead = MIN_REACH
    while pos < len(is_prefilled):
        batch = slots[pos : pos + lookahead]
        if batch[first_empty := int(batch.argmin())] == EMPTY:
            batch = batch[:first_empty]
        pos = pos + len(batch)
        lookahead = 4 * len(batch) + MIN_REACH
        target_buckets = prev_bucket_ids.take(batch)
        inducing_indices = (target_buckets != EMPTY).nonzero()[0]
        sort_keys = (
            target_buckets.take(inducing_indices).astype(np.int64) << 32
            | inducing_indices
        )
        sort_keys.sort()
        bucket_ids = sort_keys >> 32
        ranks = indices[: len(sort_keys)]
        # (head - rank) decreases within a bucket but never between the first entries of successive
        # buckets, so the running maximum gives each bucket's base offset.
        target_slots = np.maximum.accumulate(heads.take(bucket_ids) - ranks) + ranks
        slots[target_slots] = batch.take(sort_keys & LOW_32_BITS_MASK) - 1
        heads[bucket_ids] = target_slots + 1
    return slots[:-1]
