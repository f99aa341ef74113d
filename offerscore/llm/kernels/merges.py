"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

Leaf ``i`` packs the rank of the pair starting at byte ``i`` into the high bits and ``i`` into the
low bits. Each internal node holds the minimum of its children, so the root identifies the leftmost
lowest-ranked pair. A merge updates three leaves: the merged token, the removed right token and the
preceding token. A piece of n bytes takes O(n log n) time, even if it is highly repetitive.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from offerscore.llm.kernels.arrays import (
    counts_to_offsets,
    portions,
    concat_ranges,
    to_list_array,
)
from offerscore.llm.kernels.text import Texts

POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
NO_RANK = 2**30
NO_PAIR = NO_RANK << POSITION_BITS
# Below this many pieces of the same width, sequential merging is faster than vectorised merging.
MIN_VECTORISED_BATCH = 32
LEAVES_PER_BATCH = 2**16


class BpeMerger:
    """Applies BPE merges to pieces of text, using a vocabulary whose token ids are merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        rank_by_pair = {
            ranks[token[:split]] << POSITION_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(rank_by_pair), dtype=np.int64)
        self.pair_ranks = np.array([*rank_by_pair.values(), NO_RANK])

    def encode(self, pieces: Texts) -> pa.ListArray:
        """Return the token ids of each piece."""
        # A token's id is stored at the position of its first byte.
        ids = self.byte_ids[pieces.data]
        sizes = pieces.sizes
        depths = np.frexp(sizes)[1]
        for depth in np.unique(depths[sizes > 1]).tolist():
            rows = np.flatnonzero(depths == depth)
            width = 2**depth
            for batch in portions(np.full(len(rows), width), LEAVES_PER_BATCH):
                starts = pieces.offsets[rows[batch]]
                counts = sizes[rows[batch]]
                if len(starts) >= MIN_VECTORISED_BATCH:
                    positions = concat_ranges(starts, counts)
                    ids[positions] = self._merge_together(ids[positions], counts, width)
                    continue
                for start, end in zip(starts, starts + counts, strict=True):
                    ids[start:end] = self._merge_alone(
                        pieces.data[start:end].tobytes(), width
                    )
        is_token_start = ids != NO_RANK
        return to_list_array(
            ids[is_token_start].astype(np.int32),
            counts_to_offsets(is_token_start)[pieces.offsets],
        )

    def _merge_alone(self, piece: bytes, width: int) -> list[int]:
        size, get_rank = len(piece), self.ranks.get
        ids = self.byte_ids[list(piece)].tolist()
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        tree = [NO_PAIR] * (2 * width)

        def update_leaf(pos: int) -> None:
            has_pair = ids[pos] != NO_RANK and next_pos[pos] < size
            rank = (
                get_rank(piece[pos : next_pos[next_pos[pos]]], NO_RANK)
                if has_pair
                else NO_RANK
            )
            node = width + pos
            key = rank << POSITION_BITS | pos
            while node and tree[node] != key:
                tree[node] = key
                key, node = min(key, tree[node ^ 1]), node // 2

        for pos in range(size):
            update_leaf(pos)
        while tree[1] < NO_PAIR:
            pos = tree[1] & POSITION_MASK
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = tree[1] >> POSITION_BITS, NO_RANK
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (right_pos, pos, max(prev_pos[pos], 0)):
                update_leaf(changed_pos)
        return ids

    def _merge_together(
        self, byte_ids: np.ndarray, sizes: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge a batch of pieces in vectorised rounds of one merge per piece.

        The leaves of piece ``i`` start at ``i * width``. Every piece is shorter than ``width``, so
        at least one empty leaf separates it from the next.
        """
        byte_positions = concat_ranges(np.arange(len(sizes)) * width, sizes)
        leaves = np.arange(len(sizes) * width)
        ids = np.full(len(leaves), NO_RANK)
        ids[byte_positions] = byte_ids
        prev_pos = np.roll(leaves, 1)
        next_pos = np.roll(leaves, -1)

        def compute_keys(pos: np.ndarray) -> np.ndarray:
            pair_indices = self.pairs.get_indexer(
                ids[pos] << POSITION_BITS | ids[next_pos[pos]]
            )
            return self.pair_ranks[pair_indices] << POSITION_BITS | pos

        levels = [np.full(len(leaves), NO_PAIR)]
        levels[0][byte_positions] = compute_keys(byte_positions)
        while len(levels[-1]) > len(sizes):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(min_keys := levels[-1][levels[-1] < NO_PAIR]):
            pos = min_keys & POSITION_MASK
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = min_keys >> POSITION_BITS, NO_RANK
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            pair_starts = np.concatenate([pos, prev_pos[pos]])
            levels[0][right_pos], levels[0][pair_starts] = NO_PAIR, compute_keys(
                pair_starts
            )
            nodes = np.concatenate([right_pos, pair_starts])
            for children, parents in zip(levels, levels[1:], strict=False):
                parents[nodes >> 1] = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
        return ids[byte_positions]
