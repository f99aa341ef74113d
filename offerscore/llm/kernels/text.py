"""Vectorized word and line operations on a batch of texts stored as one UTF-8 byte array."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offerscore.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    to_contiguous_array,
    portions,
    concat_ranges,
)

SPACE, TAB, NEWLINE, RETURN = b" \t\n\r"
# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts:
    """A batch of texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Wrap an Arrow string or binary column, treating nulls as empty texts."""
        array = to_contiguous_array(column.cast(pa.large_binary())).fill_null(b"")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer or bytes(8), np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(np.frombuffer(data_buffer or b"", np.uint8), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        return Texts(self.data, self.offsets[rows.start : rows.stop + 1])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def portions(self, chunk_bytes: int) -> Iterator["Texts"]:
        """Yield whole texts in chunks of about ``chunk_bytes`` to bound a kernel's memory use."""
        return (self[rows] for rows in portions(self.sizes + 1, chunk_bytes))

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        is_upper = self.data - ord("A") < 26
        return Texts(
            self.data + is_upper.view(np.uint8) * (ord("a") - ord("A")), self.offsets
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Copy the given byte ranges into a new batch with one text per range."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )

    def in_words(self) -> np.ndarray:
        """Return a mask of non-whitespace bytes (all but space and tab through carriage return)."""
        return (self.data != SPACE) & (self.data - TAB > RETURN - TAB)

    def wholes(self) -> Spans:
        """Return one span covering each entire text."""
        return Spans(self.offsets[:-1], self.offsets[1:], np.arange(len(self.offsets)))

    def words(self) -> Spans:
        return self._runs(self.in_words())

    def lines(self) -> Spans:
        """Return the spans of non-empty lines."""
        return self._runs(self.data != NEWLINE)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, in eight-byte blocks."""
        blocks = eight_byte_view(self.data)

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            masked = (
                blocks[positions] & BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                mix64(masked) + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64
            )

        sizes = spans.ends - spans.starts
        hashes = hash_blocks(spans.starts, sizes)
        if len(long_spans := np.flatnonzero(sizes > 8)):
            tail_counts = (sizes[long_spans] - 1) // 8
            span_ids = np.repeat(long_spans, tail_counts)
            block_offsets = 8 * concat_ranges(1, tail_counts)
            tail_hashes = hash_blocks(
                spans.starts[span_ids] + block_offsets, sizes[span_ids] - block_offsets
            )
            hashes[long_spans] += np.add.reduceat(
                tail_hashes, counts_to_offsets(tail_counts)[:-1]
            )
        return hashes

    def _runs(self, mask: np.ndarray) -> Spans:
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
