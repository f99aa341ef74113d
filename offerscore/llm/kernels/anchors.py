"""Content-defined anchors: identical byte windows select the same anchor at any position.

A window's anchor is its fixed-width substring with the minimum hash, taking the leftmost on ties
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from offerscore.llm.kernels.arrays import GOLDEN_RATIO_64, changes, mix64
from offerscore.llm.kernels.text import Texts

# Number of windows hashed per block, sized to keep the working arrays in the CPU cache.
BLOCK_WINDOWS = 2**15
POSITION_MASK = np.uint64(2**24 - 1)


class Anchors(NamedTuple):
    """Runs of windows: all windows starting in ``[starts[i], ends[i])`` share one anchor."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray


def find_anchors(texts: Texts, window_size: int, anchor_width: int) -> Anchors:
    """Return the anchors of all windows that do not cross a text boundary.

    At least one text must be ``window_size`` bytes or longer.
    """
    n_windows = len(texts.data) - window_size + 1
    blocks = [
        _find_block_anchors(texts.data, start, window_size, anchor_width)
        for start in range(0, n_windows, BLOCK_WINDOWS)
    ]
    starts, positions, hashes = (
        np.concatenate(column) for column in zip(*blocks, strict=True)
    )
    is_new = changes(positions)
    starts, text_ids = (
        starts[is_new],
        np.searchsorted(texts.offsets, positions[is_new], "right") - 1,
    )
    ends = np.minimum(
        np.append(starts[1:], n_windows), texts.offsets[text_ids + 1] - window_size + 1
    )
    starts = np.maximum(starts, texts.offsets[text_ids])
    return Anchors(
        *(
            column[starts < ends]
            for column in (starts, ends, text_ids, mix64(hashes[is_new]))
        )
    )


def _find_block_anchors(
    data: np.ndarray, block_start: int, window_size: int, anchor_width: int
) -> tuple[np.ndarray, ...]:
    hashes = (
        data[block_start : block_start + BLOCK_WINDOWS + window_size - 1].astype(
            np.uint64
        )
        * GOLDEN_RATIO_64
    )
    shifts = list(_doubling_shifts(anchor_width))
    multipliers = mix64(np.arange(1, len(shifts) + 1, dtype=np.uint64)) | 1
    for shift, multiplier in zip(shifts, multipliers, strict=True):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    min_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_size - anchor_width + 1):
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
    starts = np.flatnonzero(changes(min_keys))
    positions = (min_keys[starts] & POSITION_MASK).astype(np.int64)
    return block_start + starts, block_start + positions, hashes[positions]


def _doubling_shifts(span: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each value covers ``span`` elements."""
    covered = 1
    while covered < span:
        yield min(covered, span - covered)
        covered *= 2
