"""Word shingle sets for a batch of texts, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np

from offerscore.llm.kernels.arrays import GOLDEN_RATIO_64, changes, mix64, concat_ranges
from offerscore.llm.kernels.text import Texts


class ShingleSets(NamedTuple):
    """Sorted, deduplicated pairs: text ``owners[i]`` contains shingle ``hashes[members[i]]``."""

    hashes: np.ndarray
    owners: np.ndarray
    members: np.ndarray


def shingle_sets(texts: Texts, width: int) -> ShingleSets:
    """Return the distinct ``width``-word shingles of each text.

    A non-blank text with fewer than ``width`` words gets a single shingle of all its words.
    """
    words = texts.words()
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still fills a complete shingle.
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.starts) + len(texts) * width, np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = texts.hashes(words)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes, shingle_ids = np.unique(
        mix64(rolling_hashes[concat_ranges(text_starts, shingle_counts)]),
        return_inverse=True,
    )
    packed_pairs = np.sort(
        np.repeat(np.arange(len(texts)) << 32, shingle_counts) | shingle_ids
    )
    packed_pairs = packed_pairs[changes(packed_pairs)]
    return ShingleSets(hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF)
