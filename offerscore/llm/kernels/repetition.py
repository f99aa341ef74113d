"""Per-text repetition metrics, computed with rolling hashes of word n-grams."""

from collections.abc import Iterable, Iterator

import numpy as np

from offerscore.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    segment_sums,
)
from offerscore.llm.kernels.text import Texts

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# The n-gram length used to count repeated words (n_repeat_words).
BASE_LENGTH = 3


def repetition_counts(
    texts: Texts, ngram_lengths: Iterable[int]
) -> dict[str, np.ndarray]:
    """Return the per-text counts used by the quality rules, keyed by metric name."""
    words = texts.words()
    continuation_positions = np.flatnonzero(texts.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.ends, continuation_positions, "right")
    word_chars = (
        words.ends - words.starts - np.bincount(word_indices, minlength=len(words.ends))
    )
    symbol_positions = np.flatnonzero(IS_SYMBOL[texts.data])

    lines = texts.lines()
    char_offsets = counts_to_offsets(word_chars)
    line_chars = np.diff(
        char_offsets[np.searchsorted(words.starts, lines[:2])], axis=0
    )[0]
    _, first_occurrences = np.unique(
        _salt_hashes_by_text(texts.hashes(lines), lines.offsets), return_index=True
    )
    line_chars[first_occurrences] = 0

    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_dup_lines": segment_sums(line_chars > 0, lines.offsets),
        "dup_line_chars": segment_sums(line_chars, lines.offsets),
    }
    hashes = _salt_hashes_by_text(texts.hashes(words), words.offsets)
    for length, repeated_words in _find_repeated_ngram_words(
        hashes, words.offsets, {BASE_LENGTH, *ngram_lengths}
    ):
        repeat_offsets = np.searchsorted(repeated_words, words.offsets)
        counts[f"dup_{length}gram_chars"] = segment_sums(
            word_chars[repeated_words], repeat_offsets
        )
        if length == BASE_LENGTH:
            counts["n_repeat_words"] = np.diff(repeat_offsets)
    return counts


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt hashes with the text index so that they only match within the same text."""
    return mix64(
        hashes + offsets_to_group_ids(offsets).astype(np.uint64) * GOLDEN_RATIO_64
    )


def _find_repeated_ngram_words(
    hashes: np.ndarray, offsets: np.ndarray, ngram_lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the indices of the words in n-grams that occur at least twice.

    The rolling hash is extended one word at a time. A repeated n-gram must have a repeated prefix,
    so unique n-grams are pruned before moving on to longer ones.
    """
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(len(hashes))
    rolling_hashes = np.zeros_like(hashes)
    for length in range(1, max(ngram_lengths) + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_RATIO_64 + hashes[starts + length - 1]
        )
        if length in ngram_lengths:
            order = np.argsort(rolling_hashes)
            is_first = changes(rolling_hashes[order])
            repeated = order[~(is_first & np.roll(is_first, -1))]
            starts = starts[repeated]
            rolling_hashes = rolling_hashes[repeated]
            is_covered = np.zeros(len(hashes), bool)
            for shift in range(length):
                is_covered[starts + shift] = True
            yield length, np.flatnonzero(is_covered)
