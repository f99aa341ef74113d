"""Find where a text can be split without changing its byte-level pre-tokenization."""

import numpy as np

from offerscore.llm.kernels.text import SPACE, Texts

# The GPT-2 pre-tokenization regex, which splits a text into pieces for BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return positions where a ``SPLIT_PATTERN`` match must end, regardless of what follows."""
    data = texts.data
    is_whitespace = ~texts.in_words()
    # In UTF-8, non-ASCII whitespace starts with 0xC2 or 0xE1 to 0xE3.
    is_non_whitespace = (data > SPACE) & (data != 0xC2) & (data - 0xE1 > 2)
    is_non_whitespace[texts.offsets[texts.offsets < len(data)]] = False
    is_whitespace_end = is_whitespace[:-1] & is_non_whitespace[1:]
    is_letter = (data | 0x20) - ord("a") < 26
    # U+00C0 to U+00FF are also letters, except for the multiplication and division signs.
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] >> 6 == 2) & (data[1:] | 0x20 != 0xB7)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    # The last character of a whitespace run prefixes the next word if it is a space; otherwise it
    # is a separate piece.
    is_split_point[:-2] |= is_whitespace_end
    is_split_point[1:-1] |= is_whitespace_end & (data[:-1] != SPACE)
    is_split_point[texts.offsets] = True
    return np.flatnonzero(is_split_point)
