"""Subword encoding with the ``tokenizers`` library, caching the results for frequent words."""

import codecs
import json
import os
from array import array
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from offerscore.llm.kernels.splitting import find_safe_split_points
from offerscore.llm.kernels.text import Texts

MEMO_PARTS, MEMO_PART_BYTES = 600_000, 64
ID_TYPE = np.dtype(np.int32)


class _BoundedCache(dict):
    """Caches results until full, without eviction, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        self.compute = compute

    def __missing__(self, key: bytes) -> bytes:
        value = self.compute(key)
        if len(self) < MEMO_PARTS and len(key) <= MEMO_PART_BYTES:
            self[key] = value
        return value


class SubwordEncoder:
    """Produces the same ids as ``tokenizers`` does on whole texts, without special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split there and
    only uncached parts are tokenized. Any other tokenizer receives whole texts. Invalid UTF-8 is
    replaced with U+FFFD.
    """

    def __init__(self, definition: str):
        # Each task has one core, so the tokenizer's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.may_cut = self._is_plain_byte_level()
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_level_alphabet()
        self.memo = _BoundedCache(self._encode_part)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it."""
        split_points = find_safe_split_points(texts) if self.may_cut else texts.offsets
        parts = Texts(texts.data, split_points).to_arrow().dictionary_encode()
        encoded_parts = list(
            map(self.memo.__getitem__, parts.dictionary.to_numpy(zero_copy_only=False))
        )
        packed_ids = Texts.of(
            pa.array(encoded_parts, pa.large_binary()).take(parts.indices)
        )
        byte_offsets = packed_ids.offsets[np.searchsorted(split_points, texts.offsets)]
        return packed_ids.data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if pre_tokenizer is None or self.tokenizer.normalizer is not None:
            return False
        required_options = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        options = json.loads(pre_tokenizer.__getstate__())
        return required_options.items() <= options.items() and all(
            token.special for token in added_tokens
        )

    def _encode_part(self, part: bytes) -> bytes:
        text = part.decode(errors="replace")
        if self.may_cut and text.removeprefix(" ").isalpha():
            # An alphabetic word can skip pre-tokenization, which is slower than the merge itself.
            byte_level_text, _ = codecs.charmap_decode(part, "strict", self.letters)
            ids = [token.id for token in self.merge(byte_level_text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("i", ids).tobytes()


def _byte_level_alphabet() -> str:
    """Return the byte-to-character table: visible bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, count(256))
    byte_chars = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in byte_chars
    )
