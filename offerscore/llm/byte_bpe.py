"""Byte-level BPE encoding and decoding, using the merge ranks of a public vocabulary.

Token ids are stored as one binary value per text, as little-endian uint32, which is the format that
a training data loader memory-maps. Encoding and decoding are row-wise and need no shuffle.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.llm.documents import text_bytes
from offerscore.llm.kernels.arrays import (
    from_list_array,
    counts_to_offsets,
    portions,
    enable_memory_reuse,
)
from offerscore.llm.kernels.merges import BpeMerger
from offerscore.llm.kernels.splitting import SPLIT_PATTERN, find_safe_split_points
from offerscore.llm.kernels.text import Texts

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 3 * 2**20


def encode(
    text: Column | str, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode a text as token ids, applying BPE merges within each match of ``pattern``.

    There are no special tokens, so their literal forms are encoded as ordinary text. A null or
    empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Among pairs with the same
    rank, the leftmost is merged first.
    """
    return _apply_as_udf(_make_encoder(ranks, pattern), text)


def decode(token_ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes. A null yields empty bytes; an out-of-range id raises an error."""
    return _apply_as_udf(_make_decoder(ranks), token_ids)


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], keep: Sequence[str]
) -> DataFrame:
    """Return each row's ``keep`` columns, its text's ``token_ids`` and the ``decoded`` bytes.

    Combines ``encode`` and ``decode`` in one pass, which halves memory use. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    encoder = _make_encoder(ranks, SPLIT_PATTERN)
    decoder = _make_decoder(ranks)
    output_cols = ["ids", "decoded"]
    rows = docs.select(F.struct(*keep).alias("kept"), text_bytes())

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch["text"])
            for chunk in portions(texts.sizes, CHUNK_BYTES):
                ids = encoder(texts[chunk])
                columns = [
                    batch["kept"][chunk],
                    ids.to_arrow(),
                    decoder(ids).to_arrow(),
                ]
                yield pa.record_batch(columns, ["kept", *output_cols])

    schema = (
        rows.select("kept").withColumns(dict.fromkeys(output_cols, F.lit(b""))).schema
    )
    result = rows.mapInArrow(encode_and_decode, schema)
    return result.select("kept.*", F.col("ids").alias("token_ids"), "decoded")


def token_count(token_ids: Column | str) -> Column:
    return (F.octet_length(token_ids) / ID_TYPE.itemsize).cast("bigint")


def _make_encoder(ranks: Mapping[bytes, int], pattern: str) -> Callable[[Texts], Texts]:
    merger = BpeMerger(ranks)

    def encode_batch(texts: Texts) -> Texts:
        """Encode texts, splitting and merging each distinct segment (usually a word) only once."""
        enable_memory_reuse()
        split_points = (
            find_safe_split_points(texts) if pattern == SPLIT_PATTERN else texts.offsets
        )
        segments = Texts(texts.data, split_points).to_arrow().dictionary_encode()
        split = regex.compile(pattern).findall
        unique_segments = segments.dictionary.to_numpy(False)
        matches = [
            split(segment.decode(errors="replace")) for segment in unique_segments
        ]
        pretokens = Texts.of(
            pa.array([*chain.from_iterable(matches)], pa.large_string())
        )
        ids, offsets = from_list_array(merger.encode(pretokens))
        byte_offsets = (
            offsets[counts_to_offsets(np.fromiter(map(len, matches), np.int64))]
            * ID_TYPE.itemsize
        )
        ids_by_segment = Texts(
            ids.astype(ID_TYPE).view(np.uint8), byte_offsets
        ).to_arrow()
        packed_ids = Texts.of(ids_by_segment.take(segments.indices))
        return Texts(
            packed_ids.data,
            packed_ids.offsets[np.searchsorted(split_points, texts.offsets)],
        )

    return encode_batch


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[Texts], Texts]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )

    def decode_batch(packed_ids: Texts) -> Texts:
        decoded = Texts.of(tokens.take(packed_ids.data.view(ID_TYPE)))
        return Texts(
            decoded.data, decoded.offsets[packed_ids.offsets // ID_TYPE.itemsize]
        )

    return decode_batch


def _apply_as_udf(convert: Callable[[Texts], Texts], column: Column | str) -> Column:
    @F.arrow_udf("binary")
    def byte_bpe(values: pa.Array) -> pa.Array:
        converted = map(convert, Texts.of(values).portions(CHUNK_BYTES))
        return pa.concat_arrays([chunk.to_arrow() for chunk in converted])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return byte_bpe.asNondeterministic()(column)
