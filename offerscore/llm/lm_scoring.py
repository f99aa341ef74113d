"""Score texts with a causal self-attention model trained on the corpus itself.

The corpus is tokenized into subword ids once, and word counts are computed in the same step.
Training covers every token of every training document and uses parameter averaging: in each round,
every task trains on its partition of the round's documents, and the resulting parameters are
averaged, weighted by token count.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.llm.documents import row_key, text_bytes
from offerscore.llm.kernels.adam import Adam
from offerscore.llm.kernels.arrays import (
    from_list_array,
    counts_to_offsets,
    to_contiguous_array,
    offsets_to_group_ids,
    enable_memory_reuse,
    segment_sums,
)
from offerscore.llm.kernels.attention import AttentionModel, Lexicon, Windows
from offerscore.llm.kernels.merges import BpeMerger
from offerscore.llm.kernels.text import Texts
from offerscore.llm.shards import ArrowStep, run_sharded_lookup
from offerscore.llm.vector_sums import sum_over_partitions
from offerscore.primitives.staging import stage

# Additive smoothing constant of the unigram baseline. Also applies to unseen words.
PSEUDO_COUNT = 0.1
SHARD_BYTES = 8 * 2**20
CHUNK_BYTES = 2**19
SAMPLE_BUCKETS = 1024
ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, draw bigint, n_words bigint, n_known bigint,"
    " log_counts double, new_words bigint, subwords binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each epoch has one round per entry in ``round_ends``, the cumulative fractions of documents
    processed. Training runs for one epoch, or up to ``max_epochs`` if the corpus has fewer than
    ``min_tokens`` tokens.
    """

    round_ends: tuple[float, ...] = (1 / 16, 1 / 4, 1)
    min_tokens: int = 2_000_000
    max_epochs: int = 3
    step_windows: int = 480
    learning_rate: float = 0.02
    seed: int = 0


def score_texts(
    docs: DataFrame,
    held_out: Column,
    ranks: Mapping[bytes, int],
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out``, then score every row.

    Each text is ASCII-lowercased, split into words and terminated with an end token. ``score`` is
    its log10 probability under the attention model, encoded as ``n_subwords`` subwords from the
    vocabulary ``ranks``. ``base_score`` is its log10 probability under a smoothed word unigram
    model, for which the text has ``n_tokens`` tokens and ``n_known`` of them occur among the
    ``train_tokens`` training tokens.

    A null or empty text has only the end token. A null ``held_out`` is treated as true. Duplicate
    rows are each counted. With no training rows, the model keeps its random initial weights. Extra
    columns are ignored, and empty input produces empty output. ``score`` varies slightly with the
    partitioning.
    """
    end_id = max(ranks.values()) + 1
    id_type = np.min_scalar_type(end_id)
    keyed = docs.select(
        row_key(), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_bytes()
    )
    encoded = stage(_count_and_encode(keyed, BpeMerger(ranks), end_id, id_type))
    train_df = encoded.filter(~F.col("held_out"))
    model = _train(train_df, _build_lexicon(train_df, ranks, id_type), id_type, config)

    @F.arrow_udf("double")
    def score_subwords(subwords: pa.Array) -> pa.Array:
        log_probs = [
            model.log_probabilities(*chunk)
            for chunk in _iter_token_chunks(subwords, id_type)
        ]
        return pa.array(np.concatenate(log_probs) / log(10))

    totals = train_df.agg(F.count("*"), F.sum("n_words")).first()
    n_end_tokens = totals[0]
    n_train_tokens = totals[0] + (totals[1] or 0)
    vocab_size = (encoded.agg(F.sum("new_words")).first()[0] or 0) + (n_end_tokens > 0)
    n_tokens = F.col("n_words") + 1
    log_denominator = log10(n_train_tokens + PSEUDO_COUNT * (vocab_size + 1))
    return encoded.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            + log10(n_end_tokens + PSEUDO_COUNT)
            - n_tokens * log_denominator
        ).alias("base_score"),
        score_subwords("subwords").alias("score"),
        (F.octet_length("subwords") / id_type.itemsize)
        .cast("bigint")
        .alias("n_subwords"),
    )


def _count_and_encode(
    df: DataFrame, merger: BpeMerger, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Compute subword ids and word statistics per text. ``new_words`` sums to the vocabulary size."""

    def count_shard_words(shard: pa.Table) -> pa.Table:
        words, hashes, word_ids, offsets = _distinct_words(shard)
        is_training = np.repeat(~shard["held_out"].to_numpy(), np.diff(offsets))
        counts = np.bincount(word_ids[is_training], minlength=len(words)).astype(
            np.int32
        )
        return pa.table({"hash": hashes, "word": words, "count": counts})

    def aggregate_and_encode_words(requests: pa.Table) -> pa.Table:
        """Sum the counts and BPE-encode the words. Each word is in one bucket, so is encoded once."""
        dict_encoded = to_contiguous_array(requests["word"]).dictionary_encode()
        word_ids = dict_encoded.indices.to_numpy()
        totals = np.bincount(word_ids, requests["count"].to_numpy()).astype(np.int64)[
            word_ids
        ]
        is_first = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0
        space_prefixed = pc.binary_join_element_wise(b"", dict_encoded.dictionary, b" ")
        ids, offsets = from_list_array(merger.encode(Texts.of(space_prefixed)))
        subwords = _pack(ids.astype(id_type), offsets).take(word_ids)
        return pa.table(
            {"total": totals, "is_new": is_first & (totals > 0), "subwords": subwords}
        )

    def assemble_documents(shard: pa.Table, responses: pa.Table) -> pa.Table:
        words, _, word_ids, offsets = _distinct_words(shard)
        totals = responses["total"].to_numpy()
        new_words = np.zeros(len(shard), np.int64)
        new_words[0] = responses["is_new"].to_numpy().sum()
        log_counts = np.log10(totals + PSEUDO_COUNT)[word_ids]
        ids, word_offsets = _unpack_token_ids(
            Texts.of(responses["subwords"].take(word_ids)), id_type
        )
        ids = np.insert(ids, word_offsets[offsets[1:]], end_id)
        return pa.table(
            {
                "doc_id": pc.struct_field(shard["row_key"], "doc_id"),
                "held_out": shard["held_out"],
                "draw": pc.struct_field(shard["row_key"], "text_hash").to_numpy()
                % SAMPLE_BUCKETS,
                "n_words": np.diff(offsets),
                "n_known": segment_sums((totals > 0)[word_ids], offsets),
                "log_counts": np.bincount(
                    offsets_to_group_ids(offsets), log_counts, len(shard)
                ).astype(float),
                "new_words": new_words,
                "subwords": _pack(ids, word_offsets[offsets] + np.arange(len(offsets))),
            }
        )

    return run_sharded_lookup(
        df,
        ArrowStep(count_shard_words, "word binary, count int"),
        ArrowStep(
            aggregate_and_encode_words, "total bigint, is_new boolean, subwords binary"
        ),
        ArrowStep(assemble_documents, ENCODED_SCHEMA),
        SHARD_BYTES,
        bytes_per_key=32,
    )


def _distinct_words(
    shard: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct words sorted by hash, their hashes, and the texts as word ids and offsets."""
    enable_memory_reuse()
    words, counts = [], []
    for texts in map(Texts.lowered, Texts.of(shard["text"]).portions(CHUNK_BYTES)):
        spans = texts.words()
        chunk_words = Texts(
            texts.data[texts.in_words()], counts_to_offsets(spans.ends - spans.starts)
        )
        words.append(chunk_words.to_arrow())
        counts.append(np.diff(spans.offsets))
    dict_encoded = pa.concat_arrays(words).dictionary_encode()
    distinct = Texts.of(dict_encoded.dictionary)
    hashes = distinct.hashes(distinct.wholes())
    order = np.argsort(hashes)
    word_ids = np.argsort(order).astype(np.int32)[dict_encoded.indices.to_numpy()]
    return (
        dict_encoded.dictionary.take(order),
        hashes[order],
        word_ids,
        counts_to_offsets(np.concatenate(counts)),
    )


def _pack(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(ids.view(np.uint8), offsets * ids.itemsize).to_arrow()


def _unpack_token_ids(
    packed: Texts, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return packed.data.view(id_type), packed.offsets // id_type.itemsize


def _iter_token_chunks(
    subwords: pa.Array, id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    enable_memory_reuse()
    return (
        _unpack_token_ids(chunk, id_type)
        for chunk in Texts.of(subwords).portions(CHUNK_BYTES)
    )


def _build_lexicon(
    train_df: DataFrame, ranks: Mapping[bytes, int], id_type: np.dtype
) -> Lexicon:
    vocab_size = max(ranks.values()) + 2

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        chunks = (
            ids
            for batch in batches
            for ids, _ in _iter_token_chunks(batch["subwords"], id_type)
        )
        return sum(
            (np.bincount(ids, minlength=vocab_size) for ids in chunks),
            np.zeros(vocab_size),
        )

    starts_word = np.zeros(vocab_size, bool)
    starts_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )
    return Lexicon.of(
        sum_over_partitions(train_df.select("subwords"), count_tokens, vocab_size),
        starts_word,
    )


def _train(
    train_df: DataFrame, lexicon: Lexicon, id_type: np.dtype, config: TrainingConfig
) -> AttentionModel:
    model = AttentionModel.untrained(lexicon, config.seed)
    epochs = lexicon.tokens and min(
        config.max_epochs, max(1, ceil(config.min_tokens / lexicon.tokens))
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the locally trained weights scaled by the token count, with that count appended."""
        local_model = model._replace(vector=model.vector.copy())
        optimiser, n_tokens = Adam(local_model.vector), 0
        for batch in batches:
            for ids, offsets in _iter_token_chunks(batch["subwords"], id_type):
                windows = Windows.of(lexicon, ids, offsets, overlap=0)
                for gradient in local_model.gradients(
                    windows, config.step_windows, config.seed
                ):
                    optimiser.step(
                        gradient,
                        config.learning_rate / (1 + optimiser.steps / 32) ** 0.5,
                    )
                n_tokens += len(ids)
        return np.append(local_model.vector, 1.0) * n_tokens

    for start, end in [*pairwise([0, *config.round_ends])] * epochs:
        round_df = train_df.filter(
            (F.col("draw") >= start * SAMPLE_BUCKETS)
            & (F.col("draw") < end * SAMPLE_BUCKETS)
        )
        weighted_sum = sum_over_partitions(
            round_df.select("subwords"), train_partition, len(model.vector) + 1
        )
        if weighted_sum[-1]:
            model = model._replace(
                vector=(weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
            )
    return model
