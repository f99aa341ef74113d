"""A small causal self-attention language model on subword ids.

Each token attends to itself and earlier tokens in its window, with a learned bias for each pair of
positions. A hidden layer then predicts the *class* of the next token, and the token's probability
within that class comes from its corpus frequency (Goodman, "Classes for fast maximum entropy
training", 2001). This gives a normalised distribution over the vocabulary with a small softmax.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offerscore.llm.kernels.adam import init_weights, unpack_weights
from offerscore.llm.kernels.arrays import (
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

WINDOW, OVERLAP = 16, 4
EMBEDDINGS = 2048
WIDTH = 8
HIDDEN = 16
CLASSES = 32
SHAPES = {
    "tokens": (EMBEDDINGS, WIDTH),
    "query_key": (WIDTH, WIDTH),
    "positions": (WINDOW, WINDOW),
    "hidden": (HIDDEN, 2 * WIDTH),
    "classes": (CLASSES, HIDDEN),
}
INIT_SCALES = {"tokens": 0.3, "query_key": 0.05, "hidden": 0.3, "classes": 0.15}
CAUSAL_MASK = np.triu(np.full((WINDOW, WINDOW), -np.inf, np.float32), 1)
# Softmax can skip subtracting the maximum score while its denominators stay in this range.
SAFE_SOFTMAX_SUM_RANGE = 1e-20, 1e20
SMOOTHING = 0.1
# Not a power of two, to avoid cache conflicts between matrix rows.
WINDOWS_PER_BATCH = 240


class Lexicon(NamedTuple):
    """Embedding index, class and within-class log probability per id, plus the total token count."""

    embedding: np.ndarray
    token_class: np.ndarray
    log_share: np.ndarray
    tokens: int

    @classmethod
    def of(cls, counts: np.ndarray, is_word_start: np.ndarray) -> "Lexicon":
        """Build classes of roughly equal probability mass, grouping word-initial tokens together.

        The most frequent tokens get their own embedding; the rest share their class embedding.
        """
        mass = counts + SMOOTHING
        order = np.lexsort((-mass, is_word_start))
        token_class = np.empty(len(mass), np.int16)
        cum_mass, start = np.cumsum(mass[order]), 0
        for class_id in range(CLASSES):
            assigned_mass = cum_mass[start - 1] if start else 0
            end = np.searchsorted(
                cum_mass,
                assigned_mass + (cum_mass[-1] - assigned_mass) / (CLASSES - class_id),
            )
            token_class[order[start:]] = class_id
            start = min(max(end, start + 1), len(mass) - (CLASSES - class_id - 1))
        frequent_ids = np.argsort(-mass, kind="stable")[: EMBEDDINGS - CLASSES]
        embedding_ids = token_class.copy()
        embedding_ids[frequent_ids] = CLASSES + np.arange(len(frequent_ids))
        within_class_probs = mass / np.bincount(token_class, mass)[token_class]
        return cls(
            embedding_ids, token_class, np.log(within_class_probs), int(counts.sum())
        )


class Windows(NamedTuple):
    """Windows of ``inputs``, their next-token classes (``targets``) and a loss mask (``scored``)."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, lexicon: Lexicon, ids: np.ndarray, offsets: np.ndarray, overlap: int
    ) -> "Windows":
        """Build sliding windows that score each token once and share ``overlap`` context tokens.

        Every text ends with the end-of-text id, which also serves as the next text's start token.
        """
        stride = WINDOW - overlap
        lengths = np.diff(offsets)
        window_counts = np.maximum(-((overlap - lengths) // stride), 1)
        text_ids = offsets_to_group_ids(counts_to_offsets(window_counts))
        local_starts = stride * concat_ranges(0, window_counts)
        starts = offsets[text_ids] + local_starts
        positions = np.arange(WINDOW)
        padded = np.concatenate([ids[-1:], ids, np.zeros(WINDOW, ids.dtype)])
        inputs = sliding_window_view(lexicon.embedding.take(padded), WINDOW)[starts]
        targets = sliding_window_view(lexicon.token_class.take(padded), WINDOW)[
            starts + 1
        ]
        prefix_masks = positions < np.arange(WINDOW + 1)[:, None]
        ends = np.minimum(lengths[text_ids] - local_starts, WINDOW)
        loss_mask = prefix_masks.take(ends, axis=0) & ~prefix_masks.take(
            overlap * (local_starts > 0), axis=0
        )
        return cls(inputs, targets, loss_mask, text_ids)

    def batches(
        self, batch_size: int, order: np.ndarray | slice = slice(None)
    ) -> Iterator["Windows"]:
        columns = [column[order] for column in self]
        for start in range(0, len(self.owners), batch_size):
            yield Windows(*(column[start : start + batch_size] for column in columns))


class AttentionModel(NamedTuple):
    lexicon: Lexicon
    vector: np.ndarray

    @classmethod
    def untrained(cls, lexicon: Lexicon, seed: int) -> "AttentionModel":
        """Initialise random weights, with attention biased towards the most recent tokens."""
        vector = init_weights(SHAPES, INIT_SCALES, seed)
        positions = np.arange(WINDOW)
        unpack_weights(vector, SHAPES)["positions"][:] = -0.5 * np.abs(
            positions[:, None] - positions - 1
        )
        return cls(lexicon, vector)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        weights = unpack_weights(self.vector, SHAPES)
        windows = Windows.of(self.lexicon, ids, offsets, OVERLAP)
        forward_passes = (
            _ForwardPass(weights, batch) for batch in windows.batches(WINDOWS_PER_BATCH)
        )
        class_log_probs = np.concatenate(
            [forward.log_likelihoods() for forward in forward_passes]
        )
        within_class_log_probs = np.add.reduceat(
            self.lexicon.log_share.take(ids), offsets[:-1]
        )
        return np.bincount(windows.owners, class_log_probs) + within_class_log_probs

    def gradients(
        self, windows: Windows, minibatch_size: int, seed: int
    ) -> Iterator[np.ndarray]:
        """Yield each shuffled minibatch's loss gradient, computed lazily at the current weights."""
        weights = unpack_weights(self.vector, SHAPES)
        order = np.random.default_rng(seed).permutation(len(windows.owners))
        for minibatch in windows.batches(minibatch_size, order):
            partial_grads = [
                _ForwardPass(weights, batch).backward()
                for batch in minibatch.batches(WINDOWS_PER_BATCH)
            ]
            inputs = minibatch.inputs.ravel().astype(np.intp)
            grad_inputs = np.concatenate(
                [part.pop("inputs") for part in partial_grads]
            ).T
            grads = {
                name: sum(part[name] for part in partial_grads)
                for name in partial_grads[0]
            }
            grads["tokens"] = np.array(
                [np.bincount(inputs, grad, EMBEDDINGS) for grad in grad_inputs]
            ).T
            flat_grads = [grads[name].ravel() for name in SHAPES]
            yield np.concatenate(flat_grads, dtype=self.vector.dtype) / (
                minibatch_size * WINDOW
            )


class _ForwardPass:
    """A forward pass over a batch of windows that caches activations for backpropagation.

    From the hidden layer onwards, each token is a column, which speeds up the softmax sums.
    The last hidden unit is fixed at 1, so its outgoing weights act as the class biases.
    """

    def __init__(self, weights: dict[str, np.ndarray], windows: Windows):
        self.weights = weights
        self.scored = windows.scored
        self.embedded = weights["tokens"].take(windows.inputs, axis=0)
        self.queries = (weights["tokens"] @ weights["query_key"]).take(
            windows.inputs, axis=0
        )
        self.keys = np.ascontiguousarray(self.embedded.mT)
        scores = self.queries @ self.keys
        scores += weights["positions"] + CAUSAL_MASK
        self.attention, sums = _softmax_terms(scores, -1, _row_sums)
        self.attention /= sums

        # A token's state is its embedding concatenated with its attention output.
        self.states = np.tile(weights["tokens"], 2).take(windows.inputs, axis=0)
        np.matmul(self.attention, self.embedded, out=self.states[..., WIDTH:])
        self.hidden = weights["hidden"] @ _flatten_windows(self.states).T
        self.hidden.clip(0, np.inf, out=self.hidden)
        self.hidden[-1] = 1
        self.logits = weights["classes"] @ self.hidden
        self.odds, self.totals = _softmax_terms(
            self.logits, 0, lambda exp_scores: exp_scores.sum(axis=0)
        )
        self.answers = windows.targets.ravel().astype(np.intp) * self.totals.size
        self.answers += np.arange(self.totals.size)

    def log_likelihoods(self) -> np.ndarray:
        """Return each window's target-class log likelihood, summed over its scored positions."""
        log_probs = self.logits.take(self.answers) - np.log(self.totals)
        return (log_probs.reshape(self.scored.shape) * self.scored) @ np.ones(
            WINDOW, log_probs.dtype
        )

    def backward(self) -> dict[str, np.ndarray]:
        weights = self.weights
        embedded = self.embedded
        loss_mask = self.scored.ravel()
        grad_logits = np.multiply(self.odds, loss_mask / self.totals, out=self.odds)
        grad_logits.ravel()[self.answers] -= loss_mask
        grad_hidden = weights["classes"].T @ grad_logits
        grad_hidden *= self.hidden > 0
        grad_hidden[-1] = 0
        grad_inputs = grad_hidden.T @ weights["hidden"][:, :WIDTH]
        grad_context = (grad_hidden.T @ weights["hidden"][:, WIDTH:]).reshape(
            embedded.shape
        )
        grad_scores = grad_context @ self.keys
        grad_scores -= _row_sums(grad_scores * self.attention)
        grad_scores *= self.attention
        grad_queries = _flatten_windows(grad_scores @ embedded)
        grad_inputs += grad_queries @ weights["query_key"].T
        grad_inputs += _flatten_windows(self.attention.mT @ grad_context)
        grad_inputs += _flatten_windows(grad_scores.mT @ self.queries)
        return {
            "inputs": grad_inputs,
            "query_key": _flatten_windows(embedded).T @ grad_queries,
            "positions": grad_scores.sum(axis=0),
            "hidden": grad_hidden @ _flatten_windows(self.states),
            "classes": grad_logits @ self.hidden.T,
        }


def _softmax_terms(
    scores: np.ndarray, axis: int, sum_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators and denominators. Extreme ``scores`` are shifted in place."""
    with np.errstate(over="ignore", invalid="ignore"):
        sums = sum_fn(exp_scores := np.exp(scores))
    if (
        not SAFE_SOFTMAX_SUM_RANGE[0]
        < sums.min()
        <= sums.max()
        < SAFE_SOFTMAX_SUM_RANGE[1]
    ):
        scores -= scores.max(axis=axis, keepdims=True)
        sums = sum_fn(exp_scores := np.exp(scores))
    return exp_scores, sums


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, windows.shape[-1])


def _row_sums(windows: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across the row. Matmul is faster than a reduction on short rows."""
    return (
        _flatten_windows(windows) @ np.ones((WINDOW, WINDOW), windows.dtype)
    ).reshape(windows.shape)
