"""A byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks, whose byte embeddings are convolved with learned filters
and max-pooled. The mean and maximum across chunks, along with the chunk count, feed one hidden
layer that produces a single probability.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offerscore.llm.kernels.adam import Adam, init_weights, unpack_weights
from offerscore.llm.kernels.arrays import (
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)
from offerscore.llm.kernels.text import Texts

CHUNK, OVERLAP = 256, 16
SYMBOLS, PADDING = 257, 256
EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 4, 32, 24
CHUNKS_PER_BATCH = 24
SHAPES = {
    "bytes": (SYMBOLS, EMBEDDING),
    "filters": (FILTERS, WIDTH * EMBEDDING),
    "hidden": (2 * FILTERS + 1, HIDDEN),
    "hidden_bias": (HIDDEN,),
    "output": (HIDDEN,),
    "output_bias": (1,),
}
INIT_SCALES = {"bytes": 0.4, "filters": 0.15, "hidden": 0.1, "output": 0.1}
LEAKY_RELU_SLOPE = 0.1
BATCH_TEXTS = 16
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class ConvNet:
    def __init__(self, vector: np.ndarray):
        self.vector = vector

    @classmethod
    def fit(cls, texts: Texts, labels: np.ndarray, steps: int, seed: int) -> "ConvNet":
        """Train on minibatches of whole texts. With no examples, the model always predicts 0.5."""
        network = cls(init_weights(SHAPES, INIT_SCALES if len(texts) else {}, seed))
        optimiser = Adam(network.vector)
        shuffle = np.random.default_rng(seed).permutation
        pending_rows = np.zeros(0, int)
        for step in range(steps if len(texts) else 0):
            if len(pending_rows) < BATCH_TEXTS:
                pending_rows = np.append(pending_rows, shuffle(len(texts)))
            rows, pending_rows = np.split(pending_rows, [BATCH_TEXTS])
            batch = texts.excerpts(texts.offsets[rows], texts.offsets[rows + 1])
            gradient = (
                network.gradient(batch, labels[rows]) + WEIGHT_DECAY * network.vector
            )
            optimiser.step(gradient, LEARNING_RATE * (1 - step / steps))
        return network

    def probabilities(self, texts: Texts) -> np.ndarray:
        return _ForwardPass(unpack_weights(self.vector, SHAPES), texts).probabilities

    def gradient(self, texts: Texts, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss."""
        grads = _ForwardPass(unpack_weights(self.vector, SHAPES), texts).backward(
            labels
        )
        return np.concatenate(
            [grads[name].ravel() for name in SHAPES], dtype=self.vector.dtype
        )


class _ForwardPass:
    """A forward pass that caches activations for backpropagation."""

    def __init__(self, weights: dict[str, np.ndarray], texts: Texts):
        self.weights = weights
        self.chunks, self.offsets = _split_into_chunks(texts)
        batch_starts = range(0, len(self.chunks), CHUNKS_PER_BATCH)
        batches = [
            self._pool(self.chunks[start : start + CHUNKS_PER_BATCH])
            for start in batch_starts
        ]
        self.pooled, self.peaks = (
            np.concatenate(arrays) for arrays in zip(*batches, strict=True)
        )
        self.counts = np.diff(self.offsets)[:, None]
        self.highest = np.maximum.reduceat(self.pooled, self.offsets[:-1])
        mean = (
            np.add.reduceat(self.pooled, self.offsets[:-1], dtype=float) / self.counts
        )
        self.features = np.hstack([mean, self.highest - mean, np.log10(self.counts)])
        pre_activations = self.features @ weights["hidden"] + weights["hidden_bias"]
        self.gates = np.where(pre_activations > 0, 1, LEAKY_RELU_SLOPE)
        self.hidden = pre_activations * self.gates
        logits = self.hidden @ weights["output"] + weights["output_bias"]
        self.probabilities = np.exp(-np.logaddexp(0, -logits))

    def _pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum response in each chunk, and its position."""
        embedded = self.weights["bytes"].take(chunks, axis=0).reshape(len(chunks), -1)
        patches = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        responses = self.weights["filters"] @ np.ascontiguousarray(patches).mT
        max_positions = responses.argmax(axis=2)
        return (
            np.take_along_axis(responses, max_positions[..., None], axis=2)[..., 0],
            max_positions,
        )

    def backward(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        weights = self.weights
        text_ids = offsets_to_group_ids(self.offsets)
        grad_logits = (self.probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, weights["output"]) * self.gates
        grad_mean, grad_max_minus_mean, _ = np.split(
            grad_hidden @ weights["hidden"].T, [FILTERS, -1], axis=1
        )
        is_max = self.pooled == self.highest[text_ids]
        tie_counts = np.add.reduceat(is_max, self.offsets[:-1], dtype=float)
        grad_pooled = ((grad_mean - grad_max_minus_mean) / self.counts)[text_ids]
        grad_pooled += is_max * (grad_max_minus_mean / tie_counts)[text_ids]
        # Only bytes in the patch selected by max pooling get gradients; sum them by byte value.
        patch_positions = self.peaks[..., None] + np.arange(WIDTH)
        patch_bytes = np.take_along_axis(
            self.chunks, patch_positions.reshape(len(patch_positions), -1), axis=1
        )
        bin_ids = (patch_bytes + np.arange(FILTERS * WIDTH) * SYMBOLS).ravel()
        grad_by_byte = np.bincount(
            bin_ids, np.repeat(grad_pooled, WIDTH), FILTERS * WIDTH * SYMBOLS
        )
        grad_by_byte = grad_by_byte.reshape(FILTERS * WIDTH, SYMBOLS)
        return {
            "bytes": grad_by_byte.T @ weights["filters"].reshape(-1, EMBEDDING),
            "filters": grad_by_byte @ weights["bytes"],
            "hidden": self.features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ self.hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _split_into_chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks and their per-text offsets.

    The last chunk is aligned to the end of its text. Texts shorter than a chunk are padded.
    """
    stride = CHUNK - OVERLAP
    last_starts = np.maximum(texts.sizes - CHUNK, 0)
    counts = 1 - (-last_starts // stride)
    offsets = counts_to_offsets(counts)
    text_ids = offsets_to_group_ids(offsets)
    starts = texts.offsets[text_ids] + np.minimum(
        stride * concat_ranges(0, counts), last_starts[text_ids]
    )
    padded = np.concatenate([texts.data, np.zeros(CHUNK, np.uint8)])
    chunks = sliding_window_view(padded, CHUNK)[starts].astype(np.int16)
    chunks[np.arange(CHUNK) >= texts.sizes[text_ids, None]] = PADDING
    return chunks, offsets
