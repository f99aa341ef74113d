"""The Adam optimiser, and helpers for storing a small network's weights as a flat vector."""

from collections.abc import Mapping
from math import prod

import numpy as np

MOMENTUM, SMOOTHING, EPSILON = 0.9, 0.99, 1e-8

Shapes = Mapping[str, tuple[int, ...]]


def unpack_weights(vector: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Split a flat vector into named, reshaped views that share its memory."""
    parts = np.split(vector, np.cumsum([prod(shape) for shape in shapes.values()])[:-1])
    return {
        name: part.reshape(shapes[name])
        for name, part in zip(shapes, parts, strict=True)
    }


def init_weights(shapes: Shapes, scales: Mapping[str, float], seed: int) -> np.ndarray:
    """Initialise weights from normal distributions with the given scales, or to 0 if unlisted."""
    sample_normal = np.random.default_rng(seed).normal
    parts = [
        sample_normal(0, scales.get(name, 0), prod(shape))
        for name, shape in shapes.items()
    ]
    return np.concatenate(parts).astype(np.float32)


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.steps = weights, 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The offset keeps the moment estimates of unused weights from decaying to slow subnormals.
        gradient = gradient + 1e-15
        self.mean += (1 - MOMENTUM) * (gradient - self.mean)
        self.square += (1 - SMOOTHING) * (gradient * gradient - self.square)
        bias_correction = (1 - SMOOTHING**self.steps) ** 0.5 / (
            1 - MOMENTUM**self.steps
        )
        self.weights -= (
            learning_rate
            * bias_correction
            * self.mean
            / (np.sqrt(self.square) + EPSILON)
        )
