"""Confidence intervals of classification scores by resampling.

A score depends only on how many rows have each pair of label and prediction.
Drawing rows with replacement therefore comes down to drawing these counts
from a multinomial distribution, which takes the same time for any number of
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

REPEATS = 1_000
SEED = 42


def _scores(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of confusion matrices (..., label, prediction); per-class ones keep a last axis of classes."""

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)

    right = np.diagonal(counts, axis1=-2, axis2=-1).astype(float)
    support, predicted = counts.sum(axis=-1), counts.sum(axis=-2)
    precision, recall = ratio(right, predicted), ratio(right, support)
    f1 = ratio(2 * precision * recall, precision + recall)
    n = support.sum(axis=-1)
    return {
        "accuracy": ratio(right.sum(axis=-1), n),
        "weighted_f1": ratio((f1 * support).sum(axis=-1), n),
        "precision": precision,
        "recall": recall,
        "f1": f1,
    }


def score_intervals(
    counts: np.ndarray, class_names: list[str], repeats: int = REPEATS, seed: int = SEED
) -> Iterator[tuple[str, str, float, float, float]]:
    """(metric, class name or "all", value, low, high) with 95% of the resampled
    scores between low and high. ``counts`` is a matrix of labels by predictions."""
    n = int(counts.sum())
    shares = counts.ravel() / max(n, 1)
    drawn = np.random.default_rng(seed).multinomial(n, shares, repeats) if n else np.zeros((repeats, counts.size), int)
    drawn = _scores(drawn.reshape(repeats, *counts.shape))
    for metric, value in _scores(counts).items():
        low, high = np.quantile(drawn[metric], [0.025, 0.975], axis=0)
        if value.ndim:
            yield from ((metric, name, *map(float, of)) for name, *of in zip(class_names, value, low, high, strict=True))
        else:
            yield metric, "all", float(value), float(low), float(high)
