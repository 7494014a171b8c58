"""A factorisation machine for yes-or-no labels, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Length of the vectors whose inner products weigh pairs of features.
RANK = 8
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.02, 1e-4


@dataclass
class Machine:
    """Weights of the features, of their pairs as low-rank vectors, and the bias."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of examples stored end to end, each beginning at ``starts`` and never empty.

        All pairs of features count, in linear time: their sum is half of the
        squared sum less the sum of squares.  The sums are returned as well.
        """
        scaled = self.factors[features] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[features] * values, starts) + pairs, sums


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> Machine:
    """Fit a machine over ``size`` features to examples ``(features, values)`` by adaptive gradient steps.

    Both labels weigh the same in total.  Without examples every score is one half.
    """
    random = np.random.default_rng(0)
    table = np.zeros((size + 1, RANK + 1))
    if examples:
        table[:size, 1:] = random.normal(0, 0.01, (size, RANK))
    speed = np.full_like(table, 1e-8)
    weight = {label: len(labels) / (2 * max(int((labels == label).sum()), 1)) for label in (0, 1)}
    for _ in range(EPOCHS):
        order = random.permutation(len(examples))
        for n in range(0, len(order), BATCH):
            batch = order[n : n + BATCH]
            features, values = (np.concatenate([examples[x][k] for x in batch]) for k in (0, 1))
            lengths = np.array([len(examples[x][0]) for x in batch])
            logits, sums = Machine(table[size, 0], table[:size, 0], table[:size, 1:]).logits(features, values, np.cumsum(lengths) - lengths)
            error = (sigmoid(logits) - labels[batch]) * np.where(labels[batch] == 1, weight[1], weight[0]) / len(batch)
            each, shared = np.repeat(error, lengths) * values, np.repeat(sums, lengths, axis=0)
            step = DECAY * table
            step[size] = 0
            step[size, 0] = error.sum()
            np.add.at(step, (features, 0), each)
            np.add.at(step[:, 1:], features, each[:, None] * (shared - table[features, 1:] * values[:, None]))
            speed += step**2
            table -= RATE * step / np.sqrt(speed)
    return Machine(table[size, 0], table[:size, 0], table[:size, 1:])
