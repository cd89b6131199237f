"""FTRL-proximal logistic regression on sparse binary features, within one shard of examples.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Hyperparameters(NamedTuple):
    """FTRL learning rate, regularization (`l1`, `l2`) and iteration settings.

    The per-coordinate learning rate is `alpha / (beta + norm)`, where `norm` is the square root of
    the sum of squared gradients, so rare features keep a high rate while common ones converge. Each
    shard runs `sweeps` local epochs in each of the `passes` training passes.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    passes: int = 3
    sweeps: int = 4

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z`. A weight is 0 if `abs(z) <= l1`."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + norm) / self.alpha + self.l2
        )


def logistic(margins: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def update_state(
    examples: Iterable[tuple[np.ndarray, float]],
    z: np.ndarray,
    norm: np.ndarray,
    schedule: Hyperparameters,
) -> None:
    """Update `z` and `norm` in place for each (distinct feature indices, label) example in order."""
    weights = schedule.weights(z, norm)
    for indices, label in examples:
        active_weights = weights[indices]
        old_norm = norm[indices]
        gradient = logistic(active_weights.sum()) - label
        norm[indices] = new_norm = np.sqrt(old_norm * old_norm + gradient * gradient)
        z[indices] = new_z = (
            z[indices]
            + gradient
            - (new_norm - old_norm) / schedule.alpha * active_weights
        )
        weights[indices] = schedule.weights(new_z, new_norm)
