"""Class-factored softmax over hashed context features, computed in sparse NumPy batches.

The model predicts one of `classes * class_size` slots in two stages: first the class, then the slot
within that class (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Each context feature
is hashed to one weight row per stage, so no feature dictionary is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loanflow.llm.arrays import concat_ranges, run_start_mask

# End-of-text slot, also used to pad the context before the start of a text.
BOUNDARY = 0
BATCH_TOKENS = 2048
FOLD_TOKENS = 1 << 16
MAX_LOGIT = 40
EMPTY_SLOT = 1e-30
# Total learning rate, split evenly across templates and capped at 1 per template.
LEARNING_RATE = 1.5
# Updates are damped by a pseudocount plus a fraction of each weight's cumulative token count.
PRIOR_TOKENS = 0.4
DECAY_RATE = 0.5


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: `width` classes of `width` slots, and `rows` weight rows per template.

    A template lists the lookback distances of the tokens in a feature. The defaults are the bigram,
    the trigram and the skip-1 bigram.
    """

    width: int = 32
    rows: int = 36_007
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))

    def __post_init__(self) -> None:
        if self.width < 4 or self.width % 2:
            raise ValueError("the width must be even and at least 4")
        if self.slots ** (len(self.distances) + 1) >= 1 << 63:
            raise ValueError(
                "the slots of a token and its context must fit 63 bits together"
            )

    @property
    def slots(self) -> int:
        return self.width**2

    @property
    def distances(self) -> list[int]:
        """The distinct lookback distances across all templates, in ascending order."""
        return sorted(
            {distance for template in self.templates for distance in template}
        )

    def zero_weights(self) -> np.ndarray:
        return np.zeros((self.rows * len(self.templates), self.width), np.float32)

    def zero_tallies(self) -> np.ndarray:
        """Return zero-initialized observed and expected outcome counts for each weight row."""
        return np.zeros((self.rows * len(self.templates), 2, self.width), np.float32)


class FactoredSoftmax:
    """Model of P(slot | context). With zero weights it equals `prior`, the normalized `masses`.

    The weights are fixed, so they are exponentiated once and odds are computed as products.
    """

    def __init__(self, shape: Architecture, masses: np.ndarray, weights: np.ndarray):
        self.shape = shape
        limit = MAX_LOGIT / len(shape.templates)
        self.factors = weights.clip(-limit, limit)
        np.exp(self.factors, out=self.factors)
        masses = np.maximum(masses, EMPTY_SLOT)
        self.prior = masses / masses.sum()
        slot_priors = self.prior.reshape(shape.width, shape.width)
        class_priors = slot_priors.sum(axis=1)
        odds = np.vstack([class_priors, slot_priors / class_priors[:, None]])
        self.prior_odds = odds.clip(np.exp(-MAX_LOGIT)).astype(np.float32)

    def log10_probabilities(
        self, slots: np.ndarray, text_lengths: np.ndarray
    ) -> np.ndarray:
        """Return log10 P(slot | context) for each token of the concatenated texts."""
        log_probs = []
        for softmax_ids, rows, target_indices in self._batches(slots, text_lengths):
            odds, normalizer = self._odds(softmax_ids, rows)
            probs = np.divide(odds.take(target_indices), normalizer, dtype=np.float64)
            class_probs, within_class_probs = probs.reshape(2, -1)
            log_probs.append(np.log10(class_probs * within_class_probs))
        return np.concatenate(log_probs)

    def tally(
        self, slots: np.ndarray, text_lengths: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate the tokens' observed and expected outcome counts into `counts`.

        Observed minus expected is the gradient of the log-likelihood. A single sort by context,
        class and slot groups identical decisions so that each is evaluated once. Sums go into a
        separate buffer first, because incrementing a float32 count has no effect from 2^24 on.
        """
        events = self._contexts(slots, text_lengths)
        events *= self.shape.slots
        events += slots
        events.sort()
        self._sums.fill(0)
        for start in range(0, len(events), FOLD_TOKENS):
            chunk = events[start : start + FOLD_TOKENS]
            by_slot = _sum_by_key(chunk, np.ones(len(chunk), np.float32))
            by_class = self._add_decisions(*by_slot, within_class=True)
            self._add_decisions(*by_class, within_class=False)
        counts += self._sums.transpose(2, 0, 1)

    @cached_property
    def _sums(self) -> np.ndarray:
        """Reusable count buffer, laid out by outcome so that one outcome's counts fit in cache."""
        return np.empty((2, *self.factors.T.shape), np.float32)

    @cached_property
    def _chances(self) -> np.ndarray:
        """Reusable (outcome, decision) probability buffer, padded to avoid cache conflicts."""
        return np.empty((self.shape.width, FOLD_TOKENS + 16), np.float32)

    def _add_decisions(
        self, events: np.ndarray, counts: np.ndarray, within_class: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate counts for sorted events whose last base-`width` digit is the outcome.

        Return the distinct events with that digit removed, and their summed counts.
        """
        width, (observed, expected) = self.shape.width, self._sums
        prefixes, outcomes = np.divmod(events, width)
        decisions, decision_counts = _sum_by_key(prefixes, counts)
        softmax_ids = (
            1 + decisions % width if within_class else np.zeros_like(decisions)
        )
        rows = (
            self._features(decisions // width if within_class else decisions)
            + softmax_ids
        )

        flat_indices = rows[
            :, np.cumsum(run_start_mask(prefixes)) - 1
        ] + outcomes * len(self.factors)
        for template_indices in flat_indices:
            np.add.at(observed.ravel(), template_indices, counts)

        probs = self._chances[:, : len(decisions)]
        for start in range(0, len(decisions), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            odds, normalizer = self._odds(softmax_ids[batch], rows[:, batch])
            np.multiply(
                odds.T, decision_counts[batch] / normalizer, out=probs[:, batch]
            )
        for outcome_sums, outcome_counts in zip(expected, probs):
            for template_rows in rows:
                np.add.at(outcome_sums, template_rows, outcome_counts)
        return decisions, decision_counts

    def _batches(
        self, slots: np.ndarray, text_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of softmax ids, weight rows and flat target indices.

        Each token has two decisions: softmax 0 predicts the class, and softmax `1 + c` predicts
        the slot within class `c`.
        """
        width = self.shape.width
        contexts = self._contexts(slots, text_lengths)
        for start in range(0, len(slots), BATCH_TOKENS):
            class_ids, slot_offsets = np.divmod(
                slots[start : start + BATCH_TOKENS], width
            )
            class_rows = self._features(contexts[start : start + BATCH_TOKENS])
            softmax_ids = np.concatenate([np.zeros_like(class_ids), 1 + class_ids])
            rows = np.hstack([class_rows, class_rows + 1 + class_ids])
            yield softmax_ids, rows, np.arange(
                len(softmax_ids)
            ) * width + np.concatenate([class_ids, slot_offsets])

    def _contexts(self, slots: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Pack each token's context into one integer, with one digit per lookback distance."""
        starts = np.cumsum(text_lengths) - text_lengths
        contexts = np.zeros(len(slots), np.int64)
        for distance in reversed(self.shape.distances):
            lagged_slots = np.roll(slots, distance)
            lagged_slots[concat_ranges(starts, np.minimum(text_lengths, distance))] = (
                BOUNDARY
            )
            contexts *= self.shape.slots
            contexts += lagged_slots
        return contexts

    def _features(self, contexts: np.ndarray) -> np.ndarray:
        """Hash each (template, context) pair to the first of its `1 + width` weight rows."""
        shape, lagged_slots = self.shape, {}
        for distance in shape.distances:
            contexts, lagged_slots[distance] = np.divmod(contexts, shape.slots)
        features = np.zeros((len(shape.templates), len(contexts)), np.int64)
        for template_index, (feature, template) in enumerate(
            zip(features, shape.templates)
        ):
            for distance in template:
                feature *= shape.slots
                feature += lagged_slots[distance] * (1 + shape.width)
                feature %= shape.rows - shape.width
            feature += template_index * shape.rows
        return features

    def _odds(
        self, softmax_ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        odds = self.prior_odds.take(softmax_ids, axis=0)
        for template_rows in rows:
            odds *= self.factors.take(template_rows, axis=0)
        return odds, np.einsum("ij->i", odds)


class GradientAscent:
    """Optimizer that maximizes the log-likelihood with one update per batch of counts.

    Each gradient is divided by its weight's expected count, which bounds the curvature, and is
    log-transformed as in iterative scaling (Darroch and Ratcliff, 1972). This adapts the step size
    to both rare and frequent features, and to any batch size.
    """

    def __init__(self, shape: Architecture):
        self.weights = shape.zero_weights()
        self.seen = shape.zero_weights()
        self.rate = min(LEARNING_RATE / len(shape.templates), 1)

    def step(self, counts: np.ndarray) -> None:
        observed, expected = counts[:, 0], counts[:, 1]
        damping = PRIOR_TOKENS + DECAY_RATE * self.seen
        self.weights += self.rate * np.log((observed + damping) / (expected + damping))
        self.seen += (observed + expected) / 2


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the total count for each. `keys` must be sorted."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys.take(run_starts), np.add.reduceat(counts, run_starts)
