"""Toxicity scoring for ambiguous cues, which are words that also have a harmless meaning.

Any long text may contain such a cue by chance. In a toxic passage they are dense, frequent and varied in form. A
logistic regression learns the weights of these three features from labelled examples.

Features are computed over fixed-size windows starting at each cue occurrence, and a text takes the score of its most
toxic window. Windows may extend past the end of the text, so surrounding clean text never changes a passage's score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from farerank.llm.arrays import Ragged, lengths_to_offsets, is_run_start

# Window sizes range from a few sentences to a page.
WINDOW_BYTES = (256, 512, 1024, 2048)

# Prior coefficients: one occurrence per page is harmless, while several are toxic.
PRIOR_WEIGHTS = np.array([-2.0, 1.0, 2.0, 6.0])

# Regularises towards the prior, which keeps the coefficients finite when the examples are perfectly separable.
L2_PENALTY = 0.05

NEWTON_STEPS = 50

# An example's most toxic window depends on the coefficients, so window selection and fitting alternate this many times.
N_REFITS = 10

# Density is measured in occurrences per this many bytes.
DENSITY_UNIT_BYTES = 1000


class WindowStats(NamedTuple):
    """Per-window counts of ambiguous cue occurrences and distinct word forms, plus the window size in bytes."""

    n_uses: np.ndarray
    n_forms: np.ndarray
    n_bytes: np.ndarray

    def signs(self) -> np.ndarray:
        """Return the regression feature matrix. The count features saturate, while the density is unbounded."""
        n_uses, n_forms, n_bytes = np.maximum(self, 1)
        log_density = np.log(n_uses * DENSITY_UNIT_BYTES / n_bytes)
        return np.column_stack(
            [np.ones(len(log_density)), log_density, 1 - 1 / n_forms, 1 - 1 / n_uses]
        )


def compute_window_stats(
    text_indices: np.ndarray,
    positions: np.ndarray,
    word_hashes: np.ndarray,
    n_texts: int,
) -> Ragged:
    """Return the distinct window statistics of each text, as rows of the three :class:`WindowStats` fields.

    Cue occurrences must be in reading order, each given by its text index, byte position and word hash.
    """
    global_positions = positions + text_indices * (
        positions.max(initial=0) + max(WINDOW_BYTES)
    )
    cue_indices = np.arange(len(text_indices))
    hash_order = np.argsort(word_hashes, kind="stable")
    after_prev_duplicate = np.zeros(len(cue_indices), np.int64)
    after_prev_duplicate[hash_order] = np.where(
        is_run_start(word_hashes[hash_order]), 0, np.roll(hash_order, 1) + 1
    )

    def count_per_window(first_windows: np.ndarray) -> np.ndarray:
        """Count each occurrence in every window from its ``first_windows`` entry through the window it starts."""
        return (
            np.cumsum(np.bincount(first_windows, minlength=len(cue_indices)))
            - cue_indices
        )

    def compute_stats_for_size(size: int) -> np.ndarray:
        first_windows = np.searchsorted(
            global_positions, global_positions - size, "right"
        )
        return np.array(
            [
                text_indices,
                count_per_window(first_windows),
                count_per_window(np.maximum(first_windows, after_prev_duplicate)),
                np.full(len(cue_indices), size),
            ]
        )

    windows = np.hstack([compute_stats_for_size(size) for size in WINDOW_BYTES])
    windows = windows[:, np.lexsort(windows[::-1])]
    windows = windows[:, is_run_start(*windows)]
    return Ragged(
        windows[1:].T, lengths_to_offsets(np.bincount(windows[0], minlength=n_texts))
    )


@dataclass(frozen=True)
class DensityModel:
    """Logistic regression model with one coefficient per feature in :meth:`WindowStats.signs`."""

    coefficients: np.ndarray

    @classmethod
    def fit(cls, stats: WindowStats, is_toxic: np.ndarray) -> "DensityModel":
        """Fit the model using Newton's method. Every window must contain an ambiguous cue."""
        features = stats.signs()
        coefficients = PRIOR_WEIGHTS.copy()
        for _ in range(NEWTON_STEPS):
            probabilities = _sigmoid(features @ coefficients)
            gradient = features.T @ (is_toxic - probabilities) - L2_PENALTY * (
                coefficients - PRIOR_WEIGHTS
            )
            hessian = (
                features.T * probabilities * (1 - probabilities)
            ) @ features + L2_PENALTY * np.eye(len(coefficients))
            step = np.linalg.solve(hessian, gradient)
            coefficients += step / max(1.0, np.abs(step).max())
        return cls(coefficients)

    @classmethod
    def fit_texts(cls, windows: Ragged, is_toxic: np.ndarray) -> "DensityModel":
        """Repeatedly fit on each example's most toxic window and return the model with the lowest log loss.

        ``windows`` is the output of :func:`compute_window_stats`.
        """

        def log_loss(model: DensityModel) -> float:
            log_odds = model._log_odds(model.worst(windows))
            return np.logaddexp(0, np.where(is_toxic, -log_odds, log_odds)).sum()

        models = [cls(PRIOR_WEIGHTS)]
        for _ in range(N_REFITS):
            models.append(cls.fit(models[-1].worst(windows), is_toxic))
        return min(models, key=log_loss)

    def worst(self, windows: Ragged) -> WindowStats:
        """Return the statistics of each text's most toxic window, or zeros for a text without ambiguous cues."""
        order = np.lexsort(
            (self._log_odds(WindowStats(*windows.values.T)), windows.owners)
        )
        has_cues = windows.lengths > 0
        worst_stats = np.zeros((len(windows), len(WindowStats._fields)), np.int64)
        worst_stats[has_cues] = windows.values[order[windows.offsets[1:][has_cues] - 1]]
        return WindowStats(*worst_stats.T)

    def chances(self, stats: WindowStats) -> np.ndarray:
        """Return the probability that each window is toxic based on its ambiguous cues, or 0 if it has none."""
        return np.where(stats.n_uses > 0, _sigmoid(self._log_odds(stats)), 0.0)

    def _log_odds(self, stats: WindowStats) -> np.ndarray:
        return (stats.signs() * self.coefficients).sum(axis=1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
