"""Training for a sparse noisy-OR classifier, where each feature independently has a chance of causing a positive."""

import numpy as np

from farerank.llm.arrays import Ragged

CANDIDATE_STRENGTHS = np.array([0.25, 0.5, 0.65, 0.8, 0.9, 0.97, 0.99])

# Minimum log-likelihood gain for a feature to be selected.
MIN_GAIN = 8.0


def fit_noisy_or(
    positives: Ragged,
    negative_counts: np.ndarray,
    n_negatives: int,
    initial_strengths: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return each feature's strength (mostly 0) and the probability that an example with no features is positive.

    Uses greedy forward selection: starting from ``initial_strengths``, each iteration adds the feature and strength
    with the highest likelihood gain. ``positives`` lists the features of each positive example. For negative
    examples, the likelihood needs only the count per feature.
    """
    strengths = initial_strengths.copy()
    example_ids = positives.owners
    feature_ids = positives.values
    # Smooth with a pseudocount of 0.5 negatives so that a rare feature is not treated as certain.
    negative_log_likelihoods = np.outer(
        np.log1p(-CANDIDATE_STRENGTHS), negative_counts + 0.5
    )
    while True:
        p_unexplained = np.exp(
            np.bincount(example_ids, np.log1p(-strengths)[feature_ids], len(positives))
        )
        base_rate = (p_unexplained.sum() + 0.5) / (
            p_unexplained.sum() + n_negatives + 1
        )
        p_negative = (1 - base_rate) * p_unexplained
        positive_gains = np.log1p(
            -np.outer(1 - CANDIDATE_STRENGTHS, p_negative)
        ) - np.log1p(-p_negative)
        gains = negative_log_likelihoods + [
            np.bincount(feature_ids, gain[example_ids], len(strengths))
            for gain in positive_gains
        ]
        gains[:, strengths > 0] = 0
        if gains.max(initial=0) < MIN_GAIN:
            return strengths, float(base_rate)
        strength_idx, feature_id = np.unravel_index(gains.argmax(), gains.shape)
        strengths[feature_id] = CANDIDATE_STRENGTHS[strength_idx]
