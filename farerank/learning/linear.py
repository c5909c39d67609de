"""A pairwise linear ranker: an interpretable baseline showing how travellers trade off price, time and comfort.

The loss is summed over all pairs of a chosen and a non-chosen (``rival``) offer. Pairs are enumerated for regular
searches. For hot-key searches, the sum is interpolated using :mod:`farerank.learning.stand_ins`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions import features as blocks
from farerank.functions.numbers import sigmoid, total
from farerank.learning.objective import MAX_CHOSEN
from farerank.learning.pairs import IS_CHOSEN, pairs_in, rival_tiles
from farerank.learning.stand_ins import get_interpolation_weights, get_interval_start
from farerank.operators.frames import alias_columns, union_all
from farerank.operators.parsing import parse_offers
from farerank.operators.search_features import (
    DURATION_FEATURE_SPEC,
    PRICE_FEATURE_SPEC,
    add_search_features,
)
from farerank.operators.skew import HotKeys
from farerank.sources.storage import materialise

LINEAR_FEATURES = (
    "price_pct_rank",
    "duration_pct_rank",
    "is_compliant",
    "baggage_leg0_included",
    "ff_matches_carrier",
)

# Newton's method converges quadratically, so after a step this small the error is about 1e-12.
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 100

# Maps weights to a DataFrame in which each row aggregates pairs with the same score ``margin``: the pair count ``n``,
# the summed feature differences ``gap_<i>`` (chosen minus non-chosen), and their summed products ``gap_<i>_<j>``.
PairSumsFunction = Callable[[np.ndarray], DataFrame]


def build_linear_features(offers: DataFrame) -> DataFrame:
    """Return the keys, label and ``LINEAR_FEATURES`` of raw offers. A missing price ranks as the most expensive."""
    input_cols = offers.columns
    comfort_features = (
        blocks.policy_compliance_features(input_cols)
        | blocks.baggage_flag_features(input_cols)
        | blocks.loyalty(input_cols)
    )
    offer_features = blocks.travel_time_features() | comfort_features
    parsed_df = parse_offers(offers).select(
        c.ID, c.SEARCH_ID, c.LABEL, c.PRICE, *alias_columns(offer_features)
    )
    features_df = add_search_features(
        parsed_df, PRICE_FEATURE_SPEC, DURATION_FEATURE_SPEC, n_offers=offers.count()
    )
    return features_df.fillna(1.0, "price_pct_rank").select(
        c.ID, c.SEARCH_ID, c.LABEL, *LINEAR_FEATURES
    )


@dataclass(frozen=True)
class LinearRanker:
    """Scores an offer as a weighted sum of its features."""

    weights: dict[str, float]
    n_pairs: int

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], l2: float = 1.0
    ) -> "LinearRanker":
        """Minimise the logistic loss over all chosen/non-chosen pairs plus ``l2 / 2`` times the squared weights.

        The loss is strictly convex, so the solution is unique. Each Newton step runs one aggregation. The features
        must not be null.
        """
        is_chosen = F.col(c.LABEL).eqNullSafe(1).alias(IS_CHOSEN)
        feature_cols = (
            F.col(name).cast("double").alias(f"x_{i}")
            for i, name in enumerate(features)
        )
        offers = materialise(
            df.groupBy(c.SEARCH_ID, is_chosen, *feature_cols).agg(
                F.count("*").alias("n")
            ),
            "offers",
        )
        hot_keys = HotKeys.find(offers.filter(IS_CHOSEN), [c.SEARCH_ID], MAX_CHOSEN)
        regular_offers, hot_offers = hot_keys.split(offers)
        tiles = rival_tiles(regular_offers).persist()
        try:
            pair_sum_fns = [_make_exact_pair_sums(tiles, len(features))]
            if hot_keys:
                pair_sum_fns.append(
                    _make_interpolated_pair_sums(hot_offers, len(features))
                )
            weights = _PairwiseLoss(pair_sum_fns, len(features), l2).minimise()
        finally:
            tiles.unpersist()
        return cls(dict(zip(features, weights.tolist())), _count_pairs(offers))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column."""
        return df.withColumn(
            c.SCORE,
            total(weight * F.col(name) for name, weight in self.weights.items()),
        )


class _LossEvaluation(NamedTuple):
    """The loss and the Newton step at a given weight vector."""

    weights: np.ndarray
    loss: float
    step: np.ndarray


class _PairwiseLoss:
    """The L2-regularised pairwise loss as a function of the weights."""

    def __init__(
        self, pair_sum_fns: Sequence[PairSumsFunction], n_features: int, l2: float
    ):
        self._sources = pair_sum_fns
        self._n_features = n_features
        self._l2 = l2
        margin = F.col("margin")
        misorder_prob = F.col("misordered")
        curvature = misorder_prob * (1 - misorder_prob)
        self._totals = (
            F.sum(
                F.col("n")
                * (F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))
            ),
            F.array(
                *(F.sum(misorder_prob * F.col(f"gap_{i}")) for i in range(n_features))
            ),
            F.array(
                *(
                    F.sum(curvature * F.col(f"gap_{i}_{j}"))
                    for i, j in _upper_triangle_indices(n_features)
                )
            ),
        )

    def minimise(self) -> np.ndarray:
        current = self._at(np.zeros(self._n_features))
        step = current.step
        for _ in range(MAX_ITERATIONS):
            if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                return current.weights + step
            trial = self._at(current.weights + step)
            # The loss is flat near the minimum, so use a tolerance to avoid mistaking rounding error for an overshoot.
            if trial.loss <= current.loss * (1 + 1e-10):
                current, step = trial, trial.step
            else:
                step = step / 2
        raise ArithmeticError(
            f"The linear ranker did not converge in {MAX_ITERATIONS} passes"
        )

    def _at(self, weights: np.ndarray) -> _LossEvaluation:
        pairs = union_all(pair_sum_fn(weights) for pair_sum_fn in self._sources)
        totals = pairs.withColumn("misordered", sigmoid(-F.col("margin"))).agg(
            *self._totals
        )
        loss, neg_gradient, hessian_entries = totals.first()
        if loss is None:
            return _LossEvaluation(weights, 0.0, -weights)
        hessian = np.empty((len(weights), len(weights)))
        upper_indices = np.triu_indices(len(weights))
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_entries
        step = np.linalg.solve(
            hessian + self._l2 * np.eye(len(weights)),
            np.array(neg_gradient) - self._l2 * weights,
        )
        return _LossEvaluation(weights, loss + self._l2 * weights @ weights / 2, step)


def _count_pairs(offers: DataFrame) -> int:
    n_chosen, n_unchosen = (
        F.sum(F.when(F.col(IS_CHOSEN) == flag, F.col("n"))) for flag in (True, False)
    )
    return (
        offers.groupBy(c.SEARCH_ID)
        .agg((n_chosen * n_unchosen).alias("n"))
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )


def _make_exact_pair_sums(tiles: DataFrame, n_features: int) -> PairSumsFunction:
    n_pairs = F.col("chosen.n").cast("double") * F.col("rival.n")
    diffs = [F.col(f"chosen.x_{i}") - F.col(f"rival.x_{i}") for i in range(n_features)]
    sum_cols = alias_columns(
        {"n": n_pairs}
        | {f"gap_{i}": n_pairs * diff for i, diff in enumerate(diffs)}
        | {
            f"gap_{i}_{j}": n_pairs * diffs[i] * diffs[j]
            for i, j in _upper_triangle_indices(n_features)
        }
    )
    pairs = pairs_in(tiles)
    return lambda weights: pairs.select(
        _weighted_sum(weights, diffs).alias("margin"), *sum_cols
    )


def _make_interpolated_pair_sums(
    offers: DataFrame, n_features: int
) -> PairSumsFunction:
    features = [F.col(f"x_{i}") for i in range(n_features)]
    interpolation_weights = get_interpolation_weights(F.col(c.SCORE), F.col("unit"))
    weighted_count = F.col("n") * F.col("share")
    moments = alias_columns(
        {"n": F.sum(weighted_count)}
        | {
            f"x_{i}": F.sum(weighted_count * feature)
            for i, feature in enumerate(features)
        }
        | {
            f"x_{i}_{j}": F.sum(weighted_count * features[i] * features[j])
            for i, j in _upper_triangle_indices(n_features)
        }
    )

    def multiply(chosen_col: str, unchosen_col: str) -> Column:
        return F.col(f"chosen.{chosen_col}") * F.col(f"rival.{unchosen_col}")

    def sum_diff_products(col_i: str, col_j: str, col_ij: str) -> Column:
        return (
            multiply(col_ij, "n")
            + multiply("n", col_ij)
            - multiply(col_i, col_j)
            - multiply(col_j, col_i)
        )

    sum_cols = alias_columns(
        {
            "margin": F.col("chosen.point") - F.col("rival.point"),
            "n": multiply("n", "n"),
        }
        | {
            f"gap_{i}": multiply(f"x_{i}", "n") - multiply("n", f"x_{i}")
            for i in range(n_features)
        }
        | {
            f"gap_{i}_{j}": sum_diff_products(f"x_{i}", f"x_{j}", f"x_{i}_{j}")
            for i, j in _upper_triangle_indices(n_features)
        }
    )

    def compute_pair_sums(weights: np.ndarray) -> DataFrame:
        moments_df = (
            offers.withColumn(c.SCORE, _weighted_sum(weights, features))
            .withColumn("unit", get_interval_start(F.col(c.SCORE)))
            .select("*", F.inline(interpolation_weights))
            .groupBy(c.SEARCH_ID, IS_CHOSEN, "point")
            .agg(*moments)
        )
        return pairs_in(rival_tiles(materialise(moments_df, "stand-ins"))).select(
            *sum_cols
        )

    return compute_pair_sums


def _weighted_sum(weights: np.ndarray, values: Sequence[Column]) -> Column:
    return total(weight * value for weight, value in zip(weights.tolist(), values))


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))
