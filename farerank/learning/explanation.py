"""Decompose each offer's score into per-feature SHAP values (Lundberg et al., "TreeSHAP", 2020).

When a feature is absent from the coalition, a split on it follows both branches, weighted by the fraction of
background rows in each. A leaf's weight is then a product over the features on its path: the background fraction
``z`` for an absent feature, and the indicator ``o`` (1 if the offer satisfies the path's conditions on it, else 0) for
a present one. The Shapley value of one factor is ``o - z`` times the integral from 0 to 1 of the product of the other
factors at ``z + (o - z) t``. The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.functions.vectors import from_matrix, to_matrix, assemble_vector
from farerank.learning.imported import ImportedEnsemble
from farerank.learning.trees import (
    ROOT_NODE,
    FeatureValues,
    Tree,
    unpack_feature_values,
)
from farerank.session import ship_package
from farerank.sources.storage import materialise


class _PathCondition(NamedTuple):
    """A path's condition on one feature: the background fraction (``share``) and offer mask (``agree``) meeting it."""

    share: float = 1.0
    agree: np.ndarray | bool = True


def compute_shap_values(
    nodes_df: DataFrame, offers_df: DataFrame, background: DataFrame
) -> DataFrame:
    """Return the ``contribution`` to the ensemble score for each offer ``Id`` and each ``feature`` in the node table.

    ``base_score`` is the expected score over the background data; adding an offer's contributions to it gives that
    offer's score. Neither ``offers_df`` nor ``background`` is shuffled.
    """
    ship_package(offers_df.sparkSession)
    ensemble = ImportedEnsemble.of(nodes_df, offers_df)
    background_ensemble = ImportedEnsemble.of(nodes_df, background)
    output_features = sorted(
        row.feature for row in nodes_df.select("feature").dropna().distinct().collect()
    )
    zeros = F.array_repeat(F.lit(0.0), len(output_features))
    shap_df = offers_df.select(
        c.ID, assemble_vector(ensemble.features).alias("values"), zeros.alias("totals")
    )
    base_score = 0.0
    for index, (chunk, background_chunk) in enumerate(
        zip(ensemble.trees_in_parts(), background_ensemble.trees_in_parts())
    ):
        trees = list(
            zip(
                chunk.values(),
                _count_node_samples(
                    background,
                    background_ensemble.features,
                    list(background_chunk.values()),
                ),
            )
        )
        base_score += sum(
            _compute_expected_value(tree, node_counts) for tree, node_counts in trees
        )
        updated_totals = _add_contributions(trees, ensemble.features, output_features)
        shap_df = (
            materialise(shap_df, "contributions") if index else shap_df
        ).withColumn("totals", updated_totals)

    n_folds = max(ensemble.n_folds, 1)
    feature_totals = F.arrays_zip(
        F.lit(output_features).cast("array<string>").alias("feature"), "totals"
    )
    exploded_df = shap_df.select(c.ID, F.inline(feature_totals))
    contribution = (F.col("totals") / n_folds).alias("contribution")
    return exploded_df.select(
        c.ID, "feature", contribution, F.lit(base_score / n_folds).alias("base_score")
    )


def _count_node_samples(
    background: DataFrame, features: Sequence[str], trees: Sequence[Tree]
) -> list[Counter]:
    """Count the background rows that reach each node of each tree."""
    vectors_df = background.select(assemble_vector(features))
    partial_counts_df = vectors_df.mapInArrow(
        partial(_count_leaf_samples, features, trees), "end bigint, n bigint"
    )
    leaf_counts = dict(partial_counts_df.groupBy("end").sum("n").collect())
    node_counts_by_tree = [Counter() for _ in trees]
    leaves = (
        (node_counts, node)
        for node_counts, tree in zip(node_counts_by_tree, trees)
        for node in tree.ends
    )
    for leaf_index, (node_counts, node) in enumerate(leaves):
        node_counts.update(
            {
                node >> shift: leaf_counts.get(leaf_index, 0)
                for shift in range(node.bit_length())
            }
        )
    return node_counts_by_tree


def _count_leaf_samples(
    features: Sequence[str], trees: Sequence[Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    leaf_counts_by_tree = [np.zeros(len(tree.ends), np.int64) for tree in trees]
    for batch in batches:
        values = unpack_feature_values(features, batch[0])
        for tree, counts in zip(trees, leaf_counts_by_tree):
            counts += np.bincount(
                np.broadcast_to(tree.locate(values, tree.ends), len(batch)),
                minlength=len(counts),
            )
    leaf_counts = np.concatenate(leaf_counts_by_tree)
    yield pa.record_batch({"end": np.arange(len(leaf_counts)), "n": leaf_counts})


def _get_branch_fraction(node_counts: Mapping[int, int], child: int) -> float:
    return (
        node_counts[child] / node_counts[child // 2] if node_counts[child // 2] else 0.5
    )


def _compute_expected_value(
    tree: Tree, node_counts: Mapping[int, int], node: int = ROOT_NODE
) -> float:
    if node not in tree.splits:
        return tree.leaves.get(node, 0.0)
    return sum(
        _get_branch_fraction(node_counts, child)
        * _compute_expected_value(tree, node_counts, child)
        for child in (2 * node, 2 * node + 1)
    )


def _add_contributions(
    trees: Sequence[tuple[Tree, Counter]],
    features: Sequence[str],
    output_features: Sequence[str],
) -> Column:
    @F.arrow_udf("array<double>")
    def accumulate_shap_values(subtotals: pa.Array, vectors: pa.Array) -> pa.Array:
        totals = to_matrix(subtotals)
        values = unpack_feature_values(features, vectors)
        totals_by_feature = dict(zip(output_features, totals))
        for tree, node_counts in trees:
            for leaf_value, conditions in _iter_leaf_paths(
                tree, node_counts, values, ROOT_NODE, {}
            ):
                for feature, contribution in zip(
                    conditions,
                    _compute_leaf_shap_values(
                        leaf_value, list(conditions.values()), len(vectors)
                    ),
                ):
                    totals_by_feature[feature] += contribution
        return from_matrix(totals)

    return accumulate_shap_values("totals", "values")


def _iter_leaf_paths(
    tree: Tree,
    node_counts: Mapping[int, int],
    values: FeatureValues,
    node: int,
    conditions: dict[str, _PathCondition],
) -> Iterator[tuple[float, dict[str, _PathCondition]]]:
    """Yield the value and per-feature path conditions of each non-zero leaf below ``node``."""
    if split := tree.splits.get(node):
        parent_condition = conditions.get(split.feature, _PathCondition())
        goes_left = split.goes_left(values)
        for child, branch_mask in (
            (2 * node, goes_left),
            (2 * node + 1, np.logical_not(goes_left)),
        ):
            child_condition = _PathCondition(
                parent_condition.share * _get_branch_fraction(node_counts, child),
                parent_condition.agree & branch_mask,
            )
            yield from _iter_leaf_paths(
                tree,
                node_counts,
                values,
                child,
                conditions | {split.feature: child_condition},
            )
    elif conditions and tree.leaves.get(node):
        yield tree.leaves[node], conditions


def _compute_leaf_shap_values(
    leaf_value: float, conditions: Sequence[_PathCondition], n_offers: int
) -> Iterator[np.ndarray]:
    """Return one leaf's SHAP values for each path feature, computed once per bitmask of satisfied conditions."""
    bits = np.arange(len(conditions), dtype=np.min_scalar_type(2 ** len(conditions)))
    offer_bitmasks = np.broadcast_to(
        sum(condition.agree << bit for bit, condition in zip(bits, conditions)),
        n_offers,
    )
    if 2 ** len(conditions) <= n_offers:
        bitmasks, bitmask_indices = np.arange(
            2 ** len(conditions)
        ), offer_bitmasks.astype(np.intp)
    else:
        bitmasks, bitmask_indices = np.unique(offer_bitmasks, return_inverse=True)

    fractions = np.array([condition.share for condition in conditions])[:, None]
    deltas = (bitmasks >> bits[:, None] & 1) - fractions
    points, weights = _gauss_legendre_quadrature((len(conditions) + 1) // 2)
    factors = fractions + deltas * points[:, None, None]
    # A factor is 0 only where its delta is also 0, so the placeholder divisor does not affect the result.
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / np.where(
        factors == 0, 1, factors
    )
    return (
        shap_values.take(bitmask_indices)
        for shap_values in leaf_value
        * deltas
        * np.tensordot(weights, leave_one_out_products, 1)
    )


@cache
def _gauss_legendre_quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2
