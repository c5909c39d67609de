"""Refit an ensemble's leaf values on new offers while keeping its splits fixed.

Finding splits requires one pass over the offers per level of each tree, whereas refitting leaves requires one pass per
boosting round, shared by all folds. Trees can therefore be trained externally or on a sample, then refitted on the
full dataset.
"""

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.learning.binning import LAST_EDGE, Bins
from farerank.learning.blocks import Block, PackedOffers
from farerank.learning.imported import ImportedEnsemble
from farerank.learning.params import MAX_BINS, RankerParams
from farerank.learning.scoreboard import Scoreboard, Standings, Sums
from farerank.learning.trees import FeatureValues, Tree
from farerank.operators.frames import create_local_dataframe

_LEAF_KEYS = [c.FOLD, "tree_no", "node_no"]


def refit_leaves(
    nodes: DataFrame, offers: DataFrame, params: RankerParams
) -> DataFrame:
    """Return the node table with a refitted ``leaf_value`` and an ``n_offers`` count for each leaf.

    Each fold starts with a score of 0 on all labelled ``offers``. Trees are refitted in order, setting each leaf to the
    Newton step of the LambdaRank objective with the learning rate and L1/L2 regularisation in ``params``. Leaves that
    no offer reaches are set to 0.
    """
    ensemble = ImportedEnsemble.of(nodes, offers)
    values = _SplitValues.of(ensemble)
    packed_offers = PackedOffers.of(
        offers.withColumn(c.FOLD, F.lit(1)), values.features, values.encode
    )
    with closing(
        Scoreboard(packed_offers, values.decode, exact_sums=False)
    ) as scoreboard:
        rows = list(_iter_refitted_leaves(ensemble, values, scoreboard, params))
    leaves_df = create_local_dataframe(
        nodes.sparkSession,
        rows,
        "fold int, tree_no int, node_no int, n_offers bigint, _value double",
    )
    refitted_df = nodes.join(leaves_df, _LEAF_KEYS, "left").withColumn(
        "leaf_value", F.coalesce("_value", "leaf_value")
    )
    return refitted_df.select(*nodes.columns, "n_offers")


@dataclass(frozen=True)
class _SplitValues:
    """Encodes each feature with just enough precision to evaluate the ensemble's splits.

    Attributes:
        bins: The features stored as bin indices, using the split thresholds as bin edges.
        exact: The features stored as raw values because they have too many thresholds for a one-byte bin index.
    """

    bins: Bins
    exact: tuple[str, ...]

    @classmethod
    def of(cls, ensemble: ImportedEnsemble) -> "_SplitValues":
        thresholds = F.collect_set("threshold")
        splits = ensemble.nodes.filter(F.col("feature").isin(list(ensemble.features)))
        threshold_rows = sorted(
            splits.groupBy("feature")
            .agg(F.when(F.size(thresholds) < MAX_BINS, thresholds))
            .collect()
        )
        edges = {
            name: np.union1d(cut_points, [LAST_EDGE])
            for name, cut_points in threshold_rows
            if cut_points is not None
        }
        return cls(
            Bins(edges, frozenset()),
            tuple(name for name in ensemble.features if name not in edges),
        )

    @property
    def features(self) -> list[str]:
        return [*self.bins.features, *self.exact]

    def encode(self, values: FeatureValues, n_rows: int) -> np.ndarray:
        raw_values = (
            np.array([values[name] for name in self.exact])
            .reshape(len(self.exact), n_rows)
            .T
        )
        return np.vstack(
            [
                self.bins.encode(values, n_rows),
                np.ascontiguousarray(raw_values).view(np.uint8).T,
            ]
        )

    def decode(self, encoded: np.ndarray) -> FeatureValues:
        """Decode features into the representation expected by trees converted with ``bins.on_numbers``."""
        raw_values = (
            np.ascontiguousarray(encoded[self.bins.n_bytes :].T)
            .view(np.float64)
            .T.copy()
        )
        return ChainMap(dict(zip(self.exact, raw_values)), self.bins.numbers(encoded))


def _iter_refitted_leaves(
    ensemble: ImportedEnsemble,
    values: _SplitValues,
    scoreboard: Scoreboard,
    params: RankerParams,
) -> Iterator[tuple]:
    pending_trees: dict[int, list[Tree]] = {}
    for part in ensemble.trees_in_parts():
        for tree_no, keys in groupby(part, lambda key: key[0]):
            trees = {
                fold: values.bins.on_numbers(part[tree_no, fold]) for _, fold in keys
            }
            trees_to_add = {
                fold: pending_trees.get(fold, []) for fold in {*pending_trees, *trees}
            }
            sums = scoreboard.advance(
                trees_to_add, partial(_aggregate_by_leaf, trees, values)
            )
            pending_trees = {fold: [] for fold in trees_to_add}
            for fold, tree in trees.items():
                gradient, hessian, n_offers = sums.get(
                    fold, np.zeros((3, len(tree.leaves)))
                )
                numerator = (
                    params.learning_rate
                    * np.sign(gradient)
                    * np.maximum(np.abs(gradient) - params.l1, 0)
                )
                denominator = hessian + params.l2
                leaf_values = np.divide(
                    numerator,
                    denominator,
                    out=np.zeros_like(numerator),
                    where=(numerator != 0) & (denominator > 0),
                )
                pending_trees[fold] = [
                    Tree(tree.splits, dict(zip(tree.leaves, leaf_values.tolist())))
                ]
                for node_no, count, leaf_value in zip(
                    tree.leaves, n_offers, leaf_values.tolist()
                ):
                    yield fold, tree_no, node_no, int(count), leaf_value


def _aggregate_by_leaf(
    trees: Mapping[int, Tree],
    values: _SplitValues,
    blocks: Iterable[tuple[Block, Standings]],
) -> Sums:
    """Return the gradient sum, hessian sum and offer count for each leaf of each fold's tree."""
    sums = {fold: np.zeros((3, len(tree.leaves))) for fold, tree in trees.items()}
    for block, fold_states in blocks:
        features = values.decode(block.features)
        for fold, tree in trees.items():
            leaf_indices = (
                np.broadcast_to(tree.locate(features, tree.leaves), len(block)).astype(
                    np.intp
                )
                + 1
            )
            weights = (*fold_states[fold].gradients, None)
            sums[fold] += [
                np.bincount(leaf_indices, weight, len(tree.leaves) + 1)[1:]
                for weight in weights
            ]
    return sums
