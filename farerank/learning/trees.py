"""Regression trees: batch scoring, and conversion to and from node table rows.

The root is node 1, and the children of node ``n`` are ``2n`` (left) and ``2n + 1`` (right).
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farerank.functions.vectors import to_matrix

ROOT_NODE = 1

NODE_SCHEMA = (
    "fold int, tree_no int, node_no int, feature string, threshold double, missing_left boolean, gain double, "
    "categories array<double>, leaf_value double"
)

# Feature values for a batch of offers, keyed by feature name. Missing values are NaN.
FeatureValues = Mapping[str, np.ndarray]


class Split(NamedTuple):
    """A split that sends values left if they are at most ``threshold`` or, if categorical, in ``categories``."""

    feature: str
    threshold: float | None
    missing_left: bool
    gain: float | None = None
    categories: Sequence[float] | None = None

    def goes_left(self, features: FeatureValues) -> np.ndarray | bool:
        """Return a mask of the offers that go left. With no threshold or categories, all follow ``missing_left``."""
        if self.threshold is None and self.categories is None:
            return self.missing_left
        values = features[self.feature]
        if self.categories is not None:
            return np.isin(values, self.categories) | (
                ~(values >= 0) & self.missing_left
            )
        # Comparisons with NaN are false, so negating the comparison sends missing values left.
        return (
            ~(values > self.threshold)
            if self.missing_left
            else values <= self.threshold
        )


@dataclass(frozen=True)
class Tree:
    """Splits and leaf values keyed by node number. A node missing from both is treated as a leaf with value 0."""

    splits: dict[int, Split] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    @property
    def n_bytes(self) -> int:
        """The serialised size of the tree in bytes, as sent to an executor."""
        return len(pickle.dumps(self))

    @property
    def ends(self) -> list[int]:
        """The terminal nodes reachable from the root, including those missing from ``leaves``."""
        nodes = [ROOT_NODE]
        for node in nodes:
            if node in self.splits:
                nodes += [2 * node, 2 * node + 1]
        return [node for node in nodes if node not in self.splits]

    def locate(self, features: FeatureValues, nodes: Iterable[int]) -> np.ndarray:
        """Return the index in ``nodes`` of each offer's terminal node, or -1 if that node is not in ``nodes``.

        A tree without splits returns a single scalar index for all offers.
        """
        node_to_index = {node: index for index, node in enumerate(nodes)}
        index_type = np.min_scalar_type(-len(node_to_index) - 1).type

        # Vectorised arithmetic on small integer types is several times faster than traversing the tree per offer.
        def evaluate_subtree(node: int) -> np.ndarray:
            if node not in self.splits:
                return index_type(node_to_index.get(node, -1))
            left = evaluate_subtree(2 * node)
            right = evaluate_subtree(2 * node + 1)
            return right + (left - right) * self.splits[node].goes_left(features)

        return evaluate_subtree(ROOT_NODE)

    def predict(self, features: FeatureValues) -> np.ndarray:
        """Return the leaf value for each offer."""
        return np.array([*self.leaves.values(), 0.0]).take(
            self.locate(features, self.leaves)
        )


def unpack_feature_values(names: Iterable[str], vectors: pa.ListArray) -> FeatureValues:
    """Unpack a batch of vectors built by ``assemble_vector(names)`` into one array per feature."""
    return dict(zip(names, to_matrix(vectors), strict=True))


def add_predictions(
    scores: np.ndarray, trees: Iterable[Tree], features: FeatureValues
) -> np.ndarray:
    """Add each tree's predictions to ``scores`` in place, in tree order, and return ``scores``."""
    for tree in trees:
        scores += tree.predict(features)
    return scores


def trees_to_node_rows(fold: int, trees: Iterable[Tree]) -> Iterator[tuple]:
    """Convert one model's trees to rows matching ``NODE_SCHEMA``."""
    for tree_no, tree in enumerate(trees, start=1):
        for node_no, split in tree.splits.items():
            yield fold, tree_no, node_no, *split, None
        for node_no, value in tree.leaves.items():
            yield fold, tree_no, node_no, *[None] * len(Split._fields), value


def trees_from_nodes(nodes: pa.Table) -> dict[tuple[int, int], Tree]:
    """Build trees from a node table, keyed and sorted by ``(tree_no, fold)``."""
    trees = defaultdict(Tree)
    for node in nodes.to_pylist():
        tree = trees[node["tree_no"], node["fold"]]
        if node["feature"] is None:
            tree.leaves[node["node_no"]] = node["leaf_value"] or 0.0
        else:
            tree.splits[node["node_no"]] = Split(
                node["feature"],
                node["threshold"],
                bool(node["missing_left"]),
                node.get("gain"),
                node.get("categories"),
            )
    return dict(sorted(trees.items()))
