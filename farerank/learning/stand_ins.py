"""Chebyshev interpolation for summing a smooth function over all pairs in a hot-key search without enumerating them.

Almost every search has one chosen offer, and therefore one pair per non-chosen offer. A *hot-key* search has many
chosen offers, for example because unrelated searches share a key, so its pair count grows quadratically. Each pair's
contribution is a smooth function of its two scores, so polynomial interpolation can replace each offer with weights on
a few fixed nodes near its score, with an error no larger than floating-point rounding. All offers in the same unit
score interval are then aggregated onto the same nodes, and only those nodes need to be paired.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Interpolation nodes on the unit interval. Twelve Chebyshev nodes approximate the logistic function to about 1e-14.
CHEBYSHEV_NODES = ((1 + np.polynomial.chebyshev.chebpts1(12)) / 2).tolist()


def get_interval_start(score: Column) -> Column:
    """Return the integer lower bound of the score's unit interval. Unlike ``floor``, this works at any magnitude."""
    return F.rint(score - 0.5)


def get_interpolation_weights(score: Column, interval_start: Column) -> Column:
    """Return an array of each node's score (``point``) and Lagrange weight (``share``). The weights sum to 1."""
    distances = {node: score - interval_start - node for node in CHEBYSHEV_NODES}

    def build_weighted_node(node: float) -> Column:
        other_nodes = [other for other in CHEBYSHEV_NODES if other != node]
        weight = math.prod(distances[other] for other in other_nodes) / math.prod(
            node - other for other in other_nodes
        )
        return F.struct((interval_start + node).alias("point"), weight.alias("share"))

    return F.array(*map(build_weighted_node, CHEBYSHEV_NODES))
