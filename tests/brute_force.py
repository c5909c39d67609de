"""Brute-force reference implementations of the learning algorithms, operating on in-memory lists of offers."""

import itertools
import math
from collections import defaultdict

import numpy as np


def group_by_search(offers):
    searches = defaultdict(list)
    for offer in sorted(offers, key=lambda offer: offer["Id"]):
        searches[offer["ranker_id"]].append(offer)
    return list(searches.values())


def sort_by_score(search, scores):
    return sorted(search, key=lambda offer: (-scores[offer["Id"]], offer["Id"]))


def generate_pairs(search):
    positives = [offer for offer in search if offer["selected"] == 1]
    return itertools.product(
        positives, (offer for offer in search if offer["selected"] != 1)
    )


def count_hits(offers, scores):
    hits = 0
    for search in group_by_search(offers):
        selected_ids = [offer["Id"] for offer in search if offer["selected"] == 1]
        top_3_ids = [offer["Id"] for offer in sort_by_score(search, scores)[:3]]
        hits += len(search) > 10 and bool(selected_ids) and selected_ids[0] in top_3_ids
    return hits


def compute_lambda_gradients(offers, scores):
    """Return each offer's LambdaRank gradient and hessian, summed over all positive-negative pairs in its search."""
    gradients = {offer["Id"]: np.zeros(2) for offer in offers}
    for search in group_by_search(offers):
        discounts = [1 / math.log2(rank + 2) for rank in range(len(search))]
        discount_by_id = {
            offer["Id"]: discount
            for offer, discount in zip(sort_by_score(search, scores), discounts)
        }
        ideal_dcg = sum(discounts[: sum(offer["selected"] == 1 for offer in search)])
        for positive_id, negative_id in (
            (a["Id"], b["Id"]) for a, b in generate_pairs(search)
        ):
            delta_ndcg = (
                abs(discount_by_id[positive_id] - discount_by_id[negative_id])
                / ideal_dcg
            )
            inversion_prob = 1 / (
                1 + math.exp(min(scores[positive_id] - scores[negative_id], 700))
            )
            gradients[positive_id] += (
                delta_ndcg * inversion_prob * np.array([1, 1 - inversion_prob])
            )
            gradients[negative_id] += (
                delta_ndcg * inversion_prob * np.array([-1, 1 - inversion_prob])
            )
    return gradients


def fit_and_predict_tree(offers, features, categorical_features, gradients, params):
    """Grow a tree leaf-wise (best-first) with exhaustive split search, and return each offer's leaf value."""

    def compute_leaf_value_and_gain(rows):
        gradient, hessian = sum(gradients[offer["Id"]] for offer in rows)
        thresholded_gradient = math.copysign(
            max(abs(gradient) - params.l1, 0), gradient
        )
        return thresholded_gradient / (
            hessian + params.l2
        ), thresholded_gradient * thresholded_gradient / (hessian + params.l2)

    def find_best_split(rows, depth):
        best_split = (params.min_gain, None, None)
        for feature in features if depth < params.max_depth else ():
            distinct_values = sorted({offer[feature] for offer in rows} - {None})
            sizes = range(1, len(distinct_values) + 1)
            subsets = [distinct_values[:size] for size in sizes]
            if feature in categorical_features:
                subsets = [
                    subset
                    for size in sizes
                    for subset in itertools.combinations(distinct_values, size)
                ]
            for left_values in (
                {*subset, *missing} for subset in subsets for missing in ((), (None,))
            ):
                left = [offer for offer in rows if offer[feature] in left_values]
                right = [offer for offer in rows if offer[feature] not in left_values]
                if min(len(left), len(right)) >= params.min_leaf_rows:
                    gain = (
                        compute_leaf_value_and_gain(left)[1]
                        + compute_leaf_value_and_gain(right)[1]
                        - compute_leaf_value_and_gain(rows)[1]
                    )
                    best_split = max(
                        best_split, (gain, left, right), key=lambda split: split[0]
                    )
        return best_split

    leaves = [(offers, 0, find_best_split(offers, 0))]
    while len(leaves) < params.max_leaves:
        leaves.sort(key=lambda leaf: leaf[2][0])
        _, depth, (_, *children) = leaves[-1]
        if children[0] is None:
            break
        leaves[-1:] = [
            (rows, depth + 1, find_best_split(rows, depth + 1)) for rows in children
        ]
    return {
        offer["Id"]: params.learning_rate * compute_leaf_value_and_gain(rows)[0]
        for rows, _, _ in leaves
        for offer in rows
    }
