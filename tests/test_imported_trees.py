"""Tests for imported ensembles: tree traversal, feature contributions, refitting and the broadcast size limit."""

import math
from itertools import permutations

import numpy as np
import pytest

from farerank import settings
from farerank.learning.imported import ImportedEnsemble
from farerank.queries import imported, imported_sql
from farerank.sources.tables import Tables
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df_with_ids,
    session_settings,
    values,
)

NODES_SCHEMA = "fold int, tree_no int, node_no int, feature string, threshold double, missing_left boolean, leaf_value double"


def test_scoring_handles_thresholds_missing_values_and_missing_nodes(spark):
    nodes = create_df_with_ids(
        spark,
        NODES_SCHEMA,
        (1, 1, 1, "taxes", 10.0, False, 99.0),
        (1, 1, 2, None, None, None, 2.0),
        (1, 1, 3, "taxes", 20.0, True, None),
        (1, 1, 6, None, None, None, 4.0),
        (2, 1, 1, None, None, None, 1.0),
    )
    offers = create_df_with_ids(
        spark,
        "ranker_id string, taxes double",
        *(("s", x) for x in (10.0, 15.0, 25.0, -float("inf"))),
    )
    assert values(ImportedEnsemble.of(nodes, offers).score(offers), "score") == [
        1.5,
        2.5,
        0.5,
        2.5,
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (imported.score_with_imported_trees, imported_sql.IMPORTED_SCORES),
        (imported.imported_tree_curve, imported_sql.LEARNING_CURVE),
    ],
    ids=["scores", "curve"],
)
def test_ensemble_over_broadcast_limit_is_applied_in_chunks(
    spark, odd_data, query, sql
):
    with session_settings(spark, {settings.MAX_BROADCAST_BYTES: 20_000}):
        assert_matches_sql(query(spark, odd_data), sql, odd_data)


def test_learning_curve_applies_early_stopping(spark, tiny_data):
    tables = Tables(spark, tiny_data)
    curve = ImportedEnsemble.of(tables.tree_nodes, tables.train_offers).learning_curve(
        tables.train_offers, patience=3
    )
    assert values(curve, "is_best", by="tree_no")[-4:] == [True, False, False, False]


def is_finite_number(value):
    return type(value) in (int, float) and math.isfinite(value)


def get_next_node(tree, node, offer):
    split = tree[node]
    value = offer.get(split["feature"])
    is_comparable = is_finite_number(value) and is_finite_number(split["threshold"])
    return 2 * node + (
        not (value <= split["threshold"] if is_comparable else split["missing_left"])
    )


def get_decision_path(tree, offer):
    path = [1]
    while tree.get(path[-1], {}).get("feature") is not None:
        path.append(get_next_node(tree, path[-1], offer))
    return path


def load_trees_and_offers(spark, data_dir):
    tables, trees = Tables(spark, data_dir), {}
    for node in tables.tree_nodes.orderBy("fold", "tree_no").collect():
        trees.setdefault((node.fold, node.tree_no), {})[node.node_no] = node.asDict()
    return trees, *(
        [row.asDict() for row in df.collect()]
        for df in (tables.train_offers, tables.scoring_offers)
    )


@pytest.fixture(scope="module")
def few_trees(tmp_path_factory):
    tables = generate_edge_case_tables()
    feature_mapping = {
        "Id": "totalPrice",
        "TOTALPRICE": "taxes",
        "sex": "selected",
        "searchRoute": "",
    }
    nodes = [node for node in tables["tree_nodes"] if node["tree_no"] < 24]
    for node in nodes:
        node["feature"] = (feature_mapping | {"absent": "taxes"}).get(
            node.get("feature"), node.get("feature")
        )
    reduced_tables = {
        "tree_nodes": nodes,
        "scoring_offers": tables["scoring_offers"][:12],
    }
    return write_tables(tmp_path_factory.mktemp("few-trees"), tables | reduced_tables)


@pytest.mark.parametrize("broadcast_limit", [2**20, 4000])
def test_contributions_match_brute_force_shapley_values(
    spark, few_trees, broadcast_limit
):
    trees, train_offers, scoring_offers = load_trees_and_offers(spark, few_trees)
    node_visits = {
        key: [node for offer in train_offers for node in get_decision_path(tree, offer)]
        for key, tree in trees.items()
    }
    features = {
        node["feature"] for tree in trees.values() for node in tree.values()
    } - {None}

    def compute_expected_value(key, offer, subset, node=1):
        tree = trees[key]
        count_visits = node_visits[key].count
        if tree.get(node, {}).get("feature") is None:
            return (
                value
                if is_finite_number(value := tree.get(node, {}).get("leaf_value"))
                else 0
            )
        if tree[node]["feature"] in subset:
            return compute_expected_value(
                key, offer, subset, get_next_node(tree, node, offer)
            )
        weights = {
            child: (
                count_visits(child) / count_visits(node) if count_visits(node) else 0.5
            )
            for child in (2 * node, 2 * node + 1)
        }
        return sum(
            weight * compute_expected_value(key, offer, subset, child)
            for child, weight in weights.items()
        )

    expected_rows = []
    orderings = list(permutations(features))
    subsets = {
        frozenset(ordering[:n])
        for ordering in orderings
        for n in range(len(features) + 1)
    }
    for offer in scoring_offers:
        subset_scores = {
            subset: sum(compute_expected_value(key, offer, subset) for key in trees) / 3
            for subset in subsets
        }
        for name in features:
            preceding_subsets = [
                frozenset(ordering[: ordering.index(name)]) for ordering in orderings
            ]
            contribution = np.mean(
                [
                    subset_scores[subset | {name}] - subset_scores[subset]
                    for subset in preceding_subsets
                ]
            )
            expected_rows.append(
                (offer["Id"], name, float(contribution), subset_scores[frozenset()])
            )
    with session_settings(spark, {settings.MAX_BROADCAST_BYTES: broadcast_limit}):
        assert_same_rows(
            imported.explain_scores(spark, few_trees).collect(), expected_rows
        )


def test_contributions_plus_base_score_equal_score(spark, tiny_data):
    contribution_sums = (
        imported.explain_scores(spark, tiny_data)
        .groupBy("Id", "base_score")
        .sum("contribution")
        .collect()
    )
    scores = (
        imported.score_with_imported_trees(spark, tiny_data)
        .select("Id", "score")
        .collect()
    )
    assert_same_rows(
        [
            (offer_id, base_score + total)
            for offer_id, base_score, total in contribution_sums
        ],
        scores,
    )


def test_explain_and_refit_handle_empty_inputs(spark, empty_data, tmp_path):
    assert imported.explain_scores(spark, empty_data).collect() == []
    trees_only_dir = write_tables(
        tmp_path, {"tree_nodes": generate_edge_case_tables()["tree_nodes"][:20]}
    )
    assert {
        row[-2:]
        for row in imported.refit_imported_trees(spark, trees_only_dir).collect()
    } == {(0, 0.0)}
