"""Tests that the pairwise linear ranker converges to the minimum of its loss."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farerank import settings
from farerank.learning import linear
from farerank.learning.linear import (
    LINEAR_FEATURES,
    LinearRanker,
    build_linear_features,
)
from farerank.learning.ml import HitRateEvaluator
from farerank.queries import evaluation, training
from farerank.sources.tables import Tables
from tests import brute_force
from tests.support import session_settings


def compute_pairwise_feature_diffs(features_df):
    searches = brute_force.group_by_search(
        row.asDict() for row in features_df.collect()
    )
    pairs = (pair for search in searches for pair in brute_force.generate_pairs(search))
    return np.array(
        [
            [positive[name] - negative[name] for name in LINEAR_FEATURES]
            for positive, negative in pairs
        ]
    )


@pytest.mark.parametrize(
    ("tile_side", "max_chosen"),
    [(1024, 1000), (4, 1000), (1024, 1)],
    ids=["whole", "tiled", "stand-ins"],
)
def test_gradient_is_zero_at_fitted_weights(
    spark, odd_data, monkeypatch, tile_side, max_chosen
):
    monkeypatch.setattr(linear, "MAX_CHOSEN", max_chosen)
    features_df = build_linear_features(Tables(spark, odd_data).train_offers)
    with session_settings(spark, {settings.MAX_GROUP_ROWS: tile_side}):
        ranker = LinearRanker.fit(features_df, LINEAR_FEATURES)
    diffs = compute_pairwise_feature_diffs(features_df)
    weights = np.array(list(ranker.weights.values()))
    assert ranker.n_pairs == len(diffs)
    assert weights - diffs.T @ (1 / (1 + np.exp(diffs @ weights))) == pytest.approx(
        np.zeros(len(weights)), abs=1e-8
    )


def test_ranker_beats_cheapest_first_baseline_on_unseen_offers(
    spark, tiny_data, small_data
):
    ranker = LinearRanker.fit(
        build_linear_features(Tables(spark, tiny_data).train_offers), LINEAR_FEATURES
    )
    scored_df = ranker.transform(
        build_linear_features(Tables(spark, small_data).train_offers)
    )
    assert (
        HitRateEvaluator().evaluate(scored_df)
        > evaluation.cheapest_first_hit_rate(spark, small_data).first().hit_rate
    )


def test_weights_are_zero_without_training_pairs(spark, empty_data):
    rows = training.linear_ranker_weights(spark, empty_data).collect()
    assert list(map(tuple, rows)) == [(name, 0.0, 0) for name in LINEAR_FEATURES]


def test_feature_partition_sizes_are_bounded(spark, small_data):
    offers = Tables(spark, small_data).train_offers
    with session_settings(spark, {settings.MAX_GROUP_ROWS: 200}):
        features_df = build_linear_features(
            offers.withColumn("ranker_id", F.col("Id") % 2000)
        )
        partition_sizes = features_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == offers.count() and max(partition_sizes) < 1500
