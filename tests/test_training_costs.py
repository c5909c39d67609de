"""Tests that training avoids redundant computation while producing the same rankers."""

import pickle
import random
import threading
from dataclasses import replace

import numpy as np
import pytest
from farerank.operators.search_features import (
    DURATION_FEATURE_SPEC,
    PRICE_FEATURE_SPEC,
    add_search_features,
)
from tests.support import create_df_with_ids, get_physical_plan, values

FEATURES = ("price", "hours", "miles", "brand")


@pytest.fixture(scope="module")
def matrix(spark):
    """Build synthetic searches of 12 offers whose labels favour low prices, short durations and brands 1 and 3."""
    rng, rows = random.Random(7), []
    for search_idx in range(50):
        offers = [
            (
                rng.uniform(1, 40),
                rng.randint(1, 20),
                rng.randint(1, 25),
                rng.choice([-1, 0, 1, 2, 3, None]),
            )
            for _ in range(12)
        ]
        selected_offer = min(
            offers, key=lambda offer: offer[0] + offer[1] - 15 * (offer[3] in (1, 3))
        )
        rows += [
            (f"s{search_idx}", int(offer is selected_offer), 1 + search_idx % 3, *offer)
            for offer in offers
        ]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    return create_df_with_ids(
        spark, f"ranker_id string, selected bigint, fold int, {feature_ddl}", *rows
    )


def test_price_and_duration_features_use_three_window_operators(spark):
    rows = [("s", 30.0, 60.0), ("s", 10.0, 90.0), ("s", None, 60.0), ("s", 10.0, None)]
    offers_df = create_df_with_ids(
        spark, "ranker_id string, totalPrice double, total_duration double", *rows
    )
    features_df = add_search_features(
        offers_df, PRICE_FEATURE_SPEC, DURATION_FEATURE_SPEC
    )
    assert get_physical_plan(features_df).count("Window [") == 3
    feature_cols = (
        "group_size",
        "price_rank",
        "price_pct_rank",
        "price_from_median",
        "duration_pct_rank",
    )
    assert values(features_df, *feature_cols, "duration_diff_from_min") == [
        (4, 3, 1.0, 20.0, 0.5, 0.0),
        (4, 1, 0.5, 0.0, 1.0, 30.0),
        (4, None, None, None, 0.5, 0.0),
        (4, 2, 0.5, 0.0, None, None),
    ]
