"""Test each LambdaRank gradient computation strategy against the brute-force sum over all pairs."""

import random

import numpy as np
import pytest

from farerank import settings
from farerank.learning import gradients
from farerank.operators import skew
from tests import brute_force
from tests.support import create_df_with_ids, session_settings


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(11)
    search_ids = (
        ["crowded"] * 700
        + ["unanimous"] * 40
        + [f"s{rng.randrange(20)}" for _ in range(200)]
    )
    scores = [
        rng.choice([0.0, 1.0, -1e30, rng.gauss(0, 1e4), *[rng.gauss()] * 3])
        for _ in search_ids
    ]
    rows = [
        (search_id, int(search_id == "unanimous" or rng.random() < 0.4), score)
        for search_id, score in zip(search_ids, scores)
    ]
    return create_df_with_ids(
        spark, "ranker_id string, selected bigint, score double", *rows
    )


@pytest.mark.parametrize(
    ("max_listed", "max_chosen", "max_group_rows"),
    [(100, 1000, 1000), (100, 32, 1000), (2, 1, 100)],
    ids=[
        "pair by pair",
        "by series where crowded",
        "in bands, with more crowded searches than are listed",
    ],
)
def test_gradients_match_brute_force(
    spark, scored, monkeypatch, max_listed, max_chosen, max_group_rows
):
    def compute_pairwise_with_limit_check(offers_df):
        assert (
            offers_df.filter("is_chosen")
            .groupBy("ranker_id")
            .count()
            .filter(f"count > {max_chosen}")
            .isEmpty()
        )
        return original_pairwise(offers_df)

    original_pairwise = gradients._pair_by_pair
    monkeypatch.setattr(gradients, "_pair_by_pair", compute_pairwise_with_limit_check)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    monkeypatch.setattr(gradients, "MAX_CHOSEN", max_chosen)
    with session_settings(spark, {settings.MAX_GROUP_ROWS: max_group_rows}):
        actual = sorted(gradients.compute_lambdarank_gradients(scored).collect())
    offers = [row.asDict() for row in scored.collect()]
    expected = brute_force.compute_lambda_gradients(
        offers, {offer["Id"]: offer["score"] for offer in offers}
    )
    assert [row.Id for row in actual] == list(expected)
    np.testing.assert_allclose(
        [row[2:] for row in actual], list(expected.values()), rtol=1e-10, atol=1e-14
    )
