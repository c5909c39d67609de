"""Tests for HitRate@3 and ranking validation."""

import pytest

from farerank.learning.ml import HitRateEvaluator
from farerank.operators import metrics
from tests.support import create_df_with_ids, values

RANKED_OFFERS_SCHEMA = "ranker_id string, selected bigint, predicted_rank bigint"


def make_search_rows(search_id, n_offers, *selected_ranks):
    """Build the offer rows of one search in descending rank order, so that worse ranks get lower Ids."""
    return [
        (search_id, int(rank in selected_ranks), rank)
        for rank in range(n_offers, 0, -1)
    ]


CASES = {
    "one hit and one miss": (
        make_search_rows("a", 11, 2) + make_search_rows("b", 11, 5),
        0.5,
    ),
    "ten offers are too few": (make_search_rows("a", 10, 1), 0.0),
    "no choice is a miss": (
        make_search_rows("a", 11) + make_search_rows("b", 11, 3),
        0.5,
    ),
    "the chosen offer with the lowest Id counts": (
        make_search_rows("a", 11, 1, 4),
        0.0,
    ),
    "offers without a search are left out": (
        make_search_rows(None, 11, 9) + make_search_rows("b", 12, 1),
        1.0,
    ),
}


@pytest.mark.parametrize(("rows", "expected"), CASES.values(), ids=CASES)
def test_hit_rate_from_ranks_and_from_scores(spark, rows, expected):
    ranked_df = create_df_with_ids(spark, RANKED_OFFERS_SCHEMA, *rows)
    assert (
        metrics.hit_rate(metrics.compute_outcomes_from_ranks(ranked_df))
        .first()
        .hit_rate
        == expected
    )
    assert (
        HitRateEvaluator(scoreCol="merit").evaluate(
            ranked_df.selectExpr("*", "-predicted_rank AS merit")
        )
        == expected
    )


def test_hit_rate_from_ranks_does_not_require_id_column(spark):
    ranked_df = create_df_with_ids(
        spark,
        RANKED_OFFERS_SCHEMA,
        *make_search_rows("a", 11, 2),
        *make_search_rows("b", 11, 5)
    ).drop("Id")
    assert tuple(
        metrics.hit_rate(metrics.compute_outcomes_from_ranks(ranked_df)).first()
    ) == (2, 2, 1, 0.5)


def test_evaluator_requires_search_id_column(spark):
    with pytest.raises(ValueError, match="ranker_id"):
        HitRateEvaluator().evaluate(
            create_df_with_ids(spark, "selected bigint, score double", (1, 0.5))
        )
