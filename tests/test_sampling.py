"""Tests that sampling and fold assignment never split a search and are independent of partitioning and row order."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farerank import settings
from farerank.operators.sampling import assign_folds, sample_searches
from farerank.queries import loading
from tests.support import (
    create_df_with_ids,
    get_physical_plan,
    session_settings,
    values,
)


@pytest.fixture(scope="module")
def offers(spark):
    return create_df_with_ids(
        spark,
        "ranker_id bigint",
        *(search_id for search_id in range(100) for _ in range(1 + search_id % 9)),
    )


@pytest.mark.parametrize(
    ("fraction", "n_searches"), [(0, 0), (0.009, 0), (0.29, 29), (0.555, 55), (1, 100)]
)
def test_sample_contains_exact_fraction_of_complete_searches(
    offers, fraction, n_searches
):
    sample_df = sample_searches(offers, fraction)
    search_sizes = Counter(values(sample_df, "ranker_id"))
    assert len(search_sizes) == n_searches
    assert all(size == 1 + search_id % 9 for search_id, size in search_sizes.items())
    assert "Exchange" not in get_physical_plan(sample_df)


def test_sample_depends_only_on_seed(spark, offers):
    sampled_ids = values(sample_searches(offers, 0.5, seed=1), "Id")
    with session_settings(spark, {settings.MAX_GROUP_ROWS: 20}):
        assert (
            values(sample_searches(offers.repartition(3), 0.5, seed=1), "Id")
            == sampled_ids
        )
    assert values(sample_searches(offers, 0.5, seed=2), "Id") != sampled_ids


def test_rejects_out_of_range_fraction(offers):
    with pytest.raises(ValueError, match="fraction"):
        sample_searches(offers, 1.5)


def test_sampling_report_matches_sample(spark, odd_data):
    report = loading.sample_searches(spark, odd_data).filter("side = 'train'").collect()
    sample_df = sample_searches(
        spark.read.parquet(f"{odd_data}/train_offers.parquet"), 0.5
    )
    assert {row.ranker_id: row.n_kept for row in report if row.n_kept} == Counter(
        values(sample_df, "ranker_id")
    )
    assert {row.n_drawn for row in report} == {len(report) // 2}
    assert all(row.n_kept in (0, row.n_offers) for row in report)


@pytest.mark.parametrize("tables", ["tiny_data", "odd_data"])
def test_folds_are_balanced_and_grouped_by_search(spark, request, tables):
    rows = loading.group_kfold(spark, request.getfixturevalue(tables)).collect()
    search_sizes = Counter(row.ranker_id for row in rows)
    fold_sizes = Counter(row.fold for row in rows)
    assert len({(row.ranker_id, row.fold) for row in rows}) == len(search_sizes)
    assert all(row.n_offers == search_sizes[row.ranker_id] for row in rows)
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= max(
        search_sizes.values()
    )


def test_folds_are_independent_of_partitioning_and_query_plan(spark, offers):
    expected_folds = values(assign_folds(offers), "fold")
    with session_settings(
        spark, {settings.MAX_GROUP_ROWS: 20, settings.MAX_BROADCAST_BYTES: 0}
    ):
        assert (
            values(assign_folds(offers.orderBy(F.desc("Id")).repartition(3)), "fold")
            == expected_folds
        )
