"""Tests for the output schemas, invariants and model quality of the built-in training jobs."""

from collections import Counter
from dataclasses import replace
from statistics import fmean

import pytest

from farerank import columns as c
from farerank.queries import categories, evaluation, training
from farerank.sources.tables import Tables
from tests import brute_force

SHORT_RUN_CONFIG = replace(training.QUICK_RUN_PARAMS, tree_limit=3)
OFFER_SCHEMA = "Id bigint, ranker_id string"
FOLD_NAMES = [f"fold_{fold}" for fold in range(1, 6)]


def get_schema_ddl(df):
    return ", ".join(map(" ".join, df.dtypes))


def assert_ranked_by_score(offers, rank_col):
    scores = {offer[c.ID]: offer[c.SCORE] for offer in offers}
    for search in brute_force.group_by_search(offers):
        assert [
            offer[rank_col] for offer in brute_force.sort_by_score(search, scores)
        ] == list(range(1, len(search) + 1))


@pytest.fixture(scope="module")
def baseline(spark, small_data):
    return evaluation.cheapest_first_hit_rate(spark, small_data).first()


@pytest.fixture(scope="module")
def kept_features(spark, small_data):
    return {
        row.feature
        for row in training.clean_features(spark, small_data).collect()
        if row.verdict == "kept"
    }


@pytest.fixture(scope="module")
def out_of_fold(spark, small_data):
    scored_df = training.out_of_fold_scores(spark, small_data, SHORT_RUN_CONFIG)
    assert (
        get_schema_ddl(scored_df)
        == f"{OFFER_SCHEMA}, selected bigint, fold int, score double, predicted_rank int"
    )
    return [row.asDict() for row in scored_df.collect()]


@pytest.fixture(scope="module")
def fold_counts(out_of_fold):
    """Return (n_offers, n_eligible, n_hits, hit_rate) for each fold, computed from the out-of-fold scores."""
    counts = []
    scores = {offer[c.ID]: offer[c.SCORE] for offer in out_of_fold}
    for fold in range(1, 6):
        offers = [offer for offer in out_of_fold if offer[c.FOLD] == fold]
        n_eligible = sum(
            len(search) > 10 for search in brute_force.group_by_search(offers)
        )
        n_hits = brute_force.count_hits(offers, scores)
        counts.append((len(offers), n_eligible, n_hits, n_hits / n_eligible))
    return counts


def test_out_of_fold_scores(spark, small_data, out_of_fold, fold_counts, baseline):
    input_rows = (
        Tables(spark, small_data)
        .train_offers.select(c.ID, c.SEARCH_ID, c.LABEL)
        .collect()
    )
    assert sorted(
        (offer[c.ID], offer[c.SEARCH_ID], offer[c.LABEL]) for offer in out_of_fold
    ) == sorted(input_rows)
    searches, (fold_sizes, _, fold_hits, _) = brute_force.group_by_search(
        out_of_fold
    ), zip(*fold_counts)
    assert all(len({offer[c.FOLD] for offer in search}) == 1 for search in searches)
    assert max(fold_sizes) - min(fold_sizes) <= max(map(len, searches))
    assert_ranked_by_score(out_of_fold, c.RANK)
    assert sum(fold_hits) > baseline.n_hits


def test_resume_training_matches_uninterrupted_run(spark, small_data, fold_counts):
    report_df = training.resume_training(spark, small_data, params=SHORT_RUN_CONFIG)
    counts_ddl = "n_offers bigint, n_eligible bigint, n_hits bigint"
    assert (
        get_schema_ddl(report_df)
        == f"fold int, reused boolean, {counts_ddl}, hit_rate double"
    )
    assert sorted(report_df.collect()) == [
        (fold, fold <= 2, *counts) for fold, counts in enumerate(fold_counts, start=1)
    ]


def test_tune_ranker(spark, small_data, fold_counts, baseline):
    tuning_df = training.tune_ranker(spark, small_data, params=SHORT_RUN_CONFIG)
    assert tuning_df.columns == [
        "max_depth",
        "min_leaf_rows",
        "n_eligible",
        *FOLD_NAMES,
        "mean_hit_rate",
        "is_best",
    ]
    rows_by_params = {row[:2]: row for row in tuning_df.collect()}
    assert set(rows_by_params) == {(4, 25), (4, 100), (8, 25), (8, 100)}
    assert [rows_by_params[8, 25][fold] for fold in FOLD_NAMES] == [
        hit_rate for *_, hit_rate in fold_counts
    ]
    (best,) = (row for row in rows_by_params.values() if row.is_best)
    assert best.n_eligible == baseline.n_eligible >= 100
    assert (
        best.mean_hit_rate
        == max(row.mean_hit_rate for row in rows_by_params.values())
        > baseline.hit_rate
    )


def test_feature_importance(spark, small_data, kept_features):
    importance_df = training.feature_importance(spark, small_data, SHORT_RUN_CONFIG)
    assert importance_df.columns == [
        "feature",
        *FOLD_NAMES,
        "average",
        "importance_rank",
    ]
    rows = sorted(importance_df.collect(), key=lambda row: (-row.average, row.feature))
    assert sorted(row.feature for row in rows) == sorted(kept_features)
    assert [row.importance_rank for row in rows] == list(range(1, len(rows) + 1))
    assert all(
        min(row[1:6]) >= 0 and row.average == pytest.approx(fmean(row[1:6]))
        for row in rows
    )
    assert rows[0].average > 1 > rows[-1].average == 0


def test_eliminate_features(spark, small_data, kept_features, fold_counts):
    rows = training.eliminate_features(spark, small_data, SHORT_RUN_CONFIG).collect()
    assert sorted(row.feature for row in rows) == sorted(kept_features)
    assert {row.full_hit_rate for row in rows} == {
        fmean(hit_rate for *_, hit_rate in fold_counts)
    }
    removed_per_step = Counter(
        (row.step, row.n_features_left) for row in rows if row.step
    )
    n_remaining = len(rows)
    for (_, n_features_left), n_removed in sorted(removed_per_step.items()):
        assert n_features_left == n_remaining // 2 == n_remaining - n_removed
        n_remaining = n_features_left
    assert 0 < sum(row.dropped for row in rows) < len(rows)
    assert all(
        row.hit_rate_without > row.full_hit_rate - 0.03 for row in rows if row.dropped
    )


def test_backtest_beats_cheapest_first(spark, small_data):
    _, _, n_eligible, cheapest_hits, model_hits = zip(
        *training.backtest_ranker(spark, small_data, SHORT_RUN_CONFIG).collect()
    )
    assert sum(n_eligible) >= 100
    assert sum(model_hits) > sum(cheapest_hits)


def test_rank_with_own_features_shares_vocabulary_between_train_and_scoring(
    spark, odd_data, tmp_path
):
    ranked_df = training.rank_with_own_features(
        spark, odd_data, str(tmp_path), SHORT_RUN_CONFIG
    )
    added_cols_ddl = (
        f"{c.AIRCRAFT} double, fareFamily double, n_features int, n_categorical int"
    )
    assert (
        get_schema_ddl(ranked_df)
        == f"{OFFER_SCHEMA}, {added_cols_ddl}, score double, selected int"
    )
    offers = [row.asDict() for row in ranked_df.collect()]
    assert_ranked_by_score(offers, c.LABEL)
    assert {offer["n_categorical"] for offer in offers} == {1}

    tables = Tables(spark, odd_data)
    fare_families = dict(tables.scoring_offers.select(c.ID, c.FARE_FAMILY).collect())
    vocabulary_df = categories.category_vocabulary(spark, odd_data).filter(
        "column_name = 'fareFamily'"
    )
    codes = dict(vocabulary_df.select("value", "code").collect()) | {None: -1}
    assert (
        "new" in fare_families.values()
        and tables.train_offers.filter("fareFamily = 'new'").isEmpty()
    )
    assert {offer[c.ID]: offer[c.FARE_FAMILY] for offer in offers} == {
        i: codes[family] for i, family in fare_families.items()
    }
    written_rows = spark.read.parquet(f"{tmp_path}/ranking.parquet").collect()
    assert sorted(written_rows) == sorted(
        (offer[c.ID], offer[c.SEARCH_ID], offer[c.LABEL]) for offer in offers
    )
