"""Tests for the correlation matrix and for pruning low-variance or highly correlated columns."""

import itertools
import statistics

import numpy as np
import pytest

from farerank.operators import pruning
from farerank.operators.correlation import compute_correlation_matrix
from farerank.queries.statistics import prune_low_variance
from farerank.sources.tables import Tables
from tests.support import assert_same_rows, create_df_with_ids, session_settings, values


def create_df_from_columns(spark, **columns):
    return create_df_with_ids(
        spark, ", ".join(f"{name} double" for name in columns), *zip(*columns.values())
    )


def test_correlation_matrix_matches_pairwise_reference(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    rare_mask = rng.random(400) < 0.1
    columns = {
        "plain": base,
        "gaps": np.where(rng.random(400) < 0.5, np.nan, base + rng.normal(size=400)),
        "far_from_zero": 1e9 + np.round(8 * base) / 8,
        "rare": np.where(rare_mask, rng.normal(size=400), np.inf),
        "constant_where_rare": np.where(rare_mask, 0.1, 1e6 * base),
        "tiny_where_rare": np.where(rare_mask, 1e-3 * base, 1e7),
        "constant": np.full(400, 0.1),
        "single": np.where(np.arange(400) == 7, 1.0, np.nan),
        "empty": np.full(400, np.nan),
    }
    expected = []
    for (name_a, a), (name_b, b) in itertools.combinations(columns.items(), 2):
        both_finite = np.isfinite(a) & np.isfinite(b)
        is_defined = len(set(a[both_finite])) > 1 and len(set(b[both_finite])) > 1
        correlation = (
            abs(
                statistics.correlation(a[both_finite].tolist(), b[both_finite].tolist())
            )
            if is_defined
            else None
        )
        expected.append((name_a, name_b, int(both_finite.sum()), correlation))

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 32}):
        actual = compute_correlation_matrix(
            create_df_from_columns(spark, **columns).repartition(3), list(columns)
        ).collect()
    assert_same_rows(actual, expected, tolerance=1e-6)


def test_constant_and_correlated_features_are_dropped(spark):
    columns = {
        "single": [1, 1, 1, 1],
        "empty": [None] * 4,
        "gappy": [1, None, 1, 1],
        "first": [1, 2, 3, 4],
        "double": [2, 4, 6, 8],
        "other": [1, 2, 1, 2],
        "huge": [1, 1e300, 3, 1],
        "huge_single": [1e300] * 4,
    }
    df = create_df_from_columns(spark, **columns)
    pruner = pruning.clean_features(df, list(columns))
    expected_statuses = [
        "low_var",
        "low_var",
        "kept",
        "kept",
        "high_corr",
        "kept",
        "kept",
        "low_var",
    ]
    assert dict(pruner.report.collect()) == dict(zip(columns, expected_statuses))
    assert pruner.transform(df.drop("double")).columns == [
        "Id",
        "gappy",
        "first",
        "other",
        "huge",
    ]


def test_pruning_thresholds_are_configurable(spark):
    df = create_df_from_columns(
        spark, two=[1, 2, 1, 2], first=[1, 2, 3, 4], loose=[1, 3, 2, 4]
    )
    pruner = pruning.clean_features(df, ["two", "first", "loose"], 2, 0.4)
    assert dict(pruner.report.collect()) == {
        "two": "low_var",
        "first": "kept",
        "loose": "high_corr",
    }


def test_column_correlated_with_dropped_column_is_also_dropped(spark):
    df = create_df_from_columns(
        spark, a=[1, 0, -1, 0], b=[1, 1, -1, -1], c=[0, 1, 0, -1]
    )
    report = pruning.prune_correlated(df, ["a", "b", "c"], threshold=0.7).report
    assert values(report, "dropped", "dropped_for", by="column_name") == [
        (False, None),
        (True, "a"),
        (True, "b"),
    ]


@pytest.mark.parametrize(
    ("taxes", "threshold", "dropped"),
    [
        ([10, 20, 30], 0.95, ("taxes",)),
        ([30, 20, 10], 0.95, ("taxes",)),
        ([10, 20, 30], 1.0, ()),
        ([0.1] * 3, 0.0, ()),
    ],
)
def test_taxes_column_is_dropped_only_above_correlation_threshold(
    spark, taxes, threshold, dropped
):
    df = create_df_from_columns(spark, taxes=taxes, price_from_median=[10, 20, 30])
    assert pruning.prune_taxes(df, threshold).dropped == dropped


def test_train_and_scoring_outputs_exclude_dropped_columns(spark, odd_data, tmp_path):
    report = prune_low_variance(spark, odd_data, str(tmp_path))
    dropped_columns = values(report.filter("dropped"), "column_name", by="column_name")
    assert dropped_columns == ["pricingInfo_passengerCount"]
    for name in ("train_offers", "scoring_offers"):
        source_df, output_df = (
            Tables(spark, data_dir).read(name) for data_dir in (odd_data, str(tmp_path))
        )
        assert (output_df.columns, output_df.count()) == (
            source_df.drop(*dropped_columns).columns,
            source_df.count(),
        )
