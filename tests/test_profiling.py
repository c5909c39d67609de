"""Tests that approximate statistics stay within their error bounds and that type narrowing preserves values."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from farerank.operators.schema import NarrowTypes
from farerank.queries import loading, statistics
from farerank.queries.sql_fragments import NUMERIC_FEATURES
from tests.support import create_df_with_ids, values

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["small_data", "odd_data", "empty_data"]
)


def is_known(value):
    return value is not None and (not isinstance(value, float) or math.isfinite(value))


def read_train_columns(data_dir):
    return pq.read_table(f"{data_dir}/train_offers.parquet").to_pydict()


def assert_is_quantile(estimate, observations, probability, error):
    observations = np.array(observations, float)
    assert estimate in observations
    assert (observations < estimate).sum() <= (probability + error) * len(
        observations
    ) + 1
    assert (observations <= estimate).sum() >= (probability - error) * len(
        observations
    ) - 1


@parametrize_datasets
def test_approx_cardinality_is_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = {
        name: list(filter(is_known, column))
        for name, column in read_train_columns(data_dir).items()
    }
    rows = statistics.approx_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(columns)
    for row in rows:
        exact_distinct = len(set(columns[row.column_name]))
        assert row.n_values == len(columns[row.column_name])
        assert abs(row.approx_distinct - exact_distinct) <= 0.03 * exact_distinct
        assert row.is_high_cardinality == (row.approx_distinct > 50)


@parametrize_datasets
def test_bin_edges_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = read_train_columns(data_dir)
    rows = statistics.feature_bins(spark, data_dir).collect()
    for name in NUMERIC_FEATURES:
        observations = list(filter(is_known, columns[name]))
        bin_edges = sorted(
            (row for row in rows if row.column_name == name), key=lambda row: row.cut_no
        )
        assert [(row.cut_no, row.n_values) for row in bin_edges] == [
            (n, len(observations)) for n in range(1, 31) if observations
        ]
        assert [row.cut_value for row in bin_edges] == sorted(
            row.cut_value for row in bin_edges
        )
        for row in bin_edges:
            assert_is_quantile(
                row.cut_value, observations, row.cut_no / 31, error=0.005
            )


@parametrize_datasets
def test_route_price_percentiles_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = read_train_columns(data_dir)
    prices_by_route = defaultdict(list)
    for route, price in zip(columns["searchRoute"], columns["totalPrice"]):
        if route is not None and is_known(price):
            prices_by_route[route].append(price)
    rows = statistics.approx_route_prices(spark, data_dir).collect()
    assert {row.searchRoute: row.n_prices for row in rows} == {
        route: len(prices) for route, prices in prices_by_route.items()
    }
    for row in rows:
        for percentile in (10, 50, 90):
            assert_is_quantile(
                row[f"p{percentile}"],
                prices_by_route[row.searchRoute],
                percentile / 100,
                error=0.01,
            )


def test_narrowing_requires_values_strictly_within_type_bounds(spark):
    df = create_df_with_ids(
        spark,
        "small bigint, edge bigint, wide bigint, empty bigint, real double, huge double, endless double",
        (126, 127, -(2**31), None, float("nan"), 1e39, float("inf")),
        (-127, 0, 0, None, 0.1, 0.0, 0.0),
    )
    narrowed_df = NarrowTypes.fit(df).transform(df)
    expected = ["tinyint", "smallint", "bigint", "bigint", "float", "double", "double"]
    assert [dtype for _, dtype in narrowed_df.dtypes[1:]] == expected


def test_narrowed_output_preserves_columns_and_values(spark, tiny_data, tmp_path):
    loading.narrow_numeric_types(spark, tiny_data, str(tmp_path / "narrow"))
    source_df = spark.read.parquet(f"{tiny_data}/train_offers.parquet")
    output_df = spark.read.parquet(str(tmp_path / "narrow"))
    lossless_columns = [name for name, dtype in source_df.dtypes if dtype != "double"]
    assert output_df.columns == source_df.columns
    assert values(output_df, *lossless_columns) == values(source_df, *lossless_columns)
    np.testing.assert_array_equal(
        *(
            np.array(values(df, "totalPrice"), np.float32)
            for df in (output_df, source_df)
        )
    )
