"""Pearson correlation with pairwise deletion of missing values.

Spark's built-in ``corr`` fails on a constant column and needs one aggregate per pair; MLlib's propagates NaN. Here each
task computes the moments of every column pair in its partition with four matrix products, and Spark merges them.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farerank.functions.numbers import to_finite_double, safe_divide
from farerank.functions.vectors import to_matrix, assemble_vector
from farerank.operators.frames import create_local_dataframe
from farerank.session import ship_package

# A centred sum of squares below this fraction of the raw sum has lost too much precision to catastrophic cancellation.
CANCELLATION_LIMIT = 1e-4

_MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, ss_a double, ss_b double, sp double"


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], diagonal: bool = False
) -> DataFrame:
    """Return ``n_pairs`` and ``abs_correlation`` for each ``column_a`` and each ``column_b`` after it in ``columns``.

    The correlation is null if either column is constant over the rows where both are present. If ``diagonal`` is
    set, each column is also paired with itself.
    """
    spark = df.sparkSession
    if not columns:
        return create_local_dataframe(
            spark,
            [],
            "column_a string, column_b string, n_pairs bigint, abs_correlation double",
        )
    ship_package(spark)
    # Add an all-null row so that every pair gets a result, even if the input is empty.
    null_row_df = create_local_dataframe(
        spark, [([None] * len(columns),)], "numbers array<double>"
    )
    moments_df = (
        df.select(assemble_vector(columns))
        .union(null_row_df)
        .mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    )
    if not diagonal:
        moments_df = moments_df.filter(F.col("a") < F.col("b"))

    # Shift each pair's means by those of its largest partition, so that a constant column has exactly zero variance.
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    shifted_df = moments_df.withColumns(
        {
            mean: F.col(mean) - F.max_by(mean, n).over(pair_window)
            for mean in ("mean_a", "mean_b")
        }
    )

    def pool_comoment(within_col: str, mean_x: str, mean_y: str) -> Column:
        between = F.sum(n * F.col(mean_x) * F.col(mean_y))
        return (
            F.sum(within_col)
            + between
            - F.try_divide(
                F.sum(n * F.col(mean_x)) * F.sum(n * F.col(mean_y)), F.sum(n)
            )
        )

    sum_squares_a = pool_comoment("ss_a", "mean_a", "mean_a")
    sum_squares_b = pool_comoment("ss_b", "mean_b", "mean_b")
    # A non-constant column has a self-correlation of 1, even if its sum of squares overflows.
    is_nonconstant_diagonal = (F.col("a") == F.col("b")) & (sum_squares_a != 0)
    pearson = _pearson(
        pool_comoment("sp", "mean_a", "mean_b"), sum_squares_a, sum_squares_b
    )
    pairs_df = shifted_df.groupBy("a", "b").agg(
        F.sum(n).alias("n_pairs"),
        F.when(is_nonconstant_diagonal, 1.0)
        .otherwise(F.abs(pearson))
        .alias("abs_correlation"),
    )
    column_names = F.lit(list(columns))
    return pairs_df.select(
        *(F.get(column_names, side).alias(f"column_{side}") for side in "ab"),
        "n_pairs",
        "abs_correlation",
    )


def compute_pair_correlation(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return one row with ``n_pairs`` and the signed ``correlation``, which is null if either column is constant."""
    n_pairs = F.count_if(
        to_finite_double(col_a).isNotNull() & to_finite_double(col_b).isNotNull()
    )
    return df.agg(
        n_pairs.alias("n_pairs"), safe_corr(col_a, col_b).alias("correlation")
    )


def safe_corr(col_a: str, col_b: str) -> Column:
    """Return an aggregate expression for the signed correlation of two columns, or null if either is constant."""
    # Keep these expressions cheap: the aggregates below evaluate their arguments dozens of times per row.
    a = F.col(col_a).cast("double")
    b = F.col(col_b).cast("double")
    both_finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    x = F.when(both_finite, a)
    y = F.when(both_finite, b)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(both_vary, _pearson(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)))


def _pearson(
    sum_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    correlation = safe_divide(
        sum_products, F.sqrt(sum_squares_a) * F.sqrt(sum_squares_b)
    )
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes column i over the rows where both i and j are present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def merge(self, other: "_Moments") -> "_Moments":
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        other_weight = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        weighted_delta = delta * (self.n * other_weight)
        return _Moments(
            n,
            np.where(self.n == 0, other.mean, self.mean + delta * other_weight),
            self.squares + other.squares + weighted_delta * delta,
            self.products + other.products + weighted_delta * delta.T,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = None
    with np.errstate(over="ignore", invalid="ignore"):
        for batch in batches:
            batch_moments = _compute_batch_moments(to_matrix(batch[0]))
            moments = batch_moments if moments is None else moments.merge(batch_moments)
    if moments is not None:
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(moments.n)))
        n, mean, squares, products = moments
        arrays = [
            a,
            b,
            n[a, b].astype(np.int64),
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            arrays, names=["a", "b", "n", "mean_a", "mean_b", "ss_a", "ss_b", "sp"]
        )


def _compute_batch_moments(values: np.ndarray) -> _Moments:
    """Compute the pairwise moments of an array of shape (columns, rows) in which missing values are NaN."""
    is_present = ~np.isnan(values)
    shift = np.where(
        is_present.any(axis=1),
        values[np.arange(len(values)), is_present.argmax(axis=1)],
        0.0,
    )[:, None]
    shifted = np.where(is_present, values - shift, 0.0)
    weights = is_present.astype(np.float64)

    n = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = np.square(shifted) @ weights.T
    shifted_mean = sums / np.maximum(n, 1)
    moments = _Moments(
        n,
        shift + shifted_mean,
        raw_squares - sums * shifted_mean,
        shifted @ shifted.T - sums * shifted_mean.T,
    )

    # The subtraction above loses precision if column i is nearly constant where j is present. Recompute only those pairs.
    is_imprecise = moments.squares < CANCELLATION_LIMIT * raw_squares
    for i, j in np.argwhere(np.triu(is_imprecise | is_imprecise.T)):
        rows = np.flatnonzero(is_present[i] & is_present[j])
        pair = np.stack([values[i].take(rows), values[j].take(rows)])
        mean = pair[:, 0] + (pair - pair[:, :1]).mean(axis=1)
        centred = pair - mean[:, None]
        moments.mean[i, j], moments.mean[j, i] = mean
        moments.squares[i, j], moments.squares[j, i] = np.square(centred).sum(axis=1)
        moments.products[i, j] = moments.products[j, i] = centred[0] @ centred[1]
    return moments
