"""Jobs that profile the offer tables and prune features based on column statistics.

If ``output_dir`` is given, a pruning job also writes both offer tables there without the dropped columns.
"""

from pyspark.sql import DataFrame, SparkSession

from farerank import columns as c
from farerank.operators import correlation, profiling, pruning
from farerank.operators.frames import get_numeric_columns
from farerank.operators.search_features import PRICE_FEATURE_SPEC, add_search_features
from farerank.queries.inputs import open_tables
from farerank.sources.tables import Tables


def prune_low_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each training column's distinct count and whether it is dropped as constant."""
    tables = open_tables(spark, data_dir)
    train_df = tables.train_offers
    return _apply_pruning(
        pruning.prune_low_variance(
            train_df, train_df.drop(c.ID, c.SEARCH_ID, c.LABEL).columns
        ),
        tables,
        output_dir,
    )


def prune_correlated_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether ``taxes`` is dropped for being highly correlated with ``price_from_median``."""
    tables = open_tables(spark, data_dir)
    prices_df = tables.train_offers.select(c.ID, c.SEARCH_ID, c.PRICE, c.TAXES)
    return _apply_pruning(
        pruning.prune_taxes(add_search_features(prices_df, PRICE_FEATURE_SPEC)),
        tables,
        output_dir,
    )


def prune_correlated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which numeric columns are dropped for high correlation, and the earlier column each correlates with."""
    tables = open_tables(spark, data_dir)
    train_df = tables.train_offers
    return _apply_pruning(
        pruning.prune_correlated(
            train_df, get_numeric_columns(train_df, excluding=c.IDENTIFIERS)
        ),
        tables,
        output_dir,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of each pair of numeric training columns, using pairwise-complete rows."""
    train_df = open_tables(spark, data_dir).train_offers
    return correlation.compute_correlation_matrix(
        train_df, get_numeric_columns(train_df, excluding=c.IDENTIFIERS)
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's null rate, mean and standard deviation between training and scoring."""
    tables = open_tables(spark, data_dir)
    return profiling.compute_numeric_drift(tables.train_offers, tables.scoring_offers)


def feature_bins(spark: SparkSession, data_dir: str, n_bins: int = 31) -> DataFrame:
    """Compute approximate cut points that split each numeric training column into equal-frequency bins."""
    train_df = open_tables(spark, data_dir).train_offers
    return profiling.compute_quantile_cuts(
        train_df, get_numeric_columns(train_df, excluding=c.IDENTIFIERS), n_bins
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each training column."""
    return profiling.estimate_cardinality(open_tables(spark, data_dir).train_offers)


def approx_route_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper price quantiles for each route."""
    return profiling.estimate_route_price_quantiles(
        open_tables(spark, data_dir).train_offers
    )


def _apply_pruning(
    result: pruning.PruningResult, tables: Tables, output_dir: str | None
) -> DataFrame:
    if output_dir:
        tables.write_offers(output_dir, result.transform)
    return result.report
