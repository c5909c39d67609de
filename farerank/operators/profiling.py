"""Per-column statistics. Each function profiles all its columns in a single pass and returns one row per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, IntegralType

from farerank import columns as c
from farerank.functions.numbers import to_finite_double
from farerank.operators.frames import (
    SCORING,
    TRAIN,
    select_as_doubles,
    alias_columns,
    nullify_non_finite,
    get_numeric_columns,
)

COLUMN_NAME = "column_name"

# Columns with more distinct values than this are too high-cardinality to be treated as categorical.
HIGH_CARDINALITY = 50

# HyperLogLog sketches use 2 ** SKETCH_BITS buckets, for a standard error below 1%.
SKETCH_BITS = 15

# KLL quantile sketches keep this many values per level, for a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Sketches are pre-aggregated into this many shards, so that no single task has to merge every task's sketches.
SKETCH_SHARDS = 512


def profile_columns(
    df: DataFrame,
    names: Sequence[str],
    build_stats: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with ``column_name`` and the aggregates defined by ``build_stats(name)``."""
    if not names:
        raise ValueError("There are no columns to profile")
    structs = [
        F.struct(F.lit(name).alias(COLUMN_NAME), *alias_columns(build_stats(name)))
        for name in names
    ]
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def count_distinct_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the exact ``n_distinct`` of each column, counting null as a distinct value."""
    data_types = {field.name: field.dataType for field in df.schema}

    def build_struct(position: int, name: str) -> Column:
        typed_values = {
            "bigint": F.lit(None),
            "double": F.lit(None),
            "string": F.lit(None),
        }
        typed_values[_get_common_type(data_types[name])] = F.col(name)
        return F.struct(
            F.lit(position).alias("_position"),
            *(v.cast(dtype).alias(dtype) for dtype, v in typed_values.items()),
        )

    unpivoted_df = nullify_non_finite(df).select(
        F.inline(F.array(*(build_struct(*entry) for entry in enumerate(names))))
    )
    counts_df = unpivoted_df.distinct().groupBy("_position").count()

    def build_stats(name: str) -> dict[str, Column]:
        column_count = F.when(F.col("_position") == names.index(name), F.col("count"))
        return {"n_distinct": F.coalesce(F.sum(column_count), F.lit(0))}

    return profile_columns(counts_df, names, build_stats)


def estimate_cardinality(df: DataFrame, threshold: int = HIGH_CARDINALITY) -> DataFrame:
    """Compute each column's non-missing count and approximate distinct count, without shuffling its values."""

    def build_sketch(name: str) -> Column:
        return F.struct(
            F.count(name).alias("n"),
            F.hll_sketch_agg(name, SKETCH_BITS).alias("sketch"),
        ).alias(name)

    def merge_sketches(name: str) -> dict[str, Column]:
        estimate = F.hll_sketch_estimate(F.hll_union_agg(F.col(name)["sketch"]))
        return {
            "n_values": F.coalesce(F.sum(F.col(name)["n"]), F.lit(0)),
            "approx_distinct": estimate,
        }

    # Hash first so that the sketch supports every data type and counts empty strings, which it would otherwise skip.
    hashes = (
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in df.columns
    )
    sketches_df = (
        nullify_non_finite(df)
        .select(*hashes)
        .groupBy(_shard_id())
        .agg(*map(build_sketch, df.columns))
    )
    profile_df = profile_columns(sketches_df, df.columns, merge_sketches)
    return profile_df.withColumn(
        "is_high_cardinality", F.col("approx_distinct") > threshold
    )


def compute_quantile_cuts(
    df: DataFrame, names: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the ``n_bins - 1`` cut points that split each numeric column into approximately equal-frequency bins."""

    def merge_sketches(name: str) -> dict[str, Column]:
        n_values, cuts = _count_and_quantiles(
            name, [cut / n_bins for cut in range(1, n_bins)]
        )
        return {"n_values": n_values, "_cuts": cuts}

    sketches_df = (
        select_as_doubles(df, names)
        .groupBy(_shard_id())
        .agg(*map(_quantile_sketch, names))
    )
    cuts_df = profile_columns(sketches_df, names, merge_sketches).select(
        "*", F.posexplode("_cuts").alias("_index", "cut_value")
    )
    return cuts_df.select(
        COLUMN_NAME, (F.col("_index") + 1).alias("cut_no"), "n_values", "cut_value"
    )


def estimate_route_price_quantiles(
    offers: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate price percentiles for each route. Only per-route sketches are shuffled, not the prices."""
    n_prices, price_quantiles = _count_and_quantiles(
        c.PRICE, [percentile / 100 for percentile in percentiles]
    )
    return (
        offers.select(c.ROUTE, to_finite_double(c.PRICE).alias(c.PRICE))
        .dropna()
        .groupBy(c.ROUTE, _shard_id())
        .agg(_quantile_sketch(c.PRICE))
        .groupBy(c.ROUTE)
        .agg(n_prices.alias("n_prices"), price_quantiles.alias("_prices"))
        .select(
            c.ROUTE,
            "n_prices",
            *(F.col("_prices")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def compute_numeric_drift(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Compare the null share, mean and sample standard deviation of the numeric features in both DataFrames."""
    scoring_columns = set(get_numeric_columns(scoring_df))
    names = [
        name
        for name in get_numeric_columns(train_df, excluding=c.IDENTIFIERS)
        if name in scoring_columns
    ]

    def summarise(prefix: str, df: DataFrame) -> DataFrame:
        def build_stats(name: str) -> dict[str, Column]:
            # Merging partial aggregates adds floating-point error, so force a constant column's stddev to exactly 0.
            is_non_constant = (F.min(name) < F.max(name)).cast("double")
            return {
                f"{prefix}_null_share": F.avg(F.col(name).isNull().cast("double")),
                f"{prefix}_mean": F.avg(name),
                f"{prefix}_stddev": F.stddev_samp(name) * is_non_constant,
            }

        return profile_columns(select_as_doubles(df, names), names, build_stats)

    return summarise(TRAIN, train_df).join(summarise(SCORING, scoring_df), COLUMN_NAME)


def _shard_id() -> Column:
    return (F.spark_partition_id() % SKETCH_SHARDS).alias("_shard")


def _quantile_sketch(name: str) -> Column:
    return F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)


def _count_and_quantiles(
    sketch_column: str, probabilities: list[float]
) -> tuple[Column, Column]:
    """Merge a column of KLL sketches and return the exact value count and the quantiles (null if the count is 0)."""
    merged_sketch = F.kll_merge_agg_double(sketch_column, QUANTILE_SKETCH_SIZE)
    n_values = F.kll_sketch_get_n_double(merged_sketch)
    return n_values, F.when(
        n_values > 0,
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(probabilities)),
    )


def _get_common_type(data_type: DataType) -> str:
    """Return the cheapest of bigint, double and string that keeps all values of ``data_type`` distinct."""
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "bigint"
    return "double" if isinstance(data_type, (DoubleType, FloatType)) else "string"
