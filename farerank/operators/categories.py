"""Value counts and drift statistics for categorical columns. All columns are counted in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.operators.frames import (
    SCORING,
    TRAIN,
    get_existing_columns,
    union_train_and_scoring,
)
from farerank.operators.groups import SortOrder, rank_within_groups
from farerank.operators.profiling import COLUMN_NAME, profile_columns
from farerank.sources.storage import materialise

VALUE = "value"
N_HUBS = 10


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, dropping nulls. Supports batch and streaming."""
    cells = [
        F.struct(
            F.lit(name).alias(COLUMN_NAME), F.col(name).cast("string").alias(VALUE)
        )
        for name in columns
    ]
    typed_cells = F.array(*cells).cast(
        f"array<struct<{COLUMN_NAME}: string, {VALUE}: string>>"
    )
    return df.select(*keep, F.inline(typed_cells)).filter(F.isnotnull(VALUE))


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows (``n_rows``) for each non-null value of ``columns``. Supports batch and streaming."""
    return (
        unpivot_categories(df, columns)
        .groupBy(COLUMN_NAME, VALUE)
        .agg(F.count("*").alias("n_rows"))
    )


def compute_category_statistics(
    train_df: DataFrame, scoring_df: DataFrame | None, columns: Sequence[str]
) -> DataFrame:
    """Materialise the train count, scoring count and first offer id for each non-null value of ``columns``."""
    split_dfs = [
        None if df is None else df.select(c.ID, *get_existing_columns(df, columns))
        for df in (train_df, scoring_df)
    ]
    is_train = F.col(c.SPLIT) == TRAIN
    stats_df = (
        unpivot_categories(
            union_train_and_scoring(*split_dfs), columns, keep=[c.SPLIT, c.ID]
        )
        .groupBy(COLUMN_NAME, VALUE)
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if(~is_train).alias("n_scoring"),
            F.coalesce(F.min(F.when(is_train, F.col(c.ID))), F.min(c.ID)).alias(
                "first_id"
            ),
        )
    )
    return materialise(stats_df, "categories")


def build_vocabulary(stats_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each column's values in order of first appearance, training values first."""
    is_unseen = F.col("n_train") == 0
    return rank_within_groups(
        stats_df, [COLUMN_NAME], SortOrder(is_unseen, tie_break="first_id"), "_position"
    ).select(
        COLUMN_NAME,
        VALUE,
        (F.col("_position") - 1).cast("int").alias("code"),
        F.when(is_unseen, SCORING).otherwise(TRAIN).alias("first_side"),
        "first_id",
    )


def compute_category_drift(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Per column, count the scoring values and rows unseen in training and compute the total variation distance."""
    stats_df = compute_category_statistics(train_df, scoring_df, columns)
    n_train = F.col("n_train")
    n_scoring = F.col("n_scoring")
    totals_df = stats_df.groupBy(COLUMN_NAME).agg(
        F.sum(n_train).alias("_train"), F.sum(n_scoring).alias("_scoring")
    )
    frequency_diff = F.abs(
        F.try_divide(n_train, "_train") - F.try_divide(n_scoring, "_scoring")
    )

    def build_metrics(name: str) -> dict[str, Column]:
        in_column = F.col(COLUMN_NAME) == name
        return {
            "n_train_values": F.count_if(in_column & (n_train > 0)),
            "n_scoring_values": F.count_if(in_column & (n_scoring > 0)),
            "n_unseen_values": F.count_if(in_column & (n_train == 0)),
            "n_unseen_rows": F.coalesce(
                F.sum(F.when(in_column & (n_train == 0), n_scoring)), F.lit(0)
            ),
            "distance": F.sum(F.when(in_column, frequency_diff)) / 2,
        }

    # The totals have at most one row per column, so they are safe to broadcast.
    return profile_columns(
        stats_df.join(F.broadcast(totals_df), COLUMN_NAME), columns, build_metrics
    )


def get_top_values(df: DataFrame, column: str, n: int = N_HUBS) -> DataFrame:
    """Return the ``n`` most frequent non-null values with ``n_rows`` and rank (``place``), breaking ties by value."""
    order = (F.desc("n_rows"), F.asc(VALUE))
    counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias(VALUE))
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        counts_df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def get_distinct_carriers(offers: DataFrame) -> DataFrame:
    """Return the distinct carriers that sell the first flight of a leg, with flags for the legs they appear on."""
    carrier_cols = {"on_outbound": c.OUTBOUND_CARRIER, "on_return": c.RETURN_CARRIER}
    return (
        unpivot_categories(offers, get_existing_columns(offers, carrier_cols.values()))
        .groupBy(F.col(VALUE).alias("carrier"))
        .agg(
            *(
                F.bool_or(F.col(COLUMN_NAME) == name).alias(flag_col)
                for flag_col, name in carrier_cols.items()
            )
        )
    )
