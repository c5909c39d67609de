"""Exact per-group ranks and aggregates that tolerate heavy data skew.

A window function processes each group in a single task. That is the best plan for normal groups but does not scale to
very large ones, so :func:`transform_groups` counts rows first, then uses windows for groups that fit in a task and a
distributed sort for the rest. Callers write their logic once, against the :class:`Groups` interface.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farerank import settings
from farerank.columns import ID
from farerank.operators.frames import alias_columns
from farerank.operators.lookups import Lookup
from farerank.operators.skew import HotKeys
from farerank.sources.storage import materialise

# Safety factor for sizing range partitions: their boundaries are sampled, and a transform may double the row count.
SLICE_MARGIN = 3


@dataclass(frozen=True, eq=False)
class SortOrder:
    """A total order of a group's rows: by ``value`` with nulls last, then by the unique ``tie_break`` column."""

    value: Column
    descending: bool = False
    tie_break: str = ID

    def direction(self, value: Column) -> Column:
        """Return ``value`` as a sort expression in this order's direction, with nulls last."""
        return value.desc_nulls_last() if self.descending else value.asc_nulls_last()


class Groups(Protocol):
    """Window-style operations that append columns computed over each row's group."""

    def rank(
        self,
        df: DataFrame,
        order: SortOrder,
        rank_col: str,
        avg_rank_col: str = "",
        count_col: str = "",
        **aggregates: Column,
    ) -> DataFrame:
        """Append the 1-based row number within the group as ``rank_col``.

        Optionally append the average rank of tied rows as ``avg_rank_col`` (null for null values), and the group's
        non-null value count as ``count_col``. ``aggregates`` cover the whole group and may reference ``rank_col``
        and ``count_col``; passing them here computes them in the same pass as the average rank.
        """

    def aggregate(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Append aggregates over the whole group."""

    def split_by(self, key: str) -> "Groups":
        """Return the same operations with ``key`` added to the grouping keys."""


GroupTransform = Callable[[Groups, DataFrame], DataFrame]


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    derive_oversized: GroupTransform | None = None,
    counted: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to ``df`` grouped by ``keys``, spreading oversized groups across tasks.

    Null is treated as a regular key. ``derive_oversized`` is an optional equivalent transform optimised for
    range-partitioned groups. One job runs eagerly to detect hot keys; it scans ``counted``, a cheaper superset of the
    rows, if provided. If the row count ``n_rows`` is given, the number of window partitions scales with it.
    """
    keys = list(keys)

    def apply_windowed(input_df: DataFrame) -> DataFrame:
        if n_rows is not None:
            input_df = input_df.repartition(
                settings.estimate_in_memory_partitions(df.sparkSession, n_rows), *keys
            )
        return transform(_WindowedGroups(keys), input_df)

    hot_keys = HotKeys.find(
        df if counted is None else counted,
        keys,
        settings.max_group_rows(df.sparkSession),
    )
    if not hot_keys:
        return apply_windowed(df)
    normal_df, skewed_df = hot_keys.split(df)
    skewed_result_df = transform_sliced_groups(
        skewed_df, keys, derive_oversized or transform, hot_keys.n_rows
    )
    return apply_windowed(normal_df).unionByName(skewed_result_df)


def transform_sliced_groups(
    df: DataFrame, keys: Sequence[str], transform: GroupTransform, n_rows: int
) -> DataFrame:
    """Apply ``transform`` to about ``n_rows`` rows, treating all groups as oversized and skipping hot key detection."""
    return transform(
        _SlicedGroups(
            list(keys),
            settings.estimate_partitions(df.sparkSession, SLICE_MARGIN * n_rows),
        ),
        df,
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Append the 1-based row number within each group as ``rank_col``."""
    return transform_groups(
        df, keys, lambda groups, input_df: groups.rank(input_df, order, rank_col)
    )


def add_global_row_number(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Append a global 1-based row number as ``rank_col``. A large table is range-partitioned like any oversized group."""
    return rank_within_groups(
        df.withColumn("_table", F.lit(0)), ["_table"], order, rank_col
    ).drop("_table")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number as ``rank_col``."""
    # Up to this threshold, Spark keeps only k rows per group in each task before the shuffle, so skew is harmless.
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = _WindowedGroups(list(keys)).rank(df, order, rank_col)
    else:
        ranked_df = rank_within_groups(df, keys, order, rank_col)
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


@dataclass(frozen=True)
class _WindowedGroups:
    """Window-based implementation for groups that fit in one task. All windows share a single shuffle."""

    keys: list[str]

    def rank(
        self,
        df: DataFrame,
        order: SortOrder,
        rank_col: str,
        avg_rank_col: str = "",
        count_col: str = "",
        **aggregates: Column,
    ) -> DataFrame:
        value = F.col("_value")
        group_window = Window.partitionBy(*self.keys)
        rank_window = group_window.orderBy(order.direction(value), order.tie_break)
        rank_exprs = {rank_col: F.row_number().over(rank_window)}
        if count_col:
            count_window = rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            rank_exprs[count_col] = F.count(value).over(count_window)
        ranked_df = df.withColumn("_value", order.value).withColumns(rank_exprs)
        # Spark evaluates windows with the same ordering together, even if frames differ. Each extra ordering copies every row.
        value_window = group_window.orderBy(order.direction(value))
        agg_window = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        extra_exprs = {
            name: aggregate.over(agg_window) for name, aggregate in aggregates.items()
        }
        if avg_rank_col:
            min_rank = F.rank().over(value_window)
            max_rank = F.count("*").over(value_window)
            extra_exprs = {
                avg_rank_col: F.when(value.isNotNull(), (min_rank + max_rank) / 2),
                **extra_exprs,
            }
        return ranked_df.withColumns(extra_exprs).drop("_value")

    def aggregate(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )

    def split_by(self, key: str) -> Groups:
        return _WindowedGroups([*self.keys, key])


@dataclass(frozen=True)
class _SlicedGroups:
    """Implementation for oversized groups. Sorts across range partitions (slices) and aggregates before shuffling."""

    keys: list[str]
    n_slices: int

    def rank(
        self,
        df: DataFrame,
        order: SortOrder,
        rank_col: str,
        avg_rank_col: str = "",
        count_col: str = "",
        **aggregates: Column,
    ) -> DataFrame:
        sort_keys = [*self.keys, order.direction(F.col("_value")), order.tie_break]
        # Range boundaries are resampled on every evaluation, so materialise the partitions before counting their rows.
        partitioned_df = materialise(
            df.withColumn("_value", order.value)
            .repartitionByRange(self.n_slices, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_serial": F.monotonically_increasing_id(),
                }
            ),
            "slices",
        ).withColumn("_group", self._group)
        group_window = Window.partitionBy("_group")
        window_exprs = {
            "_shift": F.sum("_rows").over(group_window.orderBy("_slice"))
            - F.col("_last")
        }
        if count_col:
            window_exprs[count_col] = F.sum("_values").over(group_window)
        offset_lookup = Lookup.of(
            partitioned_df.groupBy("_group", "_slice")
            .agg(
                F.count("*").alias("_rows"),
                F.count("_value").alias("_values"),
                F.max("_serial").alias("_last"),
            )
            .select("_group", "_slice", *alias_columns(window_exprs))
        )
        ranked_df = offset_lookup.join(partitioned_df, ["_group", "_slice"]).withColumn(
            rank_col, F.col("_serial") + F.col("_shift")
        )
        if avg_rank_col:
            tied_rank = F.when(
                F.count("*") > 1, (F.min(rank_col) + F.max(rank_col)) / 2
            ).alias("_middle")
            tie_lookup = Lookup.of(
                ranked_df.groupBy("_group", "_value")
                .agg(tied_rank)
                .filter(F.isnotnull("_middle"))
            )
            avg_rank = F.when(F.isnotnull("_value"), F.coalesce("_middle", rank_col))
            ranked_df = tie_lookup.join(ranked_df, ["_group", "_value"]).withColumn(
                avg_rank_col, avg_rank
            )
        ranked_df = ranked_df.drop(
            "_group", "_value", "_slice", "_serial", "_shift", "_middle"
        )
        return self.aggregate(ranked_df, **aggregates) if aggregates else ranked_df

    def aggregate(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        keyed_df = df.withColumn("_group", self._group)
        return (
            Lookup.of(keyed_df.groupBy("_group").agg(*alias_columns(aggregates)))
            .join(keyed_df, ["_group"])
            .drop("_group")
        )

    def split_by(self, key: str) -> Groups:
        return _SlicedGroups([*self.keys, key], self.n_slices)

    @property
    def _group(self) -> Column:
        """The grouping keys as a null-safe join key. Unlike null columns, structs containing nulls match in a join."""
        return F.struct(*self.keys)
