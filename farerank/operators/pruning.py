"""Drop constant and redundant features. Pruning is fitted on training data and can be applied to any DataFrame."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.operators.correlation import (
    compute_correlation_matrix,
    compute_pair_correlation,
)
from farerank.operators.frames import get_numeric_columns, create_local_dataframe
from farerank.operators.profiling import COLUMN_NAME, count_distinct_values

# Drop a column with at most this many distinct values, or at least this absolute correlation with an earlier column.
LOW_VARIANCE_THRESHOLD = 1
CORRELATION_THRESHOLD = 0.99

# Drop taxes if their absolute correlation with the price's difference from the search median exceeds this.
TAXES_THRESHOLD = 0.95

_ALL_ROWS = "_every_row"


@dataclass(frozen=True)
class PruningResult:
    """The columns to drop, and a report explaining the selection."""

    dropped: tuple[str, ...]
    report: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the pruned columns from ``df``, ignoring any that are absent."""
        return df.drop(*self.dropped)


def prune_low_variance(
    train_df: DataFrame, names: Sequence[str], threshold: int = LOW_VARIANCE_THRESHOLD
) -> PruningResult:
    """Drop columns with at most ``threshold`` distinct values, including null, and report the exact counts."""
    report_df = count_distinct_values(train_df, names).withColumn(
        "dropped", F.col("n_distinct") <= threshold
    )
    rows = report_df.collect()
    dropped = tuple(row[COLUMN_NAME] for row in rows if row.dropped)
    return PruningResult(
        dropped, create_local_dataframe(train_df.sparkSession, rows, report_df.schema)
    )


def prune_correlated(
    train_df: DataFrame, names: Sequence[str], threshold: float = CORRELATION_THRESHOLD
) -> PruningResult:
    """Drop each column that is highly correlated with an earlier column, even if that column is also dropped."""
    correlated = _find_earliest_correlated(
        compute_correlation_matrix(train_df, names)
        .filter(_is_highly_correlated(threshold))
        .collect(),
        names,
    )
    rows = [(name, name in correlated, correlated.get(name)) for name in names]
    report_df = create_local_dataframe(
        train_df.sparkSession,
        rows,
        f"{COLUMN_NAME} string, dropped boolean, dropped_for string",
    )
    return PruningResult(tuple(name for name in names if name in correlated), report_df)


def prune_taxes(
    train_df: DataFrame, threshold: float = TAXES_THRESHOLD
) -> PruningResult:
    """Drop ``taxes`` if it is highly correlated with ``price_from_median``."""
    exceeds_threshold = F.coalesce(F.abs("correlation") > threshold, F.lit(False))
    report_df = compute_pair_correlation(
        train_df, c.TAXES, "price_from_median"
    ).withColumn("drop_taxes", exceeds_threshold)
    row = report_df.first()
    return PruningResult(
        (c.TAXES,) if row.drop_taxes else (),
        create_local_dataframe(train_df.sparkSession, [row], report_df.schema),
    )


def clean_features(
    train_df: DataFrame,
    names: Sequence[str],
    low_variance_threshold: int = LOW_VARIANCE_THRESHOLD,
    correlation_threshold: float = CORRELATION_THRESHOLD,
) -> PruningResult:
    """Drop constant features, then highly correlated ones, and report a ``verdict`` for each ``feature``.

    For numeric features and the default low-variance threshold, this takes a single pass and shuffles no values:
    a column is constant if all its values are missing, or if none are and its self-correlation is undefined.
    """
    numeric_columns = get_numeric_columns(train_df.select(*names))
    matrix_df = compute_correlation_matrix(
        train_df.withColumn(_ALL_ROWS, F.lit(0)),
        [*numeric_columns, _ALL_ROWS],
        diagonal=True,
    )
    pairs = matrix_df.filter(
        (F.col("column_a") == F.col("column_b"))
        | _is_highly_correlated(correlation_threshold)
    ).collect()

    constant_columns, columns_to_count = [], list(names)
    if low_variance_threshold == 1:
        diagonal = {
            pair.column_a: pair for pair in pairs if pair.column_a == pair.column_b
        }
        empty_or_complete = (0, diagonal[_ALL_ROWS].n_pairs)
        constant_columns = [
            n
            for n in numeric_columns
            if diagonal[n].abs_correlation is None
            and diagonal[n].n_pairs in empty_or_complete
        ]
        columns_to_count = [name for name in names if name not in numeric_columns]
    if columns_to_count:
        constant_columns += prune_low_variance(
            train_df, columns_to_count, low_variance_threshold
        ).dropped

    correlated = _find_earliest_correlated(
        pairs, [name for name in numeric_columns if name not in constant_columns]
    )
    drop_reasons = {
        **dict.fromkeys(constant_columns, "low_var"),
        **dict.fromkeys(correlated, "high_corr"),
    }
    rows = [(name, drop_reasons.get(name, "kept")) for name in names]
    return PruningResult(
        tuple(drop_reasons),
        create_local_dataframe(
            train_df.sparkSession, rows, "feature string, verdict string"
        ),
    )


def _is_highly_correlated(threshold: float) -> Column:
    return F.col("abs_correlation") >= threshold


def _find_earliest_correlated(
    correlated_pairs: Iterable[Row], names: Sequence[str]
) -> dict[str, str]:
    """Map each column in ``names`` to the earliest preceding column it is correlated with, if there is one."""
    pairs = {(row.column_a, row.column_b) for row in correlated_pairs}
    correlated_with = {
        later: [name for name in names[:i] if (name, later) in pairs]
        for i, later in enumerate(names)
    }
    return {later: earlier[0] for later, earlier in correlated_with.items() if earlier}
