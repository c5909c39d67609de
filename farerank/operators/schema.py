"""Select feature columns, align schemas and downcast numeric types for storage."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, ShortType, StructType

from farerank import columns as c
from farerank.functions.numbers import finite_or_null
from farerank.operators.frames import (
    get_columns_by_type,
    nullify_non_finite,
    get_existing_columns,
    create_local_dataframe,
)
from farerank.operators.profiling import COLUMN_NAME, profile_columns

# Candidate types for downcasting, in the order they are tried. A column's values must lie strictly within the limits.
INTEGER_LIMITS = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
FLOAT_LIMITS = {"float": np.finfo(np.float32)}


def get_feature_columns(df: DataFrame, drop: Collection[str] = ()) -> list[str]:
    """Return the model's feature columns in schema order, excluding those in ``drop``."""
    return [
        name for name in df.columns if name not in c.NON_FEATURES and name not in drop
    ]


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly.

    Columns missing from ``df`` and values that cannot be cast become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {
        field.name: (
            F.col(field.name) if field.name in source_types else F.lit(None)
        ).try_cast(field.dataType)
        for field in schema
        if source_types.get(field.name) != field.dataType
    }
    return df.withColumns(cast_exprs).select(*schema.names)


def align_features(
    scoring_df: DataFrame, train_df: DataFrame, drop: Collection[str] = ()
) -> DataFrame:
    """Align the scoring offers to the training keys and features, replacing NaN and infinities with null."""
    return nullify_non_finite(
        align_to_schema(
            scoring_df,
            train_df.select(
                c.ID, c.SEARCH_ID, *get_feature_columns(train_df, drop)
            ).schema,
        )
    )


@dataclass(frozen=True)
class NarrowTypes:
    """The narrowest type for each numeric column, and a report of the value ranges used to choose it.

    Downcasting doubles to floats loses precision, so use it to store final output, not before further computation.
    """

    types: dict[str, str]
    report: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> "NarrowTypes":
        """Profile the range of each column that could be downcast and choose its narrowest type."""
        dtypes = dict(df.dtypes)
        names = get_columns_by_type(df, ShortType, IntegerType, LongType, DoubleType)
        profile_df = profile_columns(
            df, names, lambda name: _profile_range_and_type(name, dtypes[name])
        )
        rows = profile_df.collect()
        types = {row[COLUMN_NAME]: row.new_type for row in rows}
        return cls(
            types, create_local_dataframe(df.sparkSession, rows, profile_df.schema)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Downcast the columns to their fitted types."""
        return df.withColumns(
            {
                name: F.col(name).cast(self.types[name])
                for name in get_existing_columns(df, self.types)
            }
        )


def _profile_range_and_type(name: str, old_type: str) -> dict[str, Column]:
    value = F.col(name).cast("double")
    min_value = F.min(finite_or_null(value))
    max_value = F.max(finite_or_null(value))
    has_infinity = F.count_if(F.abs(value) == float("inf")) > 0
    candidate_types = (
        F.when(
            (min_value > float(limits.min))
            & (max_value < float(limits.max))
            & ~has_infinity,
            narrow_type,
        )
        for narrow_type, limits in (
            FLOAT_LIMITS if old_type == "double" else INTEGER_LIMITS
        ).items()
    )
    return {
        "old_type": F.lit(old_type),
        "min_value": min_value,
        "max_value": max_value,
        "has_infinity": has_infinity,
        "new_type": F.coalesce(*candidate_types, F.lit(old_type)),
    }
