"""Small helpers for working with the columns of a DataFrame."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from farerank.columns import SPLIT
from farerank.functions.numbers import to_finite_double, finite_or_null

TRAIN = "train"
SCORING = "scoring"


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Missing from {description}: {', '.join(missing_cols)}")


def quoted(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks."""
    return "`{}`".format(name.replace("`", "``"))


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in ``df``, matched case-sensitively."""
    existing_cols = set(df.columns)
    return [name for name in columns if name in existing_cols]


def get_columns_by_type(
    df: DataFrame, *data_types: type[DataType], excluding: Collection[str] = ()
) -> list[str]:
    """Return the columns matching any of the given data types, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in excluding
    ]


def get_numeric_columns(df: DataFrame, excluding: Collection[str] = ()) -> list[str]:
    """Return the numeric and boolean columns, in schema order."""
    return get_columns_by_type(df, NumericType, BooleanType, excluding=excluding)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name in get_columns_by_type(df, DoubleType, FloatType)
        }
    )


def select_as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given numeric or boolean columns as finite doubles."""
    return df.select(*(to_finite_double(name).alias(name) for name in columns))


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_train_and_scoring(
    train_df: DataFrame, scoring_df: DataFrame | None
) -> DataFrame:
    """Union the training and scoring rows, with a leading ``side`` column identifying the split."""
    splits = {TRAIN: train_df, SCORING: scoring_df}
    return union_all(
        df.select(F.lit(split).alias(SPLIT), "*")
        for split, df in splits.items()
        if df is not None
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a report with one row per column or per fold."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
