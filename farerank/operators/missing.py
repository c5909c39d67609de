"""Detect, flag and impute missing values.

Which columns need a flag or a fill depends on the data. The detection functions return plain lists of column names,
so that a selection made on the training offers can be applied unchanged to any other DataFrame.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from farerank import columns as c
from farerank.functions.numbers import (
    to_finite_double,
    finite_or_null,
    to_flag,
    is_truthy,
)
from farerank.operators.frames import (
    select_as_doubles,
    get_columns_by_type,
    nullify_non_finite,
    get_numeric_columns,
    get_existing_columns,
)
from farerank.operators.profiling import profile_columns

FLAG_SUFFIX = "_missing"

# Placeholders for null in categorical columns and in traveller profile columns.
MISSING_CATEGORY = "missing"
MISSING_PROFILE = "MISSING"

# Flags and counts where a missing value means "none", and features that use -1 as a sentinel for missing.
ZERO_FILL_COLUMNS = (
    "is_one_way",
    "has_return",
    "is_direct_leg0",
    "is_direct_leg1",
    "both_direct",
    "has_baggage",
    "has_fees",
    "is_cheapest",
    "is_most_expensive",
    "n_segments_leg0",
    "n_segments_leg1",
    "total_segments",
    "is_popular_route",
    "is_major_carrier",
)
MINUS_ONE_FILL_COLUMNS = ("booking_lead_days",)
DEFAULT_FILLS = {
    **dict.fromkeys(MINUS_ONE_FILL_COLUMNS, -1),
    **dict.fromkeys(ZERO_FILL_COLUMNS, 0),
}


def flag_name(name: str) -> str:
    """Return the name of the missing-value flag column for ``name``."""
    return name + FLAG_SUFFIX


def profile_binary_columns(df: DataFrame) -> DataFrame:
    """Count the nulls, zeros, ones and other values in each numeric or boolean column."""

    def build_stats(name: str) -> dict[str, Column]:
        value = F.col(name)
        return {
            "n_null": F.count_if(value.isNull()),
            "n_zero": F.count_if(value == 0),
            "n_one": F.count_if(value == 1),
            "n_other": F.count_if((value != 0) & (value != 1)),
        }

    names = get_numeric_columns(df)
    return profile_columns(select_as_doubles(df, names), names, build_stats).withColumn(
        "is_binary", F.col("n_other") == 0
    )


def find_binary_columns(df: DataFrame) -> list[str]:
    """Return the columns that contain only 0, 1 and missing values."""
    names = get_numeric_columns(df)
    count_exprs = (F.count_if(~to_finite_double(name).isin(0.0, 1.0)) for name in names)
    _, *non_binary_counts = df.agg(F.count("*"), *count_exprs).first()
    return [name for name, count in zip(names, non_binary_counts) if count == 0]


def fill_binary(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert binary columns to 0/1 flags, filling missing values with 0. Columns not in ``df`` are skipped."""
    return df.withColumns(
        {name: to_flag(is_truthy(name)) for name in get_existing_columns(df, names)}
    )


def find_columns_with_missing(df: DataFrame) -> list[str]:
    """Return the columns that contain a null, NaN or infinity, in schema order."""
    n_rows, *non_null_counts = (
        nullify_non_finite(df).agg(F.count("*"), *map(F.count, df.columns)).first()
    )
    return [name for name, count in zip(df.columns, non_null_counts) if count < n_rows]


def add_missing_flags(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN and infinities with null and add a 0/1 missing-value flag for each column in ``names``.

    By default, every column with missing values is flagged. Existing flags are preserved, because their source
    columns may already have been imputed.
    """
    return impute(df, {}, names)


def impute(
    df: DataFrame,
    fill_values: Mapping[str, float] = DEFAULT_FILLS,
    flagged: Iterable[str] | None = None,
) -> DataFrame:
    """Flag missing values, then fill the columns in ``fill_values``. All other columns keep their nulls.

    Tree models handle missing values natively, so only columns with a natural default are filled.
    """
    dtypes = dict(df.dtypes)
    value_exprs = {
        name: finite_or_null(name)
        for name in get_columns_by_type(df, DoubleType, FloatType)
    }
    flag_exprs = {
        flag_name(name): F.isnull(value_exprs.get(name, name)).cast("tinyint")
        for name in (
            find_columns_with_missing(df)
            if flagged is None
            else get_existing_columns(df, flagged)
        )
        if flag_name(name) not in dtypes
    }
    for name in get_existing_columns(df, fill_values):
        filled = F.coalesce(
            value_exprs.get(name, name), F.lit(fill_values[name]).cast(dtypes[name])
        )
        value_exprs[name] = (
            filled.cast("tinyint") if name in ZERO_FILL_COLUMNS else filled
        )
    return df.withColumns(value_exprs | flag_exprs)


def describe_missing(df: DataFrame) -> DataFrame:
    """Return the number of missing values in each row and the columns they occur in."""
    names = sorted(find_columns_with_missing(df))
    missing_columns = F.concat_ws(
        ",", *(F.when(F.col(flag_name(name)) == 1, name) for name in names)
    )
    return add_missing_flags(df, names).select(
        c.ID,
        sum((F.col(flag_name(name)) for name in names), F.lit(0)).alias("n_missing"),
        missing_columns.alias("missing_columns"),
        F.lit(len(names)).alias("n_flag_columns"),
    )


def fill_categories(df: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with a placeholder in the given string columns, and with an empty string in the frequent flyer list."""
    fill_values = {**dict.fromkeys(names, MISSING_CATEGORY), c.FREQUENT_FLYER: ""}
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(fill_values[name]))
            for name in get_existing_columns(df, fill_values)
        }
    )


def categorise_profile(
    df: DataFrame, names: Sequence[str] = c.TRAVELLER_PROFILE
) -> DataFrame:
    """Convert traveller profile codes and booleans to string categories, since they are not ordinal."""
    category_exprs = {}
    for name in get_existing_columns(df, names):
        data_type = df.schema[name].dataType
        if isinstance(data_type, BooleanType):
            category = F.when(F.col(name), "True").when(~F.col(name), "False")
        elif isinstance(data_type, (DoubleType, FloatType)):
            category = finite_or_null(name).try_cast("bigint").cast("string")
        else:
            category = F.col(name).cast("string")
        category_exprs[name] = F.coalesce(category, F.lit(MISSING_PROFILE))
    return df.withColumns(category_exprs)
