"""Parse the time and duration strings of offers into typed values, and report parse failures."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farerank import columns as c
from farerank.functions.durations import parse_minutes, validate_minutes
from farerank.functions.numbers import parse_number, total
from farerank.functions.times import parse_local_time, parse_utc_offset
from farerank.operators.frames import (
    get_columns_by_type,
    alias_columns,
    get_existing_columns,
)
from farerank.operators.profiling import COLUMN_NAME, profile_columns

# Sentinel for values that cannot be parsed as a number.
INVALID_NUMERIC_FILL = -1.0


def parse_offers(offers: DataFrame) -> DataFrame:
    """Parse time columns to local timestamps and duration columns to minutes.

    Absent columns are skipped and already parsed columns are preserved, so the operation is idempotent.
    """
    return offers.withColumns(_parse_columns(offers, (*c.TIME_COLUMNS, *c.DURATIONS)))


def normalise_timestamps(offers: DataFrame) -> DataFrame:
    """Parse the time columns, adding each string column's UTC offset as ``<name>_offset`` directly after it."""
    time_exprs = _parse_time_columns(offers, c.TIME_COLUMNS)
    string_columns = get_columns_by_type(offers, StringType)
    projection = {}
    for name in offers.columns:
        projection[name] = time_exprs.get(name, F.col(name))
        if name in time_exprs and name in string_columns:
            projection[c.UTC_OFFSET_COLUMNS[name]] = parse_utc_offset(F.col(name))
    return offers.select(*alias_columns(projection))


def normalise_durations(
    offers: DataFrame, names: Sequence[str] = c.DURATIONS
) -> DataFrame:
    """Convert the duration columns to minutes."""
    return offers.withColumns(_parse_duration_columns(offers, names))


def coerce_numeric(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the given columns as numbers, replacing null and non-numeric values with -1."""
    numeric_exprs = {
        name: parse_number(F.col(name).cast("string"))
        for name in get_existing_columns(df, names)
    }
    return df.withColumns(
        {
            name: F.coalesce(expr, F.lit(INVALID_NUMERIC_FILL))
            for name, expr in numeric_exprs.items()
        }
    )


def count_unparsed(offers: DataFrame, names: Sequence[str]) -> Column:
    """Count, per raw offer, the given time and duration columns that are non-null but fail to parse."""
    return total(
        failed.cast("int") for failed in _flag_parse_failures(offers, names).values()
    )


def unparsed_values(
    offers: DataFrame, names: Sequence[str] = (*c.LEG_TIMES, *c.DURATIONS)
) -> DataFrame:
    """Return each time or duration value that fails to parse, with its row count and lowest offer ID."""
    raw_values = {
        name: F.when(failed, F.col(name).cast("string"))
        for name, failed in _flag_parse_failures(offers, names).items()
    }
    structs = [
        F.struct(F.lit(name).alias(COLUMN_NAME), value.alias("raw_value"))
        for name, value in raw_values.items()
    ]
    return (
        offers.select(c.ID, F.inline(F.array(*structs)))
        .filter(F.col("raw_value").isNotNull())
        .groupBy(COLUMN_NAME, "raw_value")
        .agg(F.count("*").alias("n_rows"), F.min(c.ID).alias("first_id"))
    )


def duration_profile(
    offers: DataFrame, names: Sequence[str] = c.LEG_DURATIONS
) -> DataFrame:
    """Profile each raw duration column: its shares of null, zero and the -1 sentinel, and its range in minutes."""
    duration_exprs = _parse_duration_columns(offers, names)
    sentinel_flags = {
        f"_{name}_is_sentinel": _is_sentinel(offers, name) for name in duration_exprs
    }

    def compute_share(condition: Column) -> Column:
        return F.try_divide(F.count_if(condition), F.count("*"))

    def build_stats(name: str) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            "null_share": compute_share(F.isnull(name)),
            "zero_share": compute_share(F.col(name) == 0),
            "minus_one_share": compute_share(F.col(f"_{name}_is_sentinel")),
            "min_minutes": F.min(name),
            "max_minutes": F.max(name),
        }

    parsed_df = offers.select(
        *alias_columns(duration_exprs), *alias_columns(sentinel_flags)
    )
    return profile_columns(parsed_df, list(duration_exprs), build_stats).filter(
        F.col("n_rows") > 0
    )


def _is_string_column(offers: DataFrame, name: str) -> bool:
    return isinstance(offers.schema[name].dataType, StringType)


def _is_sentinel(offers: DataFrame, name: str) -> Column:
    return F.col(name) == ("-1" if _is_string_column(offers, name) else -1)


def _parse_time_columns(offers: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    return {
        name: (
            parse_local_time(F.col(name))
            if _is_string_column(offers, name)
            else F.col(name).cast("timestamp_ntz")
        )
        for name in get_existing_columns(offers, names)
    }


def _parse_duration_columns(
    offers: DataFrame, names: Iterable[str]
) -> dict[str, Column]:
    return {
        name: (
            parse_minutes(F.col(name))
            if _is_string_column(offers, name)
            else validate_minutes(F.col(name))
        )
        for name in get_existing_columns(offers, names)
    }


def _parse_columns(offers: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    time_exprs = _parse_time_columns(
        offers, (name for name in names if name in c.TIME_COLUMNS)
    )
    return time_exprs | _parse_duration_columns(
        offers, (name for name in names if name not in c.TIME_COLUMNS)
    )


def _flag_parse_failures(offers: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    return {
        name: F.isnotnull(name) & parsed.isNull()
        for name, parsed in _parse_columns(offers, names).items()
    }
