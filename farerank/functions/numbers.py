"""Numeric column helpers that represent missing, NaN, infinite and undefined values as null."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal with an optional exponent, optionally surrounded by ASCII whitespace.
NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = F.col(column) if isinstance(column, str) else column
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(column) < float("inf"), column)


def to_finite_double(name: str) -> Column:
    """Cast a numeric or boolean column to double (true becomes 1), replacing non-finite values with null."""
    return finite_or_null(F.col(name).cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if it is undefined or overflows."""
    return finite_or_null(F.try_divide(numerator, denominator))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms, returning 0 if there are none and null if any is null."""
    terms = list(terms)
    return reduce(add, terms) if terms else F.lit(0)


def sum_columns(names: Iterable[str]) -> Column:
    """Sum the named columns, treating missing values as 0."""
    return total(F.coalesce(to_finite_double(name), F.lit(0.0)) for name in names)


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.coalesce(condition, F.lit(False)).cast("tinyint")


def is_truthy(name: str) -> Column:
    """Check whether a boolean or numeric flag column is true (equal to 1)."""
    return F.col(name).try_cast("double") == 1


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Anything else is null, including ``7d`` and ``NaN``, which casts accept."""
    return finite_or_null(F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double"))


def sigmoid(margin: Column) -> Column:
    """Return ``1 / (1 + exp(-margin))``."""
    return 1 / (1 + F.exp(-margin))
