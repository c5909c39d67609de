"""Column expression helpers for operators implemented with Spark's built-in array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count`` (exclusive), or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def cumulative_sum(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, which doubles the stride on each pass and takes O(n log n) steps. Appending to an
    accumulator would copy it for every element and take O(n^2).
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        values,
        lambda bound_values: F.aggregate(
            indices(F.ceil(F.log2(F.size(bound_values)))), bound_values, scan_step
        ),
    )
