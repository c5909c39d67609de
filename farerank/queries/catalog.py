"""Registry of the predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farerank.queries import (
    categories,
    cleaning,
    evaluation,
    features,
    imported,
    incremental,
    loading,
    statistics,
    training,
)

MODULES = (
    loading,
    cleaning,
    features,
    categories,
    statistics,
    evaluation,
    imported,
    incremental,
    training,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
