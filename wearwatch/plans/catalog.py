"""Registry of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wearwatch.plans import (
    archive,
    evaluation,
    incremental,
    matrix,
    monitoring,
    quality,
    reliability,
    scoring,
    sensors,
    streams,
    training,
)

_QUERY_MODULES = (
    sensors,
    matrix,
    quality,
    archive,
    training,
    evaluation,
    scoring,
    monitoring,
    reliability,
    incremental,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
