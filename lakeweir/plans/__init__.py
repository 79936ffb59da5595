"""Predefined queries: each takes `(spark, data_dir)`, reads the datasets in that directory and returns a DataFrame.

A query that needs persisted tables builds them in a new scratch directory using the production jobs,
then reads back the result.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lakeweir.plans import (
    analytics,
    capture,
    feed,
    history,
    integrity,
    lake,
    retrieval,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return get_public_functions(
        capture, streams, lake, integrity, feed, history, analytics, retrieval
    )


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
