"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from courseshelf.plans import (
    browse,
    catalog,
    features,
    harvest,
    learning,
    recommend,
    stored_lists,
    streams,
)

QUERY_MODULES = (
    harvest,
    catalog,
    browse,
    features,
    recommend,
    stored_lists,
    learning,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in this package whose first two parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
