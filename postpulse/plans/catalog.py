"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import (
    audience,
    categories,
    dashboard,
    ingestion,
    monitoring,
    networks,
    predictions,
    storage,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        storage,
        dashboard,
        categories,
        monitoring,
        audience,
        streams,
        networks,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
