"""Query functions that run directly against a directory of source tables.

Each query takes a Spark session and the source directory, and returns a DataFrame. Queries that
run a job use a scratch warehouse under the session's checkpoint directory and return the job's
output. To write to a persistent warehouse, launch the job with ``offerscore.plans.runner.run``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "daily",
    "events",
    "catalog",
    "similarity",
    "clusters",
    "scores",
    "predictors",
    "serving",
    "upkeep",
    "streams",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
