"""Named query discovery."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "intake",
    "quality",
    "exploration",
    "features",
    "models",
    "detection",
    "review",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each topic's `queries` module, keyed by name."""
    modules = [import_module(f"claimscope.plans.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
