"""The ready-made queries by name, for the command line and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
"""A function of a session and a folder of input tables."""

AREAS = (
    "plans",
    "feed",
    "quality",
    "reports",
    "changes",
    "places",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each area's ``queries`` module."""
    modules = [import_module(f"casemart.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
