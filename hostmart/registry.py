"""Registry of the standalone queries in all packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "models",
    "analysis",
    "plans",
    "quality",
    "history",
    "market",
    "estimates",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every `queries` module. Each takes a session and a source directory."""
    modules = (import_module(f"hostmart.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
