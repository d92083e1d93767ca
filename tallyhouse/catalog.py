"""Registry of the library's named queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.warehouse",
    "plans.marts",
    "plans.history",
    "plans.replica",
    "plans.lending",
    "plans.landing",
    "plans.layout",
    "plans.quality",
    "plans.analysis",
    "plans.extracts",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, keyed by name."""
    module = import_module(f"tallyhouse.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }
