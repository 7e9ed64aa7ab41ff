"""Discover the built-in queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of `postpulse.plans` subpackages by name, in package order."""
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    packages = [
        importlib.import_module(module.name) for module in modules if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
