"""Registry of named queries for the command line."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``tickloom.plans`` subpackages, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        importlib.import_module(module.name) for module in modules if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
