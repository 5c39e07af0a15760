"""Registry for looking up queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from navloom import plans

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``navloom.plans`` subpackages, keyed by name."""
    packages = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module_info.ispkg
    ]
    return {
        name: query
        for package in packages
        for name, query in inspect.getmembers(package, inspect.isfunction)
        if query.__module__ == package.__name__ and not name.startswith("_")
    }
