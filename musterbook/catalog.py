"""Discovery of the built-in queries, used by the CLI and the tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from musterbook import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module for the roster tables, keyed by name."""
    packages = (models, plans, streaming)
    module_infos = (
        info
        for pkg in packages
        for info in pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
    )
    modules = [
        importlib.import_module(info.name)
        for info in module_infos
        if info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
