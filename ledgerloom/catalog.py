"""Query discovery. A query is a public function whose parameters begin ``(spark, tables_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                param_names = list(inspect.signature(function).parameters)
                if is_local_public and param_names[:2] == ["spark", "tables_dir"]:
                    queries[name] = function
    return queries
