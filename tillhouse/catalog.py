"""Discover the reports, audits, models and dry runs that can be invoked by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import models, rehearsals, reports

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURES = (["spark", "warehouse_dir"], ["spark", "tables_dir"])


def available_queries() -> dict[str, Query]:
    """Return all public functions that map a session and a directory to a DataFrame, keyed by ``module.function``."""
    queries = {}
    for package in (reports, models, rehearsals):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, _is_query):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[f"{module_info.name}.{name}"] = function
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return list(signature.parameters)[
        :2
    ] in _QUERY_SIGNATURES and signature.return_annotation in (DataFrame, "DataFrame")
