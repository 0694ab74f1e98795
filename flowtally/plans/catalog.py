"""Discover reports and the equivalent SQL queries used to validate them."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowtally import plans

Report = Callable[[SparkSession, str], DataFrame]


@cache
def reports() -> dict[str, Report]:
    """Return the public functions in ``plans`` that take ``spark`` and ``data_dir``, by name."""
    registry = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(importlib.import_module(module_info.name)).items():
            is_defined_in_module = (
                inspect.isfunction(function) and function.__module__ == module_info.name
            )
            if (
                is_defined_in_module
                and not name.startswith("_")
                and _takes_data_dir(function)
            ):
                registry[name] = function
    return registry


def get_equivalent_sql(name: str) -> str | None:
    """Return a report's equivalent DuckDB query over the archived tables, or None if it has none.

    A SQL file may select from another by name; that dependency is inlined as a CTE.
    """
    if name not in _find_sql_files():
        return None
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = sorted(
        _find_sql_files().keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", sql))
    )
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{get_equivalent_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def _takes_data_dir(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
