"""Discover report functions and load the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

ReportFunction = Callable[[SparkSession, str], DataFrame]

_REPORT_PACKAGES = ("plans", "streaming", "models")
_PACKAGE_DIR = Path(__file__).parent


def reports() -> dict[str, ReportFunction]:
    """Return all public ``(spark, data_dir) -> DataFrame`` report functions, keyed by name."""
    reports_by_name = {}
    for package in _REPORT_PACKAGES:
        for module_info in pkgutil.iter_modules(
            [str(_PACKAGE_DIR / package)], f"kerbline.{package}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, _is_report):
                if function.__module__ == module.__name__:
                    reports_by_name[name] = function
    return dict(sorted(reports_by_name.items()))


def load_expected_sql() -> dict[str, str]:
    """Load a DuckDB reference query over the input tables for each report with an exact result."""
    sql_files = [
        file
        for package in _REPORT_PACKAGES
        for file in (_PACKAGE_DIR / package).glob("sql/*.sql")
    ]
    return {
        file.stem: prepend_shared_views(file.read_text("utf-8"))
        for file in sorted(sql_files)
    }


def prepend_shared_views(query: str) -> str:
    """Prepend the query's direct and transitive view dependencies in ``operators/sql`` as CTEs."""
    required_views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _load_shared_views() and name not in required_views:
                collect_dependencies(_load_shared_views()[name])
                required_views[name] = _load_shared_views()[name]

    collect_dependencies(query)
    if not required_views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


@cache
def _load_shared_views() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in _PACKAGE_DIR.glob("operators/sql/*.sql")
    }
