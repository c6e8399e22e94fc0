"""Discovery of named queries and their reference SQL.

A named query is a function of ``(spark, data_dir)`` in a package's ``queries`` module. If its result is
deterministic, ``sql/<name>.sql`` in the same package holds the equivalent DuckDB SQL, and the tests compare the
two. The reference SQL is written to be easy to verify on small datasets, and no job runs it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("ingest", "models", "plans", "streaming", "audits", "analytics", "learning")

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name, in package order."""
    modules = [import_module(f"tapewright.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximations, recursive computations and fitted models do not."""
    return name in _find_sql_files()


def load_sql_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${other}`` placeholder with ``other.sql`` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_statement(match[1])})",
        _find_sql_files()[name].read_text(),
    )


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
