"""Expose every job as a function of ``(spark, data_dir)`` over a directory of input tables.

Jobs that write use a scratch warehouse under the checkpoint directory and return the data they
stored there. The input tables are never modified.

The accompanying ``.sql`` files are reference implementations in DuckDB SQL, written for clarity
rather than scale. The tests compare the results of the two.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's subpackages, keyed by name."""
    names = (module.name for module in pkgutil.walk_packages(__path__, f"{__name__}."))
    modules = [import_module(name) for name in names if name != f"{__name__}.inputs"]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``${other}`` with that file's SQL as a subquery."""
    statement = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)
