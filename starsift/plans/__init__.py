"""Named queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

The directory holds one Parquet table per name (`reviews`, `recent_reviews`, `labelled_texts` and so on).
Queries that run a job write to a new path under the shared checkpoint directory. Queries that can be expressed
in SQL have a DuckDB reference implementation in `sql/<name>.sql`, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

_SQL_DIR = resources.files(__name__) / "sql"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package with the signature `(spark, data_dir)`, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def has_reference_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the SQL for a query or shared fragment, expanding each `{other_name}` placeholder into a subquery."""
    directory = _SQL_DIR if has_reference_sql(name) else _SQL_DIR / "shared"
    sql = (directory / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]{5,})\}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
