"""Job registry and the reference SQL queries that define each job's expected result."""

import inspect
from collections.abc import Callable, Sequence
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from tripweave.plans import (
    drawing,
    extraction,
    learning,
    quality,
    schedule,
    service,
    stored,
    streams,
    structure,
    tracing,
    travel,
)

JOB_MODULES = (
    extraction,
    stored,
    drawing,
    schedule,
    quality,
    service,
    travel,
    structure,
    learning,
    streams,
    tracing,
)

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_statement(name: str) -> bool:
    """Return whether the job has a reference query in ``sql/``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        dep
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
        for dep in line[len(_USES_PREFIX) :].split()
    ]
    dependency_sql = {
        key: value
        for dep in dependencies
        for key, value in _load_sql_with_dependencies(dep).items()
    }
    return {**dependency_sql, name: sql}


def build_reference_query(name: str) -> str:
    """Build a job's reference DuckDB query over the input tables, written for clarity rather than speed.

    Each SQL file declares its dependencies in a ``-- uses:`` line; they are included as CTEs.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
