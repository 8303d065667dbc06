"""Job registry and the reference SQL queries used to verify job results in tests."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame

from blotter import plans, streaming

_PACKAGE_FOLDER = Path(__file__).parent


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs_by_name |= discover_jobs(import_module(module.name))
    return jobs_by_name


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that take a Spark session and an input path."""
    jobs_by_name = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        leading_params = tuple(inspect.signature(function).parameters)[:2]
        is_public_local = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_public_local and leading_params in (
            ("spark", "data_dir"),
            ("spark", "source"),
        ):
            jobs_by_name[name] = function
    return jobs_by_name


def load_sql_statements() -> dict[str, str]:
    """Load each job's DuckDB query over the input tables from the ``<job>.sql`` file next to its code."""
    return {
        name: expand_sql(_read_sql_files()[name])
        for name in jobs()
        if name in _read_sql_files()
    }


def expand_sql(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder with the shared SQL fragment in ``name.sql``."""
    template = Template(statement)
    return template.substitute(
        {
            name: expand_sql(_read_sql_files()[name])
            for name in template.get_identifiers()
        }
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in _PACKAGE_FOLDER.rglob("*.sql")
    }
