"""Streaming jobs and queries, organized by subject area.

A job is a function that takes a ``JobSetup`` and streaming inputs and returns a ``StreamJob``. A
query takes ``(spark, data_dir)`` and returns a DataFrame. If its result can be expressed in plain
SQL, an adjacent ``<query>.sql`` file holds a short, unoptimized reference implementation in
DuckDB's dialect, which the tests compare the query against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from hashpulse.streaming.job import StreamJob

Query = Callable[..., DataFrame]
JobBuilder = Callable[..., StreamJob]


def _discover_functions(
    leading_params: list[str], return_type: type
) -> dict[str, Callable]:
    """Return this package's public functions with a matching signature, keyed by name."""
    functions = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            params_match = (
                list(signature.parameters)[: len(leading_params)] == leading_params
            )
            if (
                is_public_definition
                and params_match
                and signature.return_annotation is return_type
            ):
                functions[name] = function
    return functions


def all_queries() -> dict[str, Query]:
    """Return every query in this package, keyed by name."""
    return _discover_functions(["spark", "data_dir"], DataFrame)


def all_jobs() -> dict[str, JobBuilder]:
    """Return every streaming job builder in this package, keyed by name without ``_job``."""
    builders = _discover_functions(["setup"], StreamJob)
    return {name.removesuffix("_job"): builder for name, builder in builders.items()}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL with shared definitions prepended, or None if it has none."""
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_sql = (resources.files(__name__) / "shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
