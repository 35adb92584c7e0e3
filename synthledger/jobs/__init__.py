"""Jobs that run on a directory of input tables.

Each job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write
tables also accept `store_dir`, which defaults to a new store in the shared scratch directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_MODULES = (
    "generation",
    "transforms",
    "ingest",
    "streams",
    "layouts",
    "lookups",
    "analytics",
    "monitoring",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = (import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query over the input tables for each job expressible in SQL."""
    files = resources.files(__name__).joinpath("sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
