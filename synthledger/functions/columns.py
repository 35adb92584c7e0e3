"""Helpers for quoting and validating user-supplied column names and for reusing expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def quoted(name: str) -> str:
    """Quote an identifier so that any dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape `value` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, preventing Spark from re-evaluating `expr` at every reference."""
    return transform(array(expr), func)[0]


def require_columns(
    available: Iterable[str], required: Iterable[str], referenced_by: str
) -> None:
    """Raise a ValueError that names `referenced_by` if any required column is missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"{referenced_by} names unknown columns: {', '.join(missing)}")
