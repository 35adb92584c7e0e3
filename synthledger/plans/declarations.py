"""Deserialize plain data, such as parsed JSON, into this package's dataclasses."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any, TypeVar

Declared = TypeVar("Declared")
Declaration = Mapping[str, Any]


def snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()


def normalize_fields(data: Declaration) -> dict[str, Any]:
    """Convert field names to snake_case, e.g. `nullProbability` to `null_probability`."""
    return {snake_case(name): value for name, value in data.items()}


def build_from_fields(
    factory: Callable[..., Declared], fields: Declaration
) -> Declared:
    """Call `factory` with `fields`, raising a ValueError for unknown or missing fields."""
    try:
        return factory(**fields)
    except TypeError as error:
        raise ValueError(f"bad declaration: {error}") from error


def build_by_kind(
    factories: Mapping[str, Callable[..., Declared]], data: Declaration
) -> Declared:
    """Build an object using the factory selected by the declaration's `kind` field."""
    fields = normalize_fields(data)
    kind = fields.pop("kind", None)
    factory = factories.get(snake_case(str(kind)))
    if factory is None:
        raise ValueError(f"unknown kind {kind!r}; choose from {', '.join(factories)}")
    return build_from_fields(factory, fields)


def validate_probability(probability: float) -> None:
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies in 0..1, not {probability}")
