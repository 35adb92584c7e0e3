"""String expressions for template rendering, normalization and typo injection."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    greatest,
    length,
    lit,
    lower,
    overlay,
    when,
)

from synthledger.functions.columns import column
from synthledger.functions.draws import RandomStream

TYPO_KINDS = ("replace", "delete", "insert")
TYPO_CHAR = "X"

_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def extract_placeholders(template: str) -> list[str]:
    """Return the column names referenced by a template's `{name}` placeholders."""
    return _PLACEHOLDER.findall(template)


def render_template(template: str) -> Column:
    """Replace each `{name}` with that column's string value. Return null if any value is null."""
    segments = [
        column(segment).cast("string") if index % 2 else lit(segment)
        for index, segment in enumerate(_PLACEHOLDER.split(template))
        if segment
    ]
    return concat(*segments)


def lower_case(text: Column) -> Column:
    """Lowercase using the Unicode root collation, so the JVM locale cannot affect the result."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def inject_typo(text: Column, typo_kind: Column, rng: RandomStream) -> Column:
    """Replace, delete or insert TYPO_CHAR after one uniformly sampled character of `text`.

    `typo_kind` is one of TYPO_KINDS; any other value leaves the text unchanged.
    """
    position = (rng.below(greatest(length(text), lit(1))) + 1).cast("int")
    typo_char = lit(TYPO_CHAR)
    return (
        when(typo_kind == "replace", overlay(text, typo_char, position, 1))
        .when(typo_kind == "delete", overlay(text, lit(""), position, 1))
        .when(typo_kind == "insert", overlay(text, typo_char, position + 1, 0))
        .otherwise(text)
    )
