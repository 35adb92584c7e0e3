"""Scenarios: ordered steps that generate and transform multiple tables."""

from __future__ import annotations

from dataclasses import dataclass

from synthledger.plans.declarations import (
    Declaration,
    build_from_fields,
    normalize_fields,
)
from synthledger.plans.specs import TableSpec
from synthledger.plans.transformations import TransformBatch


@dataclass(frozen=True)
class GenerateStep:
    """Append `row_count` rows to a table, then transform the whole table.

    `key` lists the columns that identify a row for random transformations. It defaults to the
    first column.
    """

    table: TableSpec
    row_count: int
    transformations: tuple[TransformBatch, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        return self.table.name


@dataclass(frozen=True)
class TransformStep:
    """Transform an existing table."""

    table_name: str
    transformations: tuple[TransformBatch, ...]
    key: tuple[str, ...] = ()


Step = GenerateStep | TransformStep


@dataclass(frozen=True)
class Scenario:
    """Steps that run in order, each seeing the changes made by earlier steps."""

    steps: tuple[Step, ...]
    name: str = ""
    description: str = ""

    @classmethod
    def from_data(cls, data: Declaration) -> Scenario:
        fields = normalize_fields(data)
        fields["steps"] = tuple(map(_step_from_data, fields.get("steps", ())))
        return build_from_fields(cls, fields)

    @property
    def specs(self) -> list[TableSpec]:
        return [step.table for step in self.steps if isinstance(step, GenerateStep)]

    @property
    def table_names(self) -> list[str]:
        return list(dict.fromkeys(step.table_name for step in self.steps))

    def list_names(self) -> set[str]:
        """Return the names of the value lists that the generated tables sample from."""
        return {name for spec in self.specs for name in spec.list_names()}


def _step_from_data(data: Declaration) -> Step:
    fields = normalize_fields(data)
    fields["transformations"] = tuple(
        map(TransformBatch.from_data, fields.get("transformations", ()))
    )
    if "table" not in fields:
        return build_from_fields(TransformStep, fields)
    return build_from_fields(
        GenerateStep, {**fields, "table": TableSpec.from_data(fields["table"])}
    )
