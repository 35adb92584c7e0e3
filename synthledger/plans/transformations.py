"""Declarative column transformations: templates, lookups, typo injection and swaps."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from synthledger.functions.text import TYPO_KINDS, extract_placeholders
from synthledger.plans.declarations import (
    Declaration,
    build_from_fields,
    build_by_kind,
    normalize_fields,
    validate_probability,
)


@dataclass(frozen=True)
class Template:
    """Set `column` to `template`, replacing each `{name}` placeholder with that column's value."""

    column: str
    template: str
    lowercase: bool = False

    @property
    def reads(self) -> list[str]:
        return extract_placeholders(self.template)


@dataclass(frozen=True)
class Mutate:
    """Inject one typo into `column` with the given `probability`, using one of `operations`.

    `record_as` names a ground-truth column that records the kind of typo injected, or "none".
    """

    column: str
    probability: float
    operations: tuple[str, ...] = TYPO_KINDS
    record_as: str | None = None

    def __post_init__(self) -> None:
        validate_probability(self.probability)
        if not self.operations or not set(self.operations) <= set(TYPO_KINDS):
            raise ValueError(f"operations must be some of {', '.join(TYPO_KINDS)}")

    @property
    def reads(self) -> list[str]:
        return [self.column]


@dataclass(frozen=True)
class Lookup:
    """Set `column` to `from_column` of the matching row in `from_table`.

    The join keys are `target_column` in the transformed table and `lookup_column` in `from_table`.
    Unmatched rows get null, or keep their existing value if `keep_on_miss` is set.
    """

    column: str
    from_table: str
    from_column: str
    target_column: str
    lookup_column: str
    keep_on_miss: bool = False

    @property
    def reads(self) -> list[str]:
        return (
            [self.target_column, self.column]
            if self.keep_on_miss
            else [self.target_column]
        )


@dataclass(frozen=True)
class Swap:
    """Swap the values of two columns with the given `probability`.

    `record_as` names a column that records whether the swap was applied.
    """

    column1: str
    column2: str
    probability: float
    record_as: str | None = None

    def __post_init__(self) -> None:
        validate_probability(self.probability)

    @property
    def reads(self) -> list[str]:
        return [self.column1, self.column2]


Assignment = Template | Mutate | Lookup
Transformation = Assignment | Swap


@dataclass(frozen=True)
class TransformBatch:
    """A group of transformations applied together.

    Swaps run first, in order. All assignments are then evaluated against the swapped row, so an
    assignment that depends on another's result must go in a later batch.
    """

    transformations: tuple[Transformation, ...] = ()
    description: str = ""

    def __post_init__(self) -> None:
        assignment_counts = Counter(
            step.column for step in self.transformations if not isinstance(step, Swap)
        )
        duplicate_columns = [
            name for name, count in assignment_counts.items() if count > 1
        ]
        if duplicate_columns:
            raise ValueError(f"a batch assigns twice to {', '.join(duplicate_columns)}")

    @classmethod
    def of(cls, *transformations: Transformation) -> TransformBatch:
        return cls(transformations)

    @classmethod
    def from_data(cls, data: Declaration) -> TransformBatch:
        fields = normalize_fields(data)
        declarations = fields.get("transformations", ())
        fields["transformations"] = tuple(
            build_by_kind(_TRANSFORMATION_FACTORIES, step) for step in declarations
        )
        return build_from_fields(cls, fields)

    @property
    def lookup_tables(self) -> set[str]:
        return {
            step.from_table for step in self.transformations if isinstance(step, Lookup)
        }


def _build_lookup(join_on: Declaration | None = None, **fields: str) -> Lookup:
    return Lookup(**fields, **normalize_fields(join_on or {}))


_TRANSFORMATION_FACTORIES = {
    "template": Template,
    "mutate": Mutate,
    "lookup": _build_lookup,
    "swap": Swap,
}
