"""Project a table using a declarative column mapping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from synthledger.functions.columns import column, require_columns
from synthledger.functions.draws import RandomStream
from synthledger.plans.declarations import (
    Declaration,
    build_from_fields,
    normalize_fields,
)
from synthledger.plans.generators import (
    Generator,
    GenerationContext,
    generator_from_data,
)
from synthledger.plans.specs import parse_data_type


@dataclass(frozen=True)
class ColumnMapping:
    """Maps `source_column` to `target_column`, optionally casting it or generating new values."""

    source_column: str
    target_column: str
    type: DataType | None = None
    generator: Generator | None = None

    @classmethod
    def from_data(cls, data: Declaration) -> ColumnMapping:
        fields = normalize_fields(data)
        if "type" in fields:
            fields["type"] = parse_data_type(fields["type"])
        if "generator" in fields:
            fields["generator"] = generator_from_data(fields["generator"])
        return build_from_fields(cls, fields)


def map_columns(
    rows: DataFrame,
    mappings: Sequence[ColumnMapping],
    context: GenerationContext | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Select the mapped columns. Generated values are seeded by `key` (default: the first column)."""
    require_columns(
        rows.columns, (mapping.source_column for mapping in mappings), "the mapping"
    )
    context = context or GenerationContext()
    random_stream = RandomStream(context.seed, *(key or rows.columns[:1])) / "mapping"

    def apply_mapping(mapping: ColumnMapping) -> Column:
        value = column(mapping.source_column)
        if mapping.generator:
            value = mapping.generator.values_for(
                random_stream / mapping.target_column, context
            )
        data_type = mapping.type or rows.schema[mapping.source_column].dataType
        return value.cast(data_type).alias(mapping.target_column)

    return rows.select(*map(apply_mapping, mappings))
