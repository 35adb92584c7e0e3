"""Table specs: typed columns, each with a generator and a null probability."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from synthledger import schemas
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
from synthledger.sources.layouts import PartitionLayout
from synthledger.sources.tables import TableDefinition

# Maps the type names used in declarations to Spark types.
SPARK_TYPES = {
    "integer": schemas.INT,
    "bigint": schemas.LONG,
    "float": schemas.DOUBLE,
    "string": schemas.STRING,
    "boolean": schemas.BOOLEAN,
    "datetime": schemas.TIMESTAMP_NTZ,
    "date": schemas.DATE,
}


def parse_data_type(name: str) -> DataType:
    """Return the Spark type for a name in SPARK_TYPES or for `decimal(precision,scale)`."""
    if name.startswith("decimal(") and name.endswith(")"):
        return DecimalType(*map(int, name.removeprefix("decimal(")[:-1].split(",")))
    if name not in SPARK_TYPES:
        raise ValueError(
            f"unknown type {name!r}; choose from {', '.join(SPARK_TYPES)} or decimal(p,s)"
        )
    return SPARK_TYPES[name]


@dataclass(frozen=True)
class ColumnSpec:
    """Specification of a generated column. `null_probability` applies only if it is `nullable`.

    Set `draws_of` to reuse another column's random stream. With identical generators, the two
    columns then have identical values.
    """

    name: str
    type: DataType
    generator: Generator
    nullable: bool = False
    null_probability: float = 0.0
    draws_of: str | None = None

    @classmethod
    def from_data(cls, data: Declaration) -> ColumnSpec:
        fields = normalize_fields(data)
        fields["type"] = parse_data_type(str(fields.get("type")))
        fields["generator"] = generator_from_data(fields.get("generator", {}))
        return build_from_fields(cls, fields)

    @property
    def null_share(self) -> float:
        return min(1.0, max(0.0, self.null_probability)) if self.nullable else 0.0

    def expression(self, table_rng: RandomStream, context: GenerationContext) -> Column:
        """Build the expression that generates the column's values, cast to its type."""
        rng = table_rng / (self.draws_of or self.name)
        value = self.generator.values_for(rng / "value", context).cast(self.type)
        if self.null_share:
            value = when((rng / "present").chance(1 - self.null_share), value)
        return value.alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """Specification of a generated table."""

    name: str
    columns: tuple[ColumnSpec, ...]
    description: str = ""
    layout: PartitionLayout = PartitionLayout()

    def __post_init__(self) -> None:
        names = [name.lower() for name in self.column_names]
        if not names or len(set(names)) < len(names):
            raise ValueError(
                f"{self.name} needs at least one column, and distinct column names"
            )

    @classmethod
    def from_data(cls, data: Declaration) -> TableSpec:
        fields = normalize_fields(data)
        fields["columns"] = tuple(map(ColumnSpec.from_data, fields.get("columns", ())))
        fields["layout"] = PartitionLayout.from_data(fields.get("layout", ()))
        return build_from_fields(cls, fields)

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def definition(self) -> TableDefinition:
        fields = [
            StructField(spec.name, spec.type, spec.nullable) for spec in self.columns
        ]
        return TableDefinition(self.name, StructType(fields), self.layout)

    def list_names(self) -> set[str]:
        """Return the names of the value lists that the columns sample from."""
        return {
            name for column in self.columns for name in column.generator.list_names()
        }

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.column_names.index(name)]

    def select(self, names: Iterable[str]) -> TableSpec:
        """Return a copy with only the named columns, in the given order."""
        return replace(self, columns=tuple(map(self.column, names)))

    def with_columns(self, *columns: ColumnSpec) -> TableSpec:
        """Return a copy with existing columns replaced by name and new columns appended."""
        columns_by_name = {column.name: column for column in (*self.columns, *columns)}
        return replace(self, columns=tuple(columns_by_name.values()))
