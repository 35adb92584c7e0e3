"""Hidden partitioning: partition columns derived from data columns.

Callers only reference source column values. The layout adds the partition columns on write and the
matching partition filters on read.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import asdict, astuple, dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_format,
    lit,
    pmod,
    substring,
    url_decode,
    url_encode,
    xxhash64,
)

from synthledger.functions.columns import column
from synthledger.functions.text import empty_to_null


@dataclass(frozen=True)
class PartitionField(ABC):
    """A single partition level, derived from the `source` column."""

    kind: ClassVar[str]
    source: str

    @property
    def name(self) -> str:
        """The partition column name, including any options, e.g. `id_bucket32`."""
        source, *options = astuple(self)
        return f"{source}_{self.kind}{''.join(map(str, options))}"

    @abstractmethod
    def of(self, value: Column) -> Column:
        """Compute the partition value for a source column value."""

    def label(self) -> Column:
        """Return a scanned row's partition value, formatted for reports."""
        return column(self.name)


@dataclass(frozen=True)
class BucketPartition(PartitionField):
    """Partition by hash into `count` buckets, numbered from 0."""

    kind = "bucket"
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("a layout needs at least one bucket")

    def of(self, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self.count)).cast("int")


@dataclass(frozen=True)
class MonthPartition(PartitionField):
    """Partition by calendar month, formatted as YYYY-MM."""

    kind = "month"

    def of(self, value: Column) -> Column:
        return date_format(value.cast("date"), "yyyy-MM")


@dataclass(frozen=True)
class PrefixPartition(PartitionField):
    """Partition by the first `length` characters, URL-encoded to be safe on any file system."""

    kind = "prefix"
    length: int = 2

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a prefix needs at least one character")

    def of(self, value: Column) -> Column:
        return url_encode(
            substring(empty_to_null(value.cast("string")), 1, self.length)
        )

    def label(self) -> Column:
        return url_decode(column(self.name))


_PARTITION_FIELD_TYPES = {
    field.kind: field for field in (BucketPartition, MonthPartition, PrefixPartition)
}


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partition fields, outermost first. Empty for an unpartitioned table."""

    fields: tuple[PartitionField, ...] = ()

    @classmethod
    def of(cls, *fields: PartitionField) -> PartitionLayout:
        return cls(fields)

    @classmethod
    def from_data(cls, specs: Iterable[Mapping[str, Any]]) -> PartitionLayout:
        return cls(
            tuple(
                _PARTITION_FIELD_TYPES[spec["kind"]](**spec["options"])
                for spec in specs
            )
        )

    def to_data(self) -> list[dict[str, Any]]:
        return [{"kind": field.kind, "options": asdict(field)} for field in self.fields]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def sources(self) -> list[str]:
        return list(dict.fromkeys(field.source for field in self.fields))

    @property
    def buckets(self) -> int:
        """The number of partitions produced by hash bucketing alone."""
        return math.prod(
            field.count for field in self.fields if isinstance(field, BucketPartition)
        )

    def located(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns to `rows`."""
        return rows.withColumns(
            {field.name: field.of(column(field.source)) for field in self.fields}
        )

    def grouped(self, rows: DataFrame, *outer_cols: str) -> DataFrame:
        """Add the partition columns, then rebalance by `outer_cols` and the partition columns.

        Rebalancing keeps the file count per partition low and splits skewed partitions across tasks.
        """
        partition_cols = [column(name) for name in (*outer_cols, *self.names)]
        return (
            self.located(rows).hint("rebalance", *partition_cols)
            if partition_cols
            else rows
        )

    def arranged(self, rows: DataFrame, *outer_cols: str) -> DataFrame:
        """Rebalance and sort `rows` for writing by applying `grouped`, then `in_file_order`."""
        return self.in_file_order(self.grouped(rows, *outer_cols), *outer_cols)

    def in_file_order(self, partitioned_df: DataFrame, *outer_cols: str) -> DataFrame:
        """Sort within each task by partition and source columns so lookups can skip Parquet pages."""
        sort_cols = [column(name) for name in (*outer_cols, *self.names, *self.sources)]
        return (
            partitioned_df.sortWithinPartitions(*sort_cols)
            if sort_cols
            else partitioned_df
        )

    def derived_from(self, source_col: str) -> list[PartitionField]:
        """Return the partition fields that a filter on `source_col` can prune."""
        return [field for field in self.fields if field.source == source_col]
