"""Read and write a partitioned Parquet table.

Each write goes to its own directory, `<table>/_load=<id>/_batch=<n>/<partitions>`, and returns a
`Change`. The data is only visible after `Store.commit`, so a failed job leaves the table
unchanged.
"""

from __future__ import annotations

import operator
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from synthledger.functions.columns import column, quoted, require_columns
from synthledger.session import (
    WIDE_ROW_CONF,
    get_total_cores,
    default_settings,
    estimate_size_bytes,
)
from synthledger.sources.folders import HadoopFolder
from synthledger.sources.layouts import BucketPartition, PartitionLayout, MonthPartition

_LOAD_COL = "_load"
BATCH_COL = "_batch"
FILE_PATH_COL = "_metadata.file_path"

# Lookups that match more partitions than this skip pruning and scan all partitions.
MAX_LISTED_PARTITIONS = 10_000
# Searches and edits that match more files than this fall back to the full table.
MAX_LISTED_FILES = 100_000
# Up to this size, a single scan of all columns is faster than running a second Spark job.
MAX_DIRECT_SEARCH_BYTES = 128 * 2**20

# Per-file overhead dominates small writes to many partitions, so they should use every core.
_MANY_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}

# Each row group gets the smallest Bloom filter (1 to 256 KB) with a false positive rate of at most
# 1%. The row count limit keeps row groups within the capacity of the largest filter.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.candidates.number#{}": "9",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(256 * 2**10),
    "parquet.block.row.count.limit": "200000",
}

# The fixed schema of Spark's binaryFile data source.
_FILE_LISTING_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("modificationTime", "timestamp")
    .add("length", "long")
    .add("content", "binary")
)


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, schema and partition layout.

    `searched` lists unsorted columns used for point lookups. They are written with Parquet Bloom
    filters, so a scan for a few values can skip row groups that contain none of them.
    """

    name: str
    schema: StructType
    layout: PartitionLayout = PartitionLayout()
    searched: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(f"not a usable table name: {self.name!r}")
        require_columns(
            self.schema.names, self.layout.sources, f"the layout of {self.name}"
        )
        require_columns(self.schema.names, self.searched, f"the search of {self.name}")

    def extended(self, **columns: DataType) -> TableDefinition:
        """Return a copy with the given nullable columns appended to the schema."""
        new_fields = (
            StructField(name, data_type) for name, data_type in columns.items()
        )
        return replace(self, schema=StructType([*self.schema.fields, *new_fields]))

    def conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast `rows` to the table schema, filling missing nullable columns with null.

        Parquet does not enforce NOT NULL, so a null in a required column fails the job here.
        """
        input_fields = {field.name: field for field in rows.schema}
        required_cols = [field.name for field in self.schema if not field.nullable]
        require_columns(input_fields, required_cols, f"the table {self.name}")
        table_cols = (
            self._conformed(field, input_fields.get(field.name))
            for field in self.schema
        )
        return rows.select(*table_cols, *map(quoted, extra_cols))

    def _conformed(
        self, expected: StructField, actual: StructField | None
    ) -> Column | str:
        needs_null_check = (
            actual is not None and actual.nullable and not expected.nullable
        )
        if (
            actual is not None
            and actual.dataType == expected.dataType
            and not needs_null_check
        ):
            return quoted(expected.name)
        value = (column(expected.name) if actual else lit(None)).cast(expected.dataType)
        if needs_null_check:
            message = f"required column {self.name}.{expected.name} holds a null"
            value = coalesce(value, raise_error(message))
        return value.alias(expected.name)


@dataclass(frozen=True)
class Change:
    """Directories or files added to and removed from a table, relative to the table root."""

    table: str
    added: tuple[str, ...] = ()
    retired: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSnapshot:
    """A table as of a given commit. Reads are isolated from later commits."""

    spark: SparkSession
    definition: TableDefinition
    folder: str
    paths: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.definition.name

    @property
    def layout(self) -> PartitionLayout:
        return self.definition.layout

    @cached_property
    def scan(self) -> DataFrame:
        """The table scan, including partition columns and Spark's `_metadata` column."""
        return self._load("parquet", self.definition.schema)

    def read(self) -> DataFrame:
        """Read the table with only its declared columns."""
        return self.scan.drop(*self.layout.names)

    def where_equal(self, col_name: str, value: object) -> DataFrame:
        """Return the rows where `col_name` equals `value`, pruning partitions where possible."""
        literal = self._literal(col_name, value)
        df = self.scan.filter(column(col_name) == literal)
        for field in self.layout.derived_from(col_name):
            df = df.filter(column(field.name).eqNullSafe(field.of(literal)))
        return df.drop(*self.layout.names)

    def search(self, col_name: str, value: object) -> DataFrame:
        """Like `where_equal`, but for a rare value in a column that cannot prune partitions.

        `searched` columns use their Bloom filters to skip row groups. For any other column of a
        large table, scan that column first, then read full rows only from the matching files.
        """
        has_bloom_filter = col_name in self.definition.searched
        if (
            has_bloom_filter
            or estimate_size_bytes(self.scan) <= MAX_DIRECT_SEARCH_BYTES
        ):
            return self.where_equal(col_name, value)
        matched_df = self.scan.filter(
            column(col_name) == self._literal(col_name, value)
        )
        files = [
            row[0]
            for row in matched_df.select(FILE_PATH_COL)
            .distinct()
            .take(MAX_LISTED_FILES + 1)
        ]
        snapshot = self.only(files) if len(files) <= MAX_LISTED_FILES else self
        return snapshot.where_equal(col_name, value)

    def where_between(
        self, col_name: str, low: object = None, high: object = None
    ) -> DataFrame:
        """Return the rows within the inclusive bounds, pruning month partitions outside them."""
        df = self.scan
        month_fields = [
            field
            for field in self.layout.derived_from(col_name)
            if isinstance(field, MonthPartition)
        ]
        for bound, compare in ((low, operator.ge), (high, operator.le)):
            if bound is not None:
                literal = self._literal(col_name, bound)
                df = df.filter(compare(column(col_name), literal))
                for month_field in month_fields:
                    df = df.filter(
                        compare(column(month_field.name), month_field.of(literal))
                    )
        return df.drop(*self.layout.names)

    def partitions_holding(self, keys_df: DataFrame, col_name: str) -> DataFrame:
        """Return all rows of the partitions that may contain a `col_name` value from `keys_df`."""
        df = self.scan
        key_col = column(col_name).cast(self.definition.schema[col_name].dataType)
        for field in self.layout.derived_from(col_name):
            partitions = (
                keys_df.select(field.of(key_col))
                .distinct()
                .take(MAX_LISTED_PARTITIONS + 1)
            )
            if len(partitions) <= MAX_LISTED_PARTITIONS:
                partition_col = column(field.name)
                df = df.filter(
                    partition_col.isin([row[0] for row in partitions])
                    | partition_col.isNull()
                )
        return df.drop(*self.layout.names)

    def files(self) -> DataFrame:
        """List the data files as `file`, `bytes` and partition columns, without opening them."""
        if self.scan.inputFiles():
            files_df = self._load("binaryFile", _FILE_LISTING_SCHEMA)
        else:  # The binaryFile source fails when there are no input files.
            files_df = self.scan.withColumn("length", col("_metadata.file_size"))
        return files_df.select(
            col(FILE_PATH_COL).alias("file"),
            col("length").alias("bytes"),
            *map(quoted, self.layout.names),
        )

    def at(self, paths: Iterable[str]) -> TableSnapshot:
        """Return a snapshot of the given `Change` paths, whether or not they are active."""
        return replace(self, paths=tuple(paths))

    def only(self, files: Iterable[str]) -> TableSnapshot:
        """Return a snapshot restricted to the given file URIs."""
        return self.at(map(self._relative, files))

    def append(self, rows: DataFrame, *, arranged: bool = False) -> Change:
        """Append `rows` and return the uncommitted change.

        Rows are rebalanced by partition first, unless they come from `PartitionLayout.arranged` or
        `arranged` is set to indicate that they are already distributed across tasks as intended.
        """
        path = f"{_new_load_dir_name()}/{BATCH_COL}=0"
        self._write(rows, path, [], arranged)
        return Change(self.name, (path,))

    def append_batches(
        self, rows: DataFrame, *, arranged: bool = False
    ) -> dict[int, Change]:
        """Write multiple batches in one job and return a change for each `BATCH_COL` value."""
        load_dir = _new_load_dir_name()
        self._write(rows, load_dir, [BATCH_COL], arranged)
        return {
            int(name.removeprefix(f"{BATCH_COL}=")): Change(
                self.name, (f"{load_dir}/{name}",)
            )
            for name in HadoopFolder(self.spark, self.folder).names_in(load_dir)
            if name.startswith(f"{BATCH_COL}=")
        }

    def overwrite(self, rows: DataFrame, *, arranged: bool = False) -> Change:
        """Write `rows` and return a change that replaces all existing data."""
        return replace(self.append(rows, arranged=arranged), retired=self.paths)

    def rewrite(
        self, files: Iterable[str], rows: DataFrame, *, arranged: bool = False
    ) -> Change:
        """Write `rows` and return a change that replaces `files`, leaving other files in place.

        An unaffected partition is tracked as a single directory path, regardless of its file count.
        """
        replaced_files = set(map(self._relative, files))
        affected_paths = {
            path for file in replaced_files for path in _get_path_hierarchy(file)
        }
        removed_paths = affected_paths.intersection(self.paths)
        current_files = (
            map(self._relative, self.scan.inputFiles())
            if removed_paths - replaced_files
            else ()
        )
        retained_paths = {
            next(path for path in hierarchy if path not in affected_paths)
            for hierarchy in map(_get_path_hierarchy, current_files)
            if hierarchy[-1] not in replaced_files
            and not removed_paths.isdisjoint(hierarchy)
        }
        change = self.append(rows, arranged=arranged)
        return Change(
            self.name,
            (*sorted(retained_paths), *change.added),
            tuple(sorted(removed_paths)),
        )

    def _literal(self, col_name: str, value: object) -> Column:
        """Return `value` as a literal of the column's type, since hashes are type-dependent."""
        string_literal = lit(None if value is None else str(value))
        return string_literal.cast(self.definition.schema[col_name].dataType)

    def _load(self, file_format: str, columns: StructType) -> DataFrame:
        # Explicit partition types prevent a prefix such as "01" from being inferred as a number.
        partition_fields = [
            StructField(
                field.name,
                IntegerType() if isinstance(field, BucketPartition) else StringType(),
            )
            for field in self.layout.fields
        ]
        load_fields = [
            StructField(name, StringType()) for name in (_LOAD_COL, BATCH_COL)
        ]
        schema = StructType([*columns.fields, *load_fields, *partition_fields])
        paths = [f"{self.folder}/{path}" for path in self.paths]
        options = {"basePath": self.folder} if paths else {}
        # Spark lists files with one task per directory by default; one per core is much faster.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_total_cores(
                self.spark
            )
        }
        with default_settings(self.spark, listing_conf):
            return self.spark.read.load(paths, file_format, schema, **options).drop(
                _LOAD_COL, BATCH_COL
            )

    def _write(
        self, rows: DataFrame, path: str, outer_cols: list[str], arranged: bool
    ) -> None:
        partition_cols = [*outer_cols, *self.layout.names]
        if self._is_located(rows):
            rows = self.definition.conform(rows, *partition_cols)
        elif arranged:
            rows = self.layout.located(self.definition.conform(rows, *outer_cols))
        else:
            rows = self.layout.arranged(
                self.definition.conform(rows, *outer_cols), *outer_cols
            )
        writer = rows.write.partitionBy(*partition_cols)
        for col_name in self.definition.searched:
            writer.options(
                **{
                    key.format(col_name): value
                    for key, value in _BLOOM_FILTER_OPTIONS.items()
                }
            )
        with default_settings(
            rows.sparkSession,
            WIDE_ROW_CONF | (_MANY_FILES_CONF if partition_cols else {}),
        ):
            writer.parquet(f"{self.folder}/{path}")

    def _is_located(self, rows: DataFrame) -> bool:
        """Check that `rows` has the partition columns and that their source columns need no cast."""
        table_schema = self.definition.schema
        return bool(self.layout.fields) and all(
            field.name in rows.columns
            and rows.schema[field.source].dataType
            == table_schema[field.source].dataType
            for field in self.layout.fields
        )

    def _relative(self, uri: str) -> str:
        depth = len(self.layout.fields) + 3
        return "/".join(unquote(uri).split("/")[-depth:])


def _new_load_dir_name() -> str:
    return f"{_LOAD_COL}={uuid.uuid4().hex}"


def _get_path_hierarchy(file: str) -> list[str]:
    """Return a file's ancestor directories, outermost first, followed by the file path itself."""
    return list(accumulate(file.split("/"), lambda parent, name: f"{parent}/{name}"))
