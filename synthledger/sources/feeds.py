"""Parquet file sources for Structured Streaming, with a bounded number of files per trigger."""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    percentile_approx,
    rand,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructType

from synthledger.functions.columns import column, quoted
from synthledger.session import get_total_cores
from synthledger.sources.folders import HadoopFolder
from synthledger.sources.inputs import file_uri_column
from synthledger.sources.store import Store, progress_key
from synthledger.sources.tables import TableDefinition

FILE_COL = "_file"
MAX_ROWS_PER_FILE = 100_000
TARGET_ROWS_PER_TASK = 1_000_000
TARGET_BYTES_PER_TASK = 64 * 2**20
SAMPLES_PER_TASK = 1024


class FileKeyRange(NamedTuple):
    """A file's minimum key (`first`), maximum key (`last`) and row count (`rows`). Sorts by key."""

    first: int
    last: int
    rows: int
    file: str


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source that reads the columns in `schema` from a Parquet file or directory.

    Each trigger reads at most `max_files` files, which defaults to one per core.
    """

    spark: SparkSession
    path: str
    schema: StructType
    max_files: int | None = None

    def __post_init__(self) -> None:
        if self.max_files is not None and self.max_files < 1:
            raise ValueError("a trigger needs at least one file")

    @property
    def name(self) -> str:
        """A stable identifier derived from the path and column names."""
        return _digest(
            f"{HadoopFolder(self.spark, self.path).path} {self.schema.names}"
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over existing and newly arriving files."""
        # The file source accepts a single file only if its path is a glob pattern.
        glob_pattern = re.sub(r"([^/])/*$", r"[\1]", self.path)
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.option(
            "maxFilesPerTrigger", self.max_files or get_total_cores(self.spark)
        )
        # The default maxFileAge would skip files over a week older than the newest file seen.
        return reader.option("maxFileAge", "36500d").parquet(
            glob_pattern, recursiveFileLookup=True
        )

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Batch-read `files` (all files by default), adding each row's file URI as FILE_COL."""
        paths = [self.path] if files is None else map(unquote, files)
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.withColumn(FILE_COL, file_uri_column())


class Feed:
    """A directory in the store for a table's published rows. It resets when the table is truncated.

    Each file holds at most `file_rows` rows. With an integer `key`, the files of a published batch
    cover disjoint key ranges, so a consumer can read them in order without sorting the backlog.
    """

    def __init__(
        self,
        store: Store,
        table: TableDefinition,
        key: str | None = None,
        file_rows: int = MAX_ROWS_PER_FILE,
    ) -> None:
        self.spark = store.spark
        self.schema = table.schema
        self._key, self._file_rows = key, file_rows
        self._folder = HadoopFolder(
            store.spark, stream_dir(store, f"feed-{table.name}", [table])
        )
        self._folder.make("ready")

    def publish(self, rows: DataFrame, name: str) -> None:
        """Atomically publish `rows` to streams. Publishing the same `name` again is a no-op."""
        ready_dir = f"ready/{_digest(name)}"
        if self._folder.contains(ready_dir):
            return
        rows = rows.select(*map(quoted, self.schema.names))
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        if self._key:
            rows = _range_partition_and_sort(rows, column(self._key))
        writer = rows.write.option("maxRecordsPerFile", self._file_rows)
        writer.parquet(f"{self._folder.path}/{staging_dir}")
        self._folder.publish(staging_dir, ready_dir)

    def source(self, max_files: int | None = None) -> ParquetStreamSource:
        """Return a streaming source over the feed's current and future published files."""
        return ParquetStreamSource(
            self.spark, f"{self._folder.path}/ready", self.schema, max_files
        )


def rate_limit_source(
    store: Store,
    source: ParquetStreamSource,
    rows: int,
    *,
    key: str | None = None,
    min_triggers: int = 1,
) -> ParquetStreamSource:
    """Limit `source` to `rows` rows per trigger, or fewer if needed to reach `min_triggers`.

    Files are read in place where possible. Spark only reads whole files per trigger, so they are
    first split into a feed if a file is too large, there is only one file, or their `key` ranges
    overlap. This decision is persisted, and later calls copy only new files.
    """
    if min(rows, min_triggers) < 1:
        raise ValueError("batch sizes must be positive")
    file_ranges = get_file_key_ranges(source.read(), key)
    total_rows = sum(r.rows for r in file_ranges)
    max_file_rows = max((r.rows for r in file_ranges), default=1)
    rows_per_trigger = min(rows, math.ceil(total_rows / min_triggers) or 1)
    has_overlap = any(curr.first < prev.last for prev, curr in pairwise(file_ranges))
    needs_split = total_rows > rows_per_trigger and (
        max_file_rows > rows or len(file_ranges) == 1 or has_overlap
    )

    feed_name = f"cut-{source.name}"
    prev_state = store.progress(feed_name, {"cut": needs_split, "copies": []})
    new_files = (
        sorted({r.file for r in file_ranges}.difference(*prev_state["copies"]))
        if prev_state["cut"]
        else []
    )
    state = {
        **prev_state,
        "copies": (
            [*prev_state["copies"], new_files] if new_files else prev_state["copies"]
        ),
    }
    if state != store.progress(feed_name):
        store.commit([], {feed_name: state})
    if not state["cut"]:
        return replace(source, max_files=max(1, rows_per_trigger // max_file_rows))
    feed = Feed(
        store,
        TableDefinition(feed_name, source.schema),
        key,
        min(rows_per_trigger, TARGET_ROWS_PER_TASK),
    )
    for batch_index, batch_files in enumerate(state["copies"]):
        feed.publish(source.read(batch_files), str(batch_index))
    # Range partitioning writes fewer rows per file when rows are wide, so more files fit in a trigger.
    split_ranges = get_file_key_ranges(feed.source().read(), key) if key else []
    return feed.source(
        max(
            1,
            rows_per_trigger
            // max((r.rows for r in split_ranges), default=TARGET_ROWS_PER_TASK),
        )
    )


def get_file_key_ranges(rows: DataFrame, key: str | None) -> list[FileKeyRange]:
    """Return the sorted key ranges of the files in FILE_COL. A null or missing key counts as 0.

    This collects one entry per non-empty file, as many as Spark's file source already tracks.
    """
    key_col = zeroifnull(column(key)) if key else lit(0)
    file_stats_df = rows.groupBy(FILE_COL).agg(
        F.min(key_col), F.max(key_col), count("*")
    )
    return sorted(
        FileKeyRange(*stats, file) for file, *stats in file_stats_df.collect()
    )


def stream_dir(store: Store, name: str, tables: Sequence[TableDefinition]) -> str:
    """Return a feed or checkpoint directory that stays the same until all `tables` are truncated.

    This prevents duplicates: a stream restarts from scratch only when none of its output remains.
    """
    generation_key = f"folder {name}"
    table_keys = [progress_key(table.name, generation_key) for table in tables]
    table_generations = [store.progress(key, 0) for key in table_keys]
    generation = max(table_generations) or store.progress(generation_key, 0) + 1
    if min(table_generations) < generation:
        store.commit([], dict.fromkeys([*table_keys, generation_key], generation))
    return f"{store.root}/_streams/{name}/{generation}"


def _range_partition_and_sort(rows: DataFrame, key: Column) -> DataFrame:
    """Range-partition `rows` by `key` and sort within each partition.

    Each partition holds at most roughly TARGET_ROWS_PER_TASK rows and TARGET_BYTES_PER_TASK bytes.
    Spark's range partitioner balances row counts, so a run of wide rows would skew one task. Here
    the boundaries come from a sample weighted by row size.
    """
    row_weight = _weight(rows.schema)
    num_partitions = (
        rows.agg(zeroifnull(F.sum(row_weight))).first()[0] // TARGET_BYTES_PER_TASK + 1
    )
    if num_partitions == 1:
        return rows.repartition(1).sortWithinPartitions(key)
    samples_per_row = (
        row_weight * SAMPLES_PER_TASK / TARGET_BYTES_PER_TASK + rand(0)
    ).cast("int")
    sample_df = rows.select(explode(array_repeat(key, samples_per_row)).alias("key"))
    quantiles = [index / num_partitions for index in range(1, num_partitions)]
    boundaries = sample_df.agg(
        percentile_approx("key", quantiles, 100 * num_partitions)
    ).first()[0]
    return rows.repartitionById(
        num_partitions, _range_partition_id(key, boundaries or [0])
    ).sortWithinPartitions(key)


def _weight(schema: StructType) -> Column:
    """Estimate a row's size in bytes, with a minimum that caps a task at TARGET_ROWS_PER_TASK rows.

    Values are measured directly because compressed file size is a poor proxy for in-memory size.
    """
    fixed_width_types = (BooleanType, DatetimeType, NumericType)
    variable_width_cols = (
        column(field.name)
        for field in schema
        if not isinstance(field.dataType, fixed_width_types)
    )
    byte_lengths = (
        zeroifnull(octet_length(col.cast("string"))) for col in variable_width_cols
    )
    row_bytes = sum(byte_lengths, lit(8 * len(schema)).cast("long"))
    return greatest(
        row_bytes, lit(math.ceil(TARGET_BYTES_PER_TASK / TARGET_ROWS_PER_TASK))
    )


def _range_partition_id(key: Column, boundaries: list[int]) -> Column:
    """Count the sorted `boundaries` below `key` using binary search. A null key maps to 0."""

    def advance(position: Column, step: Column) -> Column:
        is_below_key = try_element_at(lit(boundaries), position + step) < key
        return when(is_below_key, position + step).otherwise(position)

    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]
