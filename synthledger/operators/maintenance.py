"""Table maintenance: compaction, column statistics and size reports."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructField

from synthledger.functions.columns import column
from synthledger.operators.frames import coalesce_for_sketch
from synthledger.session import get_total_cores
from synthledger.sources import catalog
from synthledger.sources.inputs import data_files, create_small_df
from synthledger.sources.store import Store
from synthledger.sources.tables import FILE_PATH_COL, TableSnapshot, TableDefinition

SMALL_FILE_BYTES = 10 * 2**20
TARGET_FILE_BYTES = 128 * 2**20
MAX_FILES_PER_PASS = 100_000
PREVIEW_ROWS = 100


@dataclass(frozen=True)
class TableSummary:
    """A table's row count, size in bytes and a sample row."""

    table: str
    row_count: int
    total_bytes: int
    sample_row: dict[str, Any] | None


def preview(rows: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `limit` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return rows.limit(limit)


def build_size_report(rows: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row of `row_count`, `data_files` and `total_bytes` for a table and its files."""
    total_bytes = zeroifnull(F.sum("bytes")).alias("total_bytes")
    file_stats_df = files_df.agg(count("*").alias("data_files"), total_bytes)
    return file_stats_df.select(rows.agg(count("*")).scalar().alias("row_count"), "*")


def summarize(table: TableSnapshot) -> TableSummary:
    """Return a table's row count, size and a sample row, for verifying a load."""
    size_report = build_size_report(table.read(), table.files()).first()
    sample_row = table.read().first()
    return TableSummary(
        table.name,
        size_report.row_count,
        size_report.total_bytes,
        sample_row and sample_row.asDict(),
    )


def find_unreferenced_files(table: TableSnapshot) -> DataFrame:
    """Return `file` and `bytes` for the orphan data files in a table's directory.

    These files were logically removed or never committed. Deleting them is up to the caller, and is
    safe only while no job is using the table.
    """
    return data_files(table.spark, table.folder).join(table.files(), "file", "anti")


def compact(
    store: Store,
    name: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact small files until each partition has at most one, and return the number merged.

    Large files and partitions with one small file are skipped. Each pass rewrites a bounded number
    of files in one atomic commit, so an interruption cannot lose or duplicate data.
    """
    if target_bytes < 2 * small_bytes:
        raise ValueError(
            "the target size must be at least twice the size of a small file"
        )
    merged_count = 0
    table = store.table(name)
    while file_groups := _plan_compaction_groups(table, small_bytes, target_bytes):
        files = [file for group in file_groups for file in group]
        compacted_df = table.layout.in_file_order(
            _repartition_by_file_group(table.only(files), file_groups)
        )
        store.commit([table.rewrite(files, compacted_df, arranged=True)])
        merged_count += len(files)
        table = store.table(name)
    return merged_count


def compact_appends(store: Store, name: str, paths: Iterable[str]) -> None:
    """Compact the small appends at `paths` into one, without listing the rest of the table."""
    table = store.table(name)
    appends = table.at(sorted(set(paths).intersection(table.paths)))
    if len(appends.paths) > 1:
        df = appends.read() if table.layout.fields else appends.read().hint("rebalance")
        store.commit([appends.overwrite(df)])


def _find_compactable_files(table: TableSnapshot, small_bytes: int) -> DataFrame:
    """Return the small files of partitions that have more than one, ordered by partition."""
    small_files_df = table.files().filter(col("bytes") < small_bytes)
    partition_cols = [column(name) for name in table.layout.names]
    if not partition_cols:
        return small_files_df
    with_counts_df = small_files_df.withColumn(
        "_small", count("*").over(Window.partitionBy(*partition_cols))
    )
    return (
        with_counts_df.filter(col("_small") > 1).drop("_small").orderBy(*partition_cols)
    )


def _plan_compaction_groups(
    table: TableSnapshot, small_bytes: int, target_bytes: int
) -> list[list[str]]:
    """Split the compactable files into groups, one per output file."""
    if len(table.scan.inputFiles()) < 2:
        return []
    sizes_by_partition = defaultdict(dict)
    for file, size, *partition_values in _find_compactable_files(
        table, small_bytes
    ).take(MAX_FILES_PER_PASS):
        sizes_by_partition[tuple(partition_values)][file] = size

    partitions_to_compact = [
        file_sizes for file_sizes in sizes_by_partition.values() if len(file_sizes) > 1
    ]
    # When there is little data to compact, smaller output files increase parallelism.
    bytes_per_core = sum(
        sum(file_sizes.values()) for file_sizes in partitions_to_compact
    ) / get_total_cores(table.spark)
    group_bytes = min(target_bytes, max(3 * small_bytes, bytes_per_core))
    file_groups = []
    for file_sizes in partitions_to_compact:
        num_groups = math.ceil(sum(file_sizes.values()) / group_bytes)
        files = sorted(file_sizes, key=file_sizes.get)
        file_groups += [files[offset::num_groups] for offset in range(num_groups)]
    return file_groups


def _repartition_by_file_group(
    table: TableSnapshot, file_groups: list[list[str]]
) -> DataFrame:
    if len(file_groups) == 1:
        return table.scan.coalesce(
            1
        )  # A single group is no larger than the target file size.
    assignments_df = create_small_df(
        table.spark,
        (
            {"_file": file, "_task": task_id}
            for task_id, group in enumerate(file_groups)
            for file in group
        ),
        "_file string, _task int",
    )
    df = table.scan.withColumn("_file", col(FILE_PATH_COL))
    return df.join(broadcast(assignments_df), "_file", "left").repartitionById(
        len(file_groups), "_task"
    )


def compute_column_statistics(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null count, integer min/max and approximate distinct count.

    All statistics are computed in one scan. The distinct count has a standard error of about 1.6%.
    """
    column_stats = array(*map(_statistics, rows.schema.fields))
    return (
        coalesce_for_sketch(rows)
        .agg(column_stats.alias("columns"))
        .select(inline("columns"))
    )


def _statistics(field: StructField) -> Column:
    value = column(field.name)
    integer_value = (
        value if isinstance(field.dataType, IntegralType) else lit(None)
    ).cast("bigint")
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)))
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(value)).alias("null_count"),
        F.min(integer_value).alias("min_value"),
        F.max(integer_value).alias("max_value"),
        hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )


def analyze(store: Store, name: str) -> DataFrame:
    """Refresh a table's optimizer statistics and its user-facing `<name>_statistics` table.

    Returns the rows of `<name>_statistics`. They are computed in a separate scan, because Spark's
    catalog has less accurate distinct counts and may include logically removed files.
    """
    table = store.table(name)
    catalog.analyze_table(table)
    stats_df = compute_column_statistics(table.read())
    stats_table = TableDefinition(f"{name}_statistics", stats_df.schema)
    store.create(stats_table)
    store.overwrite(stats_table.name, stats_df)
    return store.read(stats_table.name)
