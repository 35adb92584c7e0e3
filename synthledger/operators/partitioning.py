"""Compare partition layouts by write time, data distribution and lookup performance."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    count_distinct,
    inline,
    lit,
    row_number,
    try_divide,
)

from synthledger.functions.columns import column, quoted
from synthledger.operators.frames import coalesce_for_sketch, union_all
from synthledger.operators.joins import skew_aware_join, prefilter_by_keys
from synthledger.session import (
    Stopwatch,
    get_total_cores,
    estimate_size_bytes,
    materialize,
)
from synthledger.sources.layouts import (
    BucketPartition,
    PartitionLayout,
    MonthPartition,
    PrefixPartition,
)
from synthledger.sources.store import Store
from synthledger.sources.tables import (
    BATCH_COL,
    FILE_PATH_COL,
    Change,
    TableSnapshot,
    TableDefinition,
)

log = logging.getLogger(__name__)

SORTED_FILE_BYTES = 128 * 2**20


def build_candidate_layouts(key: str, time_col: str) -> dict[str, PartitionLayout]:
    """Return six partition layouts for a table that is queried by `key` and grows by `time_col`."""
    return {
        "none": PartitionLayout(),
        "bucket32": PartitionLayout.of(BucketPartition(key, 32)),
        "month": PartitionLayout.of(MonthPartition(time_col)),
        "prefix": PartitionLayout.of(PrefixPartition(key)),
        "month_prefix": PartitionLayout.of(
            MonthPartition(time_col), PrefixPartition(key)
        ),
        "prefix_month": PartitionLayout.of(
            PrefixPartition(key), MonthPartition(time_col)
        ),
    }


def fill(
    store: Store,
    definition: TableDefinition,
    rows: DataFrame,
    *,
    empty_first: bool = True,
) -> float:
    """Write rows to a table, creating it if missing, and return the write time in milliseconds."""
    store.create(definition)
    table = store.table(definition.name)
    stopwatch = Stopwatch()
    store.commit([table.overwrite(rows) if empty_first else table.append(rows)])
    log.info("filled %s in %.0f ms", table.name, stopwatch.ms)
    return stopwatch.ms


def with_partitions(table: TableSnapshot) -> DataFrame:
    """Return the table's rows with their `month`, `prefix` or `bucket` partition values."""
    partition_cols = (field.label().alias(field.kind) for field in table.layout.fields)
    return table.scan.select(
        *map(quoted, table.definition.schema.names), *partition_cols
    )


def lookup_keys(table: TableSnapshot, keys: DataFrame, time_col: str) -> DataFrame:
    """Return the number of `matches` and their `earliest` time for each distinct key.

    `keys` must have a single column. Partitions that cannot contain any of the keys are pruned.
    """
    (key,) = keys.columns
    candidates_df = prefilter_by_keys(table.partitions_holding(keys, key), keys)
    candidates_df = candidates_df.select(
        quoted(key), quoted(time_col), lit(True).alias("_stored")
    )
    return (
        union_all([keys.withColumn("_asked", lit(True)), candidates_df])
        .groupBy(quoted(key))
        .agg(
            count("_stored").alias("matches"),
            F.min(quoted(time_col)).alias("earliest"),
            F.max("_asked").alias("_asked"),
        )
        .filter("_asked")
        .drop("_asked")
    )


def compute_bucket_distribution(table: TableSnapshot) -> DataFrame:
    """Compute the row count, distinct `keys` and row share per bucket, including empty buckets."""
    (field,) = (
        field for field in table.layout.fields if isinstance(field, BucketPartition)
    )
    bucketed_df = table.scan.select(
        field.label().alias("bucket"),
        column(field.source).alias("key"),
        lit(True).alias("row"),
    )
    all_buckets_df = table.spark.range(field.count).select(
        col("id").cast("int").alias("bucket")
    )
    stats_df = (
        union_all([bucketed_df, all_buckets_df])
        .groupBy("bucket")
        .agg(count("row").alias("row_count"), count_distinct("key").alias("keys"))
        .withColumn("table_rows", F.sum("row_count").over(Window.partitionBy()))
    )
    # Use decimal division: a double can fall just below a rounding midpoint and be rounded down.
    percentage = try_divide(
        (col("row_count") * 100).cast("decimal(18,0)"), col("table_rows")
    )
    return stats_df.withColumn("pct", F.round(percentage, 2).cast("double"))


def find_hot_values(rows: DataFrame, col_name: str, min_share: float) -> DataFrame:
    """Find the column values that account for at least `min_share` of the rows, in a single scan.

    The frequent-items sketch overestimates by less than a quarter of `min_share` and never
    underestimates, so there are no false negatives. Only sketches are shuffled.
    """
    max_items_tracked = math.ceil(12 / min_share)
    sketch = call_function(
        "approx_top_k", column(col_name), lit(max_items_tracked), lit(max_items_tracked)
    )
    return (
        coalesce_for_sketch(rows)
        .agg(count("*").alias("table_rows"), sketch.alias("frequent"))
        .select(inline("frequent"), "table_rows")
        .toDF(col_name, "estimated_rows", "table_rows")
        .filter(col("estimated_rows") >= col("table_rows") * (0.9 * min_share))
    )


def write_sorted(store: Store, table_name: str, rows: DataFrame) -> None:
    """Overwrite an unpartitioned table with `rows`, sorted by the first column with nulls last.

    Files hold disjoint key ranges, so a range filter skips most of them. The last key is written to
    a separate file, which guarantees at least two files regardless of skew, unless all keys are equal.
    """
    table = store.table(table_name)
    key = column(rows.columns[0])
    order = key.asc_nulls_last()
    num_partitions = max(
        get_total_cores(store.spark),
        math.ceil(estimate_size_bytes(rows) / SORTED_FILE_BYTES),
    )
    last_key = rows.select(key).orderBy(key.desc_nulls_first()).limit(1).scalar()
    is_last_key = key.eqNullSafe(last_key).cast("int")
    partitioned_df = rows.repartitionByRange(num_partitions, order).withColumn(
        BATCH_COL, is_last_key
    )
    batch_changes = table.append_batches(
        partitioned_df.sortWithinPartitions(BATCH_COL, order), arranged=True
    )
    store.commit([Change(table_name, retired=table.paths), *batch_changes.values()])


def with_file_positions(table: TableSnapshot) -> DataFrame:
    """Return a sorted table's rows with `file_no` (in key order) and `position` within the file."""
    key = column(table.definition.schema.names[0])
    df = table.scan.withColumns(
        {"_file": col(FILE_PATH_COL), "position": col("_metadata.row_index") + 1}
    )
    file_no = row_number().over(Window.orderBy(asc_nulls_last("first")))
    min_keys_df = df.groupBy("_file").agg(F.min(key).alias("first"))
    file_numbers_df = materialize(
        min_keys_df.select("_file", file_no.alias("file_no"))
    )  # One row per file.
    return skew_aware_join(df, file_numbers_df, ["_file"], "inner").drop("_file")
