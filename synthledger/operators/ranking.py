"""Compute row numbers and running totals over large or skewed data.

A window function sorts an entire group in one task. This module range-partitions the rows instead,
so each partition (`_slice`) is processed by its own task and only partition totals are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from synthledger.session import materialize

SortOrder = Sequence[Column | str]


def rank_top_n(
    rows: DataFrame, order: SortOrder, limit: int, output_col: str = "position"
) -> DataFrame:
    """Return the first `limit` rows, numbered from 1. The window is applied after the limit."""
    position = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).withColumn(output_col, position)


def numbered(
    rows: DataFrame, order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in `order`. Tied rows get consecutive numbers."""
    sorted_df = _assign_range_partitions(rows, order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_index", monotonically_increasing_id())
    )
    partition_stats_df = indexed_df.groupBy("_slice").agg(
        count("*").alias("rows"), F.min("_index").alias("low")
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("_slice"))
    offsets_df = partition_stats_df.select(
        "_slice", (cumulative_rows - col("rows") - col("low") + 1).alias("_shift")
    )
    return (
        indexed_df.join(broadcast(offsets_df), "_slice")  # One row per partition.
        .withColumn(output_col, col("_index") + col("_shift"))
        .drop("_slice", "_index", "_shift")
    )


def running_total(
    rows: DataFrame, weight: Column, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative and total sums of `weight`, grouped by the `within` columns.

    `running_total` includes the current row, so a weight of 1 gives the row number;
    `group_total` is the sum over the whole group. Null keys form their own group.
    """
    partitioned_df = materialize(
        _assign_range_partitions(rows.withColumn("_weight", weight), [*within, *order])
    )
    partitioned_df = partitioned_df.withColumn("_group", struct(lit(0), *within))

    # Only a partition's first and last groups can cross its boundaries: at most two rows each time.
    group_window = Window.partitionBy("_group")
    boundary_totals_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(F.sum("_weight").alias("own"))
        .withColumn(
            "_before", F.sum("own").over(group_window.orderBy("_slice")) - col("own")
        )
        .withColumn("_others", F.sum("own").over(group_window) - col("own"))
        .filter((col("_before") != 0) | (col("_others") != 0))
        .drop("own")
    )

    local_window = Window.partitionBy("_slice", *within).orderBy(*order)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned_df.join(broadcast(boundary_totals_df), ["_slice", "_group"], "left")
        .withColumn(
            "running_total",
            F.sum("_weight").over(cumulative_window) + zeroifnull("_before"),
        )
        .withColumn(
            "group_total",
            F.sum("_weight").over(unbounded_window) + zeroifnull("_others"),
        )
        .drop("_slice", "_group", "_weight", "_before", "_others")
    )


def _assign_range_partitions(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition rows by `order`. Boundaries are sampled, so materialize before reuse.

    The source partition id is the last sort key, so heavily repeated keys can span many partitions.
    """
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .withColumn("_slice", spark_partition_id())
        .drop("_origin")
    )
