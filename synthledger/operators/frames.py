"""Small helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from synthledger.session import get_total_cores, get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each DataFrame's label."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Cap the partition count of `rows` independently of the input size, without a shuffle.

    Each task builds its own sketch, and a single task has to merge them all.
    """
    spark = rows.sparkSession
    return rows.coalesce(max(2 * get_total_cores(spark), get_shuffle_partitions(spark)))
