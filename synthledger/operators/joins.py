"""Equi-joins that handle data skew in the join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from synthledger.functions.columns import column, quoted
from synthledger.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    can_broadcast,
    materialize,
    get_shuffle_partitions,
    get_source_bytes,
)

SKEW_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLE_COUNT = 10
# Any key outside the 256 most frequent accounts for less than 0.4% of the rows.
MAX_HOT_KEYS = 256
MIN_PREFILTER_RATIO = 3
# With a 1% false positive rate, a Bloom filter rarely rules out more keys than this at once.
MAX_PUSHED_KEYS = 200


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run `rows.join(lookup, on, how)` with hot key salting, for an inner, left, semi or anti join.

    If `lookup` is within Spark's broadcast threshold, `rows` is not shuffled. Otherwise the rows
    of each hot key are salted across all shuffle partitions, and the key's lookup rows are
    replicated for every salt. Adaptive query execution cannot do this when one side is an aggregate.

    Hot keys are detected by sampling, which affects only the partitioning, never the result.
    """
    on = list(on)
    for col_name in on:
        if (
            rows.schema[col_name].dataType.simpleString()
            != lookup.schema[col_name].dataType.simpleString()
        ):
            raise ValueError(
                f"the join key {col_name} must have the same type on both sides"
            )
    lookup = _with_reliable_size_estimate(lookup)
    hot_key_hashes = [] if can_broadcast(lookup) else _find_hot_key_hashes(rows, on)
    if not hot_key_hashes:
        return rows.join(lookup, on, how)

    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot_key = xxhash64(*map(quoted, on)).isin(hot_key_hashes)
    # Salting by partition id also spreads identical rows, and is stable across task retries.
    salt = when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    )
    salted_df = rows.withColumn("_salt", salt)
    return salted_df.join(
        lookup.withColumn("_salt", exploded_salts), [*on, "_salt"], how
    ).drop("_salt")


def matching(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` on all columns of `keys_df`."""
    return skew_aware_join(rows, keys_df.distinct(), keys_df.columns, "semi").select(
        *map(quoted, rows.columns)
    )


def lookup_with_pushdown(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on string keys like `matching`, using predicate pushdown for small key sets.

    The Parquet scan can then skip row groups using Bloom filters, dictionaries and min/max stats.
    """
    collected_keys = keys_df.dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    if len(collected_keys) > MAX_PUSHED_KEYS:
        return matching(rows, keys_df)
    for col_name in keys_df.columns:
        rows = rows.filter(
            column(col_name).isin({key[col_name] for key in collected_keys})
        )
    return rows if len(keys_df.columns) == 1 else matching(rows, keys_df)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in `keys_df` if it is broadcastable and much smaller than `rows`.

    This keeps a downstream aggregation from shuffling a large table when it needs only a few keys.
    """
    if estimate_size_bytes(rows) < MIN_PREFILTER_RATIO * estimate_size_bytes(keys_df):
        return rows
    keys_df = _with_reliable_size_estimate(keys_df.distinct())
    return matching(rows, keys_df) if can_broadcast(keys_df) else rows


def _with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a join input if its size estimate could wrongly allow a broadcast.

    A few columns of a large, well-compressed table can be dozens of times larger than estimated.
    Materializing them first bases the broadcast decision on their actual size.
    """
    may_be_underestimated = (
        estimate_size_bytes(df)
        <= get_broadcast_threshold(df.sparkSession)
        < get_source_bytes(df)
    )
    return materialize(df) if may_be_underestimated else df


def _find_hot_key_hashes(rows: DataFrame, on: list[str]) -> list[int]:
    sample_df = rows.sample(SKEW_SAMPLE_FRACTION, seed=0).select(
        xxhash64(*map(quoted, on)).alias("key")
    )
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .filter(col("count") >= MIN_HOT_KEY_SAMPLE_COUNT)
    )
    return [row.key for row in hot_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS)]
