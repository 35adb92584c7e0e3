"""Uniform sampling that depends only on the seed and the data, not on partitioning.

Each row gets an exponentially distributed arrival time, and the earliest rows form the sample.
Random draws are keyed on row values, so duplicate rows are counted rather than given unique IDs:
with n duplicates, the wait for the next arrival is divided by n. Only rows that could arrive early
enough are counted, which limits the shuffle to roughly the square root of the table's row count.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log1p,
    sequence,
    xxhash64,
)

from synthledger.functions.columns import quoted
from synthledger.functions.draws import DEFAULT_SEED, RandomStream
from synthledger.operators.joins import skew_aware_join
from synthledger.operators.ranking import rank_top_n
from synthledger.session import materialize

PROBES = 100
# Percentage sampling targets this multiple of the requested size, clamped to the limits below.
OVERSAMPLING_FACTOR = 1.5
MIN_PERCENT, MAX_PERCENT = 0.5, 100.0

# A value expected 50 times in the pre-sample appears fewer than 5 times about once in 10**16 runs.
_EXPECTED_HITS, _MIN_HITS = 50, 5


def sample_exact(
    rows: DataFrame, size: int = PROBES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` rows without replacement, or all if there are fewer, numbered by `draw_no`."""
    return _sample_without_replacement(rows, rows.count(), size, seed)


def sample_by_percentage(
    rows: DataFrame, size: int = PROBES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return up to `size` rows of a Bernoulli sample whose percentage depends on the table size.

    The `sample_pct` and `sampled_rows` columns describe that sample. If it is empty, the rows are
    drawn from the whole table instead. A Bernoulli sample is a uniform sample with a binomially
    distributed size, so the size is drawn first and only the returned rows are fetched.
    """
    row_count = rows.count()
    percent = min(
        MAX_PERCENT,
        max(MIN_PERCENT, 100 * OVERSAMPLING_FACTOR * size / max(row_count, 1)),
    )
    sampled_rows = int(
        np.random.default_rng(seed % 2**64).binomial(row_count, percent / 100)
    )
    return _sample_without_replacement(
        rows, row_count, min(size, sampled_rows or size), seed
    ).select(
        *map(quoted, rows.columns),
        lit(percent).alias("sample_pct"),
        lit(sampled_rows).cast("bigint").alias("sampled_rows"),
    )


def _sample_without_replacement(
    rows: DataFrame, row_count: int, size: int, seed: int
) -> DataFrame:
    """Return the first `size` arrivals. Only the `size` earliest distinct rows can contribute."""
    columns = [quoted(name) for name in rows.columns]
    copy_count = col("_copies")
    rng = RandomStream(seed, *rows.columns) / "arrival"

    def draw_exponential(arrival_index: Column) -> Column:
        return -log1p(-rng.uniform(arrival_index))

    # The probability that fewer than `size` rows arrive by this cutoff is about 1 in 10**30.
    horizon = (2 * size + 200) / max(row_count, 1)
    candidates_df = _contenders(rows, draw_exponential(lit(0)), horizon)
    counts_df = candidates_df.groupBy(*columns).agg(count("*").alias("_copies"))
    earliest_df = counts_df.orderBy(
        draw_exponential(lit(0)) / copy_count, *columns
    ).limit(size)

    copy_index = col("_copy")
    copy_indices = explode(sequence(lit(0), least(copy_count, lit(size)) - 1))
    cumulative_window = Window.partitionBy(*columns).orderBy(copy_index)
    arrival_time = F.sum(draw_exponential(copy_index) / (copy_count - copy_index)).over(
        cumulative_window
    )
    arrivals_df = earliest_df.withColumn("_copy", copy_indices).withColumn(
        "_arrival", arrival_time
    )
    return rank_top_n(arrivals_df, ["_arrival", *columns], size, "draw_no").select(
        "draw_no", *columns
    )


def _contenders(rows: DataFrame, wait: Column, horizon: float) -> DataFrame:
    """Return a superset of the rows whose `wait` divided by their duplicate count is <= `horizon`.

    Such a row either has a short wait or has enough duplicates to show up in a pre-sample of the
    table. All its duplicates are returned. False positives do not affect the final sample.
    """
    fraction = min(1.0, math.sqrt(_EXPECTED_HITS * horizon))
    is_early = wait <= horizon * _EXPECTED_HITS / fraction
    late_df = rows.filter(~is_early).withColumn(
        "_value", xxhash64(*map(quoted, rows.columns))
    )
    hash_counts_df = (
        late_df.select("_value").sample(fraction, seed=0).groupBy("_value").count()
    )
    frequent_hashes_df = materialize(
        hash_counts_df.filter(col("count") >= _MIN_HITS).select("_value")
    )
    if frequent_hashes_df.isEmpty():
        return rows.filter(is_early)
    duplicates_df = skew_aware_join(
        late_df, frequent_hashes_df, ["_value"], "semi"
    ).drop("_value")
    return rows.filter(is_early).unionByName(duplicates_df)
