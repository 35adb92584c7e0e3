"""Statistics for call latency and for the lag between a write and its delivery."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    floor,
    greatest,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    shiftright,
    sqrt,
    var_pop,
    when,
)

from synthledger.functions.times import seconds_between
from synthledger.operators.frames import coalesce_for_sketch
from synthledger.operators.ranking import running_total

# Exclusive upper limit for each latency percentile, in milliseconds.
PERCENTILE_LIMITS_MS = {50: 2000, 90: 8000, 95: 15_000, 99: 40_000}
# Approximate percentiles have a relative rank error of at most 1/PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000
# Slower deliveries are outliers, delayed by something other than their batch size.
MAX_NORMAL_LAG_SECONDS = 30


def _filter_finite_durations(calls_df: DataFrame) -> DataFrame:
    return calls_df.filter(F.abs("duration_ms") < float("inf"))


def summarise_latency(calls_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count, min, max, mean and exact medians of finite `duration_ms` values per group.

    `median_ms` averages the two middle values and `upper_median_ms` is the upper one. Spark's
    built-in median collects a group's values in one task, so a running total is used instead.
    """
    duration = col("duration_ms")
    frequency = col("count")
    group_total = col("group_total")
    counts_df = (
        _filter_finite_durations(calls_df).groupBy(*group_cols, "duration_ms").count()
    )

    def get_duration_at_rank(rank: Column) -> Column:
        cumulative_count = col("running_total")
        return F.max(
            when(
                rank.between(cumulative_count - frequency + 1, cumulative_count),
                duration,
            )
        )

    lower_median = get_duration_at_rank(shiftright(group_total + 1, 1))
    upper_median = get_duration_at_rank(shiftright(group_total, 1) + 1)
    return (
        running_total(counts_df, frequency, ["duration_ms"], within=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("calls"),
            F.min(duration).alias("min_ms"),
            F.max(duration).alias("max_ms"),
            (F.sum(duration * frequency) / F.sum(frequency)).alias("avg_ms"),
            ((lower_median + upper_median) / 2).alias("median_ms"),
            upper_median.alias("upper_median_ms"),
        )
    )


def estimate_percentiles(
    calls_df: DataFrame,
    *group_cols: str,
    limits_ms: Mapping[int, float] = PERCENTILE_LIMITS_MS,
) -> DataFrame:
    """Estimate `duration_ms` percentiles per group and flag whether all are below their limits."""
    quantiles = [percentile / 100 for percentile in limits_ms]
    grouped = coalesce_for_sketch(_filter_finite_durations(calls_df)).groupBy(
        *group_cols
    )
    percentiles_df = grouped.agg(
        count("*").alias("calls"),
        percentile_approx("duration_ms", quantiles, PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    estimates = {
        percentile: col("estimates")[index]
        for index, percentile in enumerate(limits_ms)
    }
    within_limits = reduce(
        and_, (estimates[percentile] < limit for percentile, limit in limits_ms.items())
    )
    percentile_cols = (
        estimate.alias(f"p{percentile}_ms")
        for percentile, estimate in estimates.items()
    )
    return percentiles_df.select(
        *group_cols, "calls", *percentile_cols, within_limits.alias("within_limits")
    )


def compute_lag_distribution(ledger_df: DataFrame) -> DataFrame:
    """Count entries by their lag from `created_at` to `ingested_at`, rounded down to seconds."""
    lag = floor(seconds_between(col("created_at"), col("ingested_at"))).cast("bigint")
    timestamped_df = ledger_df.filter(
        col("created_at").isNotNull() & col("ingested_at").isNotNull()
    )
    return timestamped_df.groupBy(lag.alias("lag_seconds")).agg(
        count("*").alias("row_count")
    )


def fit_lag_by_batch_size(
    ledger_df: DataFrame, max_lag: float = MAX_NORMAL_LAG_SECONDS
) -> DataFrame:
    """Fit `lag = intercept + slope * size` to past deliveries by least squares.

    A delivery is a batch of entries with the same `ingested_at`; its lag is that of its oldest
    entry. The fit is null unless there are at least two distinct batch sizes.
    """
    lag = seconds_between(F.min("created_at"), col("ingested_at")).cast("double")
    deliveries_df = (
        ledger_df.filter(col("ingested_at").isNotNull())
        .groupBy("ingested_at")
        .agg(count("*").alias("size"), lag.alias("lag"))
        .filter(col("lag").between(0, max_lag))
    )
    has_distinct_sizes = F.min("size") < F.max("size")
    slope = regr_slope("lag", "size")
    residual_variance = greatest(
        var_pop("lag") - slope * covar_pop("lag", "size"), lit(0.0)
    )
    return deliveries_df.agg(
        count("*").alias("deliveries"),
        when(has_distinct_sizes, regr_intercept("lag", "size")).alias("intercept"),
        when(has_distinct_sizes, slope).alias("slope"),
        when(has_distinct_sizes, sqrt(residual_variance)).alias("rmse"),
    )
