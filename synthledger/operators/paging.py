"""Paginate the ledger in a deterministic total order, at any offset.

Time-ordered pagination avoids a global sort. A narrow scan counts the rows per day to get each
day's starting offset; only days that overlap a requested page are then sorted, independently.
Offsets in id order are resolved the same way, by counting ids per two-byte prefix.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    struct,
    substring,
)

from synthledger.functions.columns import column, quoted, require_columns
from synthledger.operators.joins import skew_aware_join, prefilter_by_keys
from synthledger.operators.ranking import numbered, running_total
from synthledger.schemas import DATE, PROFILE_COL, TIMESTAMP_NTZ
from synthledger.session import materialize

MAX_PAGE_ROWS = 10_000
LIST_PAGE_ROWS = 100
PROFILE_PAGE_ROWS = 20

# A day with more entries than this is sorted across multiple tasks.
MAX_WINDOW_ROWS = 50_000
# Positions are binned into blocks of this size to turn the page range join into an equi-join.
_POSITION_BLOCK_SIZE = 64
# Requested positions are summarized as log-scale bins (zones), each about 0.3% of its offset wide.
# Regardless of the number of pages, 64-bit positions map to fewer than 13,000 zones.
_ZONES_PER_DOUBLING = 256


def page_sort_order(
    ledger: DataFrame, sort_by: str = "date", descending: bool = True
) -> list[Column]:
    """Order by `sort_by`, then all other columns, so overlapping pages agree. Nulls sort last."""
    require_columns(ledger.columns, [sort_by], "the page order")
    tiebreakers = (
        asc_nulls_last(quoted(name)) for name in ledger.columns if name != sort_by
    )
    return [_order_nulls_last(column(sort_by), descending), *tiebreakers]


def list_pages(
    ledger: DataFrame, calls: DataFrame, sort_by: str = "date", descending: bool = True
) -> DataFrame:
    """Return the ledger rows for each distinct valid page (`page_offset`, `page_limit`)."""
    order = page_sort_order(ledger, sort_by, descending)
    pages = _filter_valid_pages(
        calls.select("page_offset", "page_limit"), LIST_PAGE_ROWS
    )
    if ledger.schema[sort_by].dataType not in (DATE, TIMESTAMP_NTZ):
        return _slice_pages(numbered(ledger, order), pages, ledger.columns)

    daily_counts_df = _count_rows_per_day(ledger, sort_by, descending)
    candidate_days_df = daily_counts_df.filter(
        _overlaps_zones(_get_page_zones(pages).scalar())
    )
    return _slice_pages(
        _rank_days(ledger, candidate_days_df, sort_by, order), pages, ledger.columns
    )


def profile_pages(ledger: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the rows for each distinct valid page of a profile's entries, newest first."""
    requests_df = calls.select(
        col("profile_id").alias(PROFILE_COL), "page_offset", "page_limit"
    )
    pages = _filter_valid_pages(requests_df, PROFILE_PAGE_ROWS)
    zones_df = _get_page_zones(pages, PROFILE_COL)

    ledger = prefilter_by_keys(ledger, requests_df.select(PROFILE_COL))
    daily_counts_df = _count_rows_per_day(ledger, "date", True, PROFILE_COL)
    candidate_days_df = (
        daily_counts_df.join(zones_df, PROFILE_COL)
        .filter(_overlaps_zones(col("_zones")))
        .drop("_zones")
    )
    ranked_df = _rank_days(
        ledger, candidate_days_df, "date", page_sort_order(ledger), PROFILE_COL
    )
    return _slice_pages(ranked_df, pages, ledger.columns, PROFILE_COL)


def get_ids_at_offsets(ledger: DataFrame, offsets: DataFrame) -> DataFrame:
    """Look up the `id` at each 0-based `row_offset`, ordering by id with nulls last."""
    # Wrap the prefix in a struct so that rows with a null id still match in the join.
    prefix = struct(F.hex(substring(col("id").cast("binary"), 1, 2)).alias("bytes"))
    ids = ledger.select("id", prefix.alias("_head"))
    prefixes_df = materialize(_find_prefixes_near_offsets(ids, offsets))
    ranked_df = numbered(
        ids.join(broadcast(prefixes_df), "_head").drop("_head"), [asc_nulls_last("id")]
    )
    id_offsets_df = ranked_df.select(
        (col("_skipped") + col("position") - 1).alias("row_offset"), "id"
    )
    return skew_aware_join(id_offsets_df, offsets, ["row_offset"], "inner").select(
        *offsets.columns, "id"
    )


def _find_prefixes_near_offsets(ids: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each prefix (`_head`) near an offset, with the count of ids `_skipped` before it.

    There are fewer than 66,000 two-byte prefixes, which bounds both windows and the result.
    """
    prefix_window = Window.orderBy(asc_nulls_last("_head.bytes"))
    preceding_rows = F.sum("_rows").over(prefix_window) - col("_rows")
    position = col("row_offset").cast("bigint") + 1
    zones_df = _get_span_zones(offsets.filter(position > 0), position, position)
    return (
        ids.groupBy("_head")
        .agg(count("*").alias("_rows"))
        .withColumn("_rows_before", preceding_rows)
        .filter(_overlaps_zones(zones_df.scalar()))
        .select("_head", (col("_rows_before") - preceding_rows).alias("_skipped"))
    )


def _zones(first: Column, last: Column) -> Column:
    """Return the array of zones covering the positions from `first` to `last`."""
    zone_bounds = (
        floor(log2(position + MAX_PAGE_ROWS) * _ZONES_PER_DOUBLING)
        for position in (first, last)
    )
    return sequence(*zone_bounds)


def _get_span_zones(
    spans: DataFrame, first: Column, last: Column, *within: str
) -> DataFrame:
    """Collect the distinct `_zones` covered by each group's position ranges."""
    exploded_df = spans.select(*within, explode(_zones(first, last)).alias("zone"))
    return exploded_df.groupBy(*within).agg(collect_set("zone").alias("_zones"))


def _get_page_zones(pages: DataFrame, *within: str) -> DataFrame:
    return _get_span_zones(
        pages, col("page_offset").cast("bigint") + 1, col("_last"), *within
    )


def _overlaps_zones(zones: Column) -> Column:
    """Check whether the position range of a day or prefix overlaps any of `zones`."""
    rows_before = col("_rows_before")
    return arrays_overlap(_zones(rows_before + 1, rows_before + col("_rows")), zones)


def _order_nulls_last(value: Column, descending: bool) -> Column:
    return value.desc_nulls_last() if descending else value.asc_nulls_last()


def _filter_valid_pages(asked: DataFrame, default_limit: int) -> DataFrame:
    offset = col("page_offset")
    limit = col("page_limit")
    return (
        asked.fillna({"page_offset": 0, "page_limit": default_limit})
        .filter((offset >= 0) & limit.between(1, MAX_PAGE_ROWS))
        .distinct()
        .withColumn("_last", offset.cast("bigint") + limit)
    )


def _day(sort_by: str) -> Column:
    """Return the sort column's date, wrapped in a struct to make it a null-safe join key."""
    return struct(column(sort_by).cast("date").alias("day")).alias("_day")


def _count_rows_per_day(
    ledger: DataFrame, sort_by: str, descending: bool, *within: str
) -> DataFrame:
    """Count each day's rows and the rows that precede them. The window holds one row per day."""
    counts_df = ledger.groupBy(*within, _day(sort_by)).agg(count("*").alias("_rows"))
    day_window = Window.partitionBy(*within).orderBy(
        _order_nulls_last(col("_day.day"), descending)
    )
    return counts_df.withColumn(
        "_rows_before", F.sum("_rows").over(day_window) - col("_rows")
    )


def _rank_days(
    ledger: DataFrame,
    days: DataFrame,
    sort_by: str,
    order: Sequence[Column],
    *within: str,
) -> DataFrame:
    """Return the ledger rows for `days`, each with its overall `position` in its `within` group."""
    days = materialize(days)
    day_keys = [*within, "_day"]
    sort_col = column(sort_by)
    max_day_rows, min_day, max_day = days.agg(
        F.max("_rows"), F.min("_day.day"), F.max("_day.day")
    ).first()
    if (
        min_day and max_day < dt.date.max
    ):  # Unlike the join, a range filter enables file skipping.
        ledger = ledger.filter(
            sort_col.isNull()
            | ((sort_col >= min_day) & (sort_col < max_day + dt.timedelta(1)))
        )
    keyed_df = ledger.select("*", _day(sort_by))

    fits_in_window = col("_rows") <= MAX_WINDOW_ROWS
    position_in_day = row_number().over(Window.partitionBy(*day_keys).orderBy(*order))
    ranked_df = skew_aware_join(
        keyed_df, days.filter(fits_in_window), day_keys, "inner"
    ).withColumn("running_total", position_in_day)
    if max_day_rows and max_day_rows > MAX_WINDOW_ROWS:
        skewed_df = skew_aware_join(
            keyed_df, days.filter(~fits_in_window), day_keys, "inner"
        )
        ranked_df = ranked_df.union(
            running_total(skewed_df, lit(1), order, day_keys).select(*ranked_df.columns)
        )
    return ranked_df.withColumn("position", col("_rows_before") + col("running_total"))


def _slice_pages(
    ranked_df: DataFrame, pages: DataFrame, columns: Sequence[str], *within: str
) -> DataFrame:
    position = col("position")
    offset = col("page_offset")
    last = col("_last")
    blocks = sequence(
        floor((offset.cast("bigint") + 1) / _POSITION_BLOCK_SIZE),
        floor(last / _POSITION_BLOCK_SIZE),
    )
    return (
        ranked_df.withColumn("_block", floor(position / _POSITION_BLOCK_SIZE))
        .join(pages.withColumn("_block", explode(blocks)), [*within, "_block"])
        .filter((position > offset) & (position <= last))
        .select("page_offset", "page_limit", "position", *columns)
    )
