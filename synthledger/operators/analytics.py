"""Ledger-wide reports. Cancelled and duplicate entries are included unless stated otherwise."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from synthledger.functions.times import TimeLike, as_utc, timestamp_literal
from synthledger.operators.lookups import is_active, is_valid_on
from synthledger.operators.ranking import running_total, rank_top_n
from synthledger.schemas import PROFILE_COL, WRITE_TIMESTAMP_COLUMNS

DEFAULT_LIMIT = 100


@dataclass(frozen=True)
class Period:
    """Optional inclusive bounds on an entry's `date`.

    A date-only bound is treated as midnight, so the end date matches only entries at 00:00.
    Entries with a null date are excluded if either bound is set.
    """

    start: TimeLike | None = None
    end: TimeLike | None = None

    def holds_entry(self) -> Column:
        condition = lit(True)
        if self.start is not None:
            condition &= col("date") >= timestamp_literal(self.start)
        if self.end is not None:
            condition &= col("date") <= timestamp_literal(self.end)
        return condition


def _build_amount_aggregates(condition: Column) -> list[Column]:
    amount = when(condition, col("amount"))
    return [
        count_if(condition).alias("row_count"),
        F.sum(amount).alias("sum_amount"),
        avg(amount).alias("avg_amount"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    ]


def totals(ledger: DataFrame) -> DataFrame:
    """Return the row count and the sum, mean, minimum and maximum of `amount`."""
    return ledger.agg(*_build_amount_aggregates(lit(True)))


def compute_totals_by_period(
    ledger: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Compute `totals` for each named period (`scope`) in a single scan. Periods may overlap."""
    period_totals = (
        struct(
            lit(scope).alias("scope"), *_build_amount_aggregates(period.holds_entry())
        )
        for scope, period in periods.items()
    )
    return ledger.agg(array(*period_totals).alias("scopes")).select(inline("scopes"))


def _aggregate_count_and_amount(ledger: DataFrame, key: Column | str) -> DataFrame:
    return ledger.groupBy(key).agg(
        count("*").alias("row_count"), F.sum("amount").alias("total_amount")
    )


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Return the row count and total amount per business date."""
    dated_df = ledger.filter(col("date").isNotNull())
    return _aggregate_count_and_amount(dated_df, col("date").cast("date").alias("day"))


def by_date(ledger: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the row count and total amount for the latest business dates, newest first."""
    return rank_top_n(daily_totals(ledger), [desc("day")], limit)


def by_registrar_type(ledger: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the row count and total amount per registrar (document) type, highest count first."""
    typed_df = ledger.filter(col("registrar_type_id").isNotNull())
    order_by = [desc("row_count"), "registrar_type_id"]
    return rank_top_n(
        _aggregate_count_and_amount(typed_df, "registrar_type_id"), order_by, limit
    )


def top_amounts(ledger: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the individual entries with the largest amounts, without aggregating by profile."""
    columns = ("id", "amount", "registrar_type_id", "registrar_id", "date")
    order_by = [
        desc("amount"),
        *(asc_nulls_last(name) for name in columns if name != "amount"),
    ]
    return rank_top_n(ledger.select(*columns), order_by, limit).select(
        "position", *columns
    )


def _make_single_total_report(
    column_name: str,
) -> Callable[[DataFrame, int], DataFrame]:
    return lambda ledger, _limit: totals(ledger).select(column_name)


REPORTS: dict[str, Callable[[DataFrame, int], DataFrame]] = {
    "totals": lambda ledger, _limit: totals(ledger),
    "count": _make_single_total_report("row_count"),
    "sum-amount": _make_single_total_report("sum_amount"),
    "avg-amount": _make_single_total_report("avg_amount"),
    "min-amount": _make_single_total_report("min_amount"),
    "max-amount": _make_single_total_report("max_amount"),
    "group-by-registrar-type": by_registrar_type,
    "group-by-date": by_date,
    "top-balances": top_amounts,
}


def run_report(
    ledger: DataFrame,
    report_name: str,
    limit: int = DEFAULT_LIMIT,
    period: Period = Period(),
) -> DataFrame:
    """Run the named report from REPORTS on the entries within `period`."""
    if report_name not in REPORTS:
        raise ValueError(
            f"unknown report {report_name!r}; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[report_name](ledger.filter(period.holds_entry()), limit)


def filter_by_amount_range(
    ledger: DataFrame, min_amount: int, max_amount: int
) -> DataFrame:
    """Return the entries with an amount between `min_amount` and `max_amount`, inclusive."""
    return ledger.filter(col("amount").between(min_amount, max_amount))


def filter_recent_entries(
    ledger: DataFrame, today: TimeLike, days: int = 7
) -> DataFrame:
    """Return the entries since midnight `days` days before `today`, including future-dated ones."""
    return ledger.filter(
        Period(as_utc(today).date() - dt.timedelta(days)).holds_entry()
    )


def compute_balances(ledger: DataFrame, as_of: TimeLike) -> DataFrame:
    """Compute credits, debits and balance per profile and bonus type.

    Only active entries that are valid on the `as_of` date are included.
    """
    amount, zero = col("amount"), lit(0)
    active_df = ledger.filter(is_active() & is_valid_on(lit(as_utc(as_of).date())))
    return active_df.groupBy(PROFILE_COL, "bonus_type_id").agg(
        count("*").alias("row_count"),
        F.sum(greatest(amount, zero)).alias("credits"),
        F.sum(least(amount, zero)).alias("debits"),
        F.sum(amount).alias("balance"),
    )


def find_overdrafts(ledger: DataFrame) -> DataFrame:
    """Find the profiles and bonus types whose running balance of active entries was ever negative.

    The row-level amount check cannot detect these. Entries are ordered by `date`, falling back to
    the write or delivery timestamp. Entries with the same timestamp are netted, and those with no
    timestamp sort last; if the balance only goes negative there, `first_overdrawn_on` is null.
    """
    account_keys = (PROFILE_COL, "bonus_type_id")
    balance = col("running_total")
    net_changes_df = (
        ledger.filter(is_active())
        .groupBy(
            *account_keys, coalesce("date", *WRITE_TIMESTAMP_COLUMNS).alias("time")
        )
        .agg(F.sum("amount").alias("change"))
    )
    return (
        running_total(
            net_changes_df, col("change"), [asc_nulls_last("time")], account_keys
        )
        .groupBy(*account_keys)
        .agg(
            F.min(when(balance < 0, col("time").cast("date"))).alias(
                "first_overdrawn_on"
            ),
            F.min(balance).alias("lowest_balance"),
            F.sum("change").alias("final_balance"),
        )
        .filter(col("lowest_balance") < 0)
    )
