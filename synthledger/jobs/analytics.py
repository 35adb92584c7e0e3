"""Reporting jobs for ledger entries and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synthledger.jobs.common import AS_OF, read_ledger
from synthledger.operators import analytics
from synthledger.operators.analytics import Period

REPORTING_PERIOD = Period("2024-02-01", "2024-05-31")


def _run_report(spark: SparkSession, data_dir: str, report_name: str) -> DataFrame:
    return analytics.run_report(
        read_ledger(spark, data_dir), report_name, period=REPORTING_PERIOD
    )


def analytics_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, mean, min and max of amounts for each combination of period bounds."""
    periods = {
        "all": Period(),
        "from": Period(start=REPORTING_PERIOD.start),
        "to": Period(end=REPORTING_PERIOD.end),
        "between": REPORTING_PERIOD,
    }
    return analytics.compute_totals_by_period(read_ledger(spark, data_dir), periods)


def analytics_by_registrar_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reporting period's entries and points by document type, most entries first."""
    return _run_report(spark, data_dir, "group-by-registrar-type")


def analytics_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries and points for the period's last 100 business dates, newest first."""
    return _run_report(spark, data_dir, "group-by-date")


def analytics_top_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 entries by amount in the reporting period."""
    return _run_report(spark, data_dir, "top-balances")


def amount_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries with an amount between 1,000 and 5,000 points."""
    entries_df = analytics.filter_by_amount_range(
        read_ledger(spark, data_dir), 1000, 5000
    )
    return entries_df.select("id", "amount")


def recent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries from the last seven days, relative to AS_OF."""
    entries_df = analytics.filter_recent_entries(read_ledger(spark, data_dir), AS_OF)
    return entries_df.select("id", "amount", "registrar_type_id")


def profile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance per profile and bonus type on the AS_OF date."""
    return analytics.compute_balances(read_ledger(spark, data_dir), AS_OF)


def overdrawn_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the profile and bonus type pairs whose running balance has ever been negative."""
    return analytics.find_overdrafts(read_ledger(spark, data_dir))
