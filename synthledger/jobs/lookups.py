"""Jobs that serve the read requests in `api_calls` and sample query parameters and lookup keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from synthledger.jobs.common import read_api_calls, read_ledger, overwrite_table
from synthledger.operators import lookups, paging, query_suite, sampling
from synthledger.schemas import PROFILE_COL, define_ledger_table
from synthledger.sources.inputs import create_small_df
from synthledger.sources.store import Store


def _read_ledger_and_calls(
    spark: SparkSession, data_dir: str, operation: str
) -> tuple[DataFrame, DataFrame]:
    return read_ledger(spark, data_dir), read_api_calls(spark, data_dir, operation)


def debits_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active debits matching each call's document, profile and bonus type."""
    return lookups.debits_by_document(
        *_read_ledger_and_calls(spark, data_dir, "debits_by_document")
    )


def active_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-cancelled entries for each requested profile."""
    return lookups.active_by_profile(
        *_read_ledger_and_calls(spark, data_dir, "active_by_profile")
    )


def active_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-cancelled entries for each requested owner."""
    return lookups.active_by_owner(
        *_read_ledger_and_calls(spark, data_dir, "active_by_owner")
    )


def active_by_bonus_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-cancelled entries for each requested profile and bonus type."""
    return lookups.active_by_bonus_type(
        *_read_ledger_and_calls(spark, data_dir, "active_by_bonus_type")
    )


def unexpired_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested profile's entries that expire on or after the requested date."""
    return lookups.unexpired_by_profile(
        *_read_ledger_and_calls(spark, data_dir, "unexpired_by_profile")
    )


def quota_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often active documents of each requested type use each quota."""
    return lookups.quota_counts(
        *_read_ledger_and_calls(spark, data_dir, "quota_counts")
    )


def entries_by_registrar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries posted by each requested document."""
    return lookups.by_registrar(
        *_read_ledger_and_calls(spark, data_dir, "by_registrar")
    )


def entry_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest delivered entry, if any, for each requested ID."""
    return lookups.by_id(*_read_ledger_and_calls(spark, data_dir, "by_id"))


def list_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of the full ledger, newest first."""
    return paging.list_pages(*_read_ledger_and_calls(spark, data_dir, "list_page"))


def profile_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of each profile's entries, newest first."""
    return paging.profile_pages(
        *_read_ledger_and_calls(spark, data_dir, "profile_page")
    )


def id_at_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ID in each decile of the ledger, ordered by ID."""
    ledger = read_ledger(spark, data_dir)
    row_count = ledger.count()
    decile_offsets = (
        {"tenth": decile, "row_offset": decile * row_count // 10}
        for decile in range(10)
    )
    return paging.get_ids_at_offsets(
        ledger, create_small_df(spark, decile_offsets, "tenth int, row_offset bigint")
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample 100 entries with non-null IDs to use as lookup keys."""
    entries = read_ledger(spark, data_dir).select("id", PROFILE_COL, "date")
    return sampling.sample_exact(entries.filter(col("id").isNotNull()))


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 100 profile lookup keys, scaling the sampling rate to the ledger size."""
    return sampling.sample_by_percentage(
        read_ledger(spark, data_dir).select("id", PROFILE_COL)
    )


def discover_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to 50 parameter sets in the ledger data for each operational query."""
    return query_suite.discover_parameters(read_ledger(spark, data_dir))


def operational_query_suite(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Benchmark the ten operational queries, five runs each, on a bucketed copy of the ledger."""
    store = Store(spark, store_dir)
    table = define_ledger_table("ledger_bucket16", 16)
    overwrite_table(store, table, read_ledger(spark, data_dir))
    return query_suite.run_suite(store, table.name, patch=True)
