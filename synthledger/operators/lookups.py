"""Operational ledger queries, evaluated in batch for a DataFrame of calls.

Each function takes the ledger and the calls of one operation, whose parameter columns are
`profile_id`, `bonus_type_id`, `doc_type_id`, `doc_id`, `entry_id` and `on_date`. Strings are compared
exactly, and a null parameter matches nothing. For a single call, see `LedgerReader`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    max_by,
    row_number,
    struct,
)

from synthledger.operators.joins import lookup_with_pushdown, matching, skew_aware_join
from synthledger.schemas import OWNER_COL, PROFILE_COL


def is_active() -> Column:
    """Match entries whose `cancelled` flag is false; a null flag does not match."""
    return col("cancelled") == lit(False)


def is_valid_on(as_of_date: Column) -> Column:
    """Match entries that never expire, or expire on or after `as_of_date`."""
    return col("date_of_expire").isNull() | (col("date_of_expire") >= as_of_date)


def is_active_debit() -> Column:
    return is_active() & (col("amount") < 0)


def uses_quota() -> Column:
    """Match active entries that are the first line of their document and have a quota id."""
    return is_active() & (col("row") == 1) & col("bs_quota_id").isNotNull()


def delivery_sort_order(ledger_df: DataFrame) -> list[Column]:
    """Return an ascending sort order on `ingested_at`, with the other columns as tiebreakers."""
    tiebreaker_cols = (
        col_name for col_name in ledger_df.columns if col_name != "ingested_at"
    )
    return [asc_nulls_last(col_name) for col_name in ("ingested_at", *tiebreaker_cols)]


def _asked(calls_df: DataFrame, **parameters: str) -> DataFrame:
    """Select call parameters, renamed to the ledger columns they are compared with."""
    return calls_df.select(*parameters.values()).toDF(*parameters)


def get_requested_ids(calls_df: DataFrame) -> DataFrame:
    """Return the requested entry ids as `id`, excluding nulls and empty strings."""
    return _asked(calls_df, id="entry_id").filter(col("id") != "")


def active_by_profile(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the active entries of the requested profiles."""
    return matching(
        ledger_df.filter(is_active()), _asked(calls_df, **{PROFILE_COL: "profile_id"})
    )


def active_by_owner(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the active entries of the requested owners, across all profiles."""
    return lookup_with_pushdown(
        ledger_df.filter(is_active()), _asked(calls_df, **{OWNER_COL: "profile_id"})
    )


def active_by_bonus_type(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the active entries of the requested (profile, bonus type) pairs."""
    keys_df = _asked(
        calls_df, **{PROFILE_COL: "profile_id"}, bonus_type_id="bonus_type_id"
    )
    return matching(ledger_df.filter(is_active()), keys_df)


def by_registrar(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return all entries posted by the requested documents."""
    return lookup_with_pushdown(
        ledger_df,
        _asked(calls_df, registrar_type_id="doc_type_id", registrar_id="doc_id"),
    )


def by_id(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the earliest delivered entry for each requested id."""
    # Filtering on the rank lets Spark keep one row per id in each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("id").orderBy(*delivery_sort_order(ledger_df))
    )
    matched_df = lookup_with_pushdown(ledger_df, get_requested_ids(calls_df))
    return matched_df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def unexpired_by_profile(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """For each requested profile and `on_date`, return the entries expiring on or after that date.

    Entries without an expiry date are excluded; cancelled entries are included.
    """
    params_df = (
        _asked(calls_df, **{PROFILE_COL: "profile_id"}, on_date="on_date")
        .dropna()
        .distinct()
    )
    expiring_df = ledger_df.filter(col("date_of_expire").isNotNull())
    joined_df = skew_aware_join(expiring_df, params_df, [PROFILE_COL], "inner")
    return joined_df.filter("date_of_expire >= on_date").select(
        "on_date", *ledger_df.columns
    )


def debits_by_document(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the active, unexpired debit amounts for each call's document, profile and bonus type."""
    join_keys = {
        "doc_to_track_id": "doc_id",
        "doc_to_track_type_id": "doc_type_id",
        PROFILE_COL: "profile_id",
        "bonus_type_id": "bonus_type_id",
    }
    params_df = _asked(calls_df, **join_keys, call_id="call_id", on_date="on_date")
    debits_df = ledger_df.filter(is_active_debit()).select(
        *join_keys, "date_of_expire", "amount"
    )
    joined_df = skew_aware_join(debits_df, params_df, list(join_keys), "inner")
    return joined_df.filter(is_valid_on(col("on_date"))).select("call_id", "amount")


def count_quota_usage(ledger_df: DataFrame) -> DataFrame:
    """Count active documents by document type and quota."""
    grouped = ledger_df.filter(uses_quota()).groupBy("registrar_type_id", "bs_quota_id")
    return grouped.agg(count("*").alias("row_count"))


def quota_counts(ledger_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Count quota usage for the requested document types. Aggregating first keeps the join small."""
    return matching(
        count_quota_usage(ledger_df), _asked(calls_df, registrar_type_id="doc_type_id")
    )


def get_latest_corrections(calls_df: DataFrame) -> DataFrame:
    """Return the new column values from the latest complete update call for each entry `id`."""
    complete_calls_df = calls_df.filter(col("entry_id") != "").dropna(
        subset=["new_amount", "doc_id", "doc_type_id", "bonus_type_id"]
    )
    new_values = struct(
        col("new_amount").alias("amount"),
        lit(False).alias("cancelled"),
        col("on_date").alias("date_of_expire"),
        col("doc_id").alias("doc_to_track_id"),
        col("doc_type_id").alias("doc_to_track_type_id"),
        "bonus_type_id",
    )
    latest_df = complete_calls_df.groupBy("entry_id").agg(
        max_by(new_values, "call_id").alias("values")
    )
    return latest_df.select(col("entry_id").alias("id"), "values.*")
