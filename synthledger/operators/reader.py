"""Run the ten operational queries against a stored ledger, one request at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from synthledger.functions.times import TimeLike, as_utc
from synthledger.operators import lookups
from synthledger.operators.paging import (
    LIST_PAGE_ROWS,
    MAX_PAGE_ROWS,
    PROFILE_PAGE_ROWS,
    list_pages,
    page_sort_order,
)
from synthledger.schemas import OWNER_COL, PROFILE_COL
from synthledger.session import get_total_cores, estimate_size_bytes
from synthledger.sources.inputs import create_small_df
from synthledger.sources.tables import TableSnapshot

# A top-k query sends candidates from every input split to a single task. Above this many
# candidates in total, pagination falls back to distributed ranking.
MAX_TOP_K_CANDIDATES = 200_000
_SPLIT_BYTES = 128 * 2**20


def _day(timestamp: TimeLike) -> Column:
    return lit(as_utc(timestamp).date())


def _get_page(
    rows: DataFrame, offset: int, limit: int, sort_by: str, descending: bool
) -> DataFrame:
    if offset < 0 or not 1 <= limit <= MAX_PAGE_ROWS:
        raise ValueError(
            f"a page needs an offset from 0 and a limit in 1..{MAX_PAGE_ROWS}"
        )
    num_splits = max(
        get_total_cores(rows.sparkSession), estimate_size_bytes(rows) // _SPLIT_BYTES
    )
    if (offset + limit) * num_splits <= MAX_TOP_K_CANDIDATES:
        return (
            rows.orderBy(*page_sort_order(rows, sort_by, descending))
            .offset(offset)
            .limit(limit)
        )
    request = {"page_offset": offset, "page_limit": limit}
    request_df = create_small_df(
        rows.sparkSession, [request], "page_offset bigint, page_limit int"
    )
    return (
        list_pages(rows, request_df, sort_by, descending)
        .orderBy("position")
        .select(*rows.columns)
    )


@dataclass(frozen=True)
class LedgerReader:
    """Ledger lookups by value, with partition pruning for lookups on a partition column."""

    table: TableSnapshot

    def by_profile(self, profile_id: str) -> DataFrame:
        """Return all entries for a profile."""
        return self.table.where_equal(PROFILE_COL, profile_id)

    def debits_by_document(
        self,
        doc_id: str,
        doc_type: str,
        profile_id: str,
        bonus_type: str,
        on_date: TimeLike,
    ) -> DataFrame:
        """Return the amounts of a document's active debits that are valid on `on_date`."""
        entries_df = self.active_by_bonus_type(profile_id, bonus_type).filter(
            (col("doc_to_track_id") == doc_id)
            & (col("doc_to_track_type_id") == doc_type)
        )
        is_valid_debit = lookups.is_active_debit() & lookups.is_valid_on(_day(on_date))
        return entries_df.filter(is_valid_debit).select("amount")

    def profile_page(
        self, profile_id: str, offset: int = 0, limit: int = PROFILE_PAGE_ROWS
    ) -> DataFrame:
        """Return a page of a profile's entries, newest first."""
        return _get_page(
            self.by_profile(profile_id), offset, limit, "date", descending=True
        )

    def active_by_profile(self, profile_id: str) -> DataFrame:
        """Return a profile's entries that are not cancelled."""
        return self.by_profile(profile_id).filter(lookups.is_active())

    def active_by_owner(self, owner_id: str) -> DataFrame:
        """Return an owner's entries that are not cancelled."""
        return self.table.search(OWNER_COL, owner_id).filter(lookups.is_active())

    def active_by_bonus_type(self, profile_id: str, bonus_type: str) -> DataFrame:
        """Return a profile's entries of the given bonus type that are not cancelled."""
        return self.active_by_profile(profile_id).filter(
            col("bonus_type_id") == bonus_type
        )

    def unexpired_by_profile(self, profile_id: str, on_date: TimeLike) -> DataFrame:
        """Return a profile's entries that expire on or after `on_date`."""
        return self.by_profile(profile_id).filter(
            col("date_of_expire") >= _day(on_date)
        )

    def quota_counts(self, doc_type: str) -> DataFrame:
        """Count the active documents of the given type that use each quota."""
        return lookups.count_quota_usage(
            self.table.where_equal("registrar_type_id", doc_type)
        )

    def by_registrar(self, doc_type: str, doc_id: str) -> DataFrame:
        """Return all entries posted by a document."""
        entries_df = self.table.search("registrar_id", doc_id)
        return entries_df.filter(col("registrar_type_id") == doc_type)

    def list_page(
        self,
        offset: int = 0,
        limit: int = LIST_PAGE_ROWS,
        sort_by: str = "date",
        descending: bool = True,
    ) -> DataFrame:
        """Return a page of the whole ledger."""
        return _get_page(self.table.read(), offset, limit, sort_by, descending)

    def by_id(self, entry_id: str) -> DataFrame:
        """Return the entry with this id, choosing the first delivered if there are duplicates."""
        entries_df = self.table.search("id", entry_id or None)
        return entries_df.orderBy(*lookups.delivery_sort_order(entries_df)).limit(1)
