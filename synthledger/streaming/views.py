"""Streams that keep a summary table current. Input may arrive in any order, however late.

Each is a streaming aggregation in update mode: rows are combined before the shuffle, the running
values lie in Spark's state store, and a micro-batch reads and writes only its own keys. State never
expires, so it grows with the keys; it is kept on disk, in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by
from pyspark.sql.streaming import StreamingQuery

from synthledger.operators import analytics, consistency, sagas
from synthledger.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, record
from synthledger.sources.feeds import ParquetStreamSource, stream_dir
from synthledger.sources.store import Staged, Store, progress_key
from synthledger.sources.tables import TableDefinition
from synthledger.streaming.runner import StreamOptions, start_stream


@dataclass(frozen=True)
class UpsertView:
    """A table that a stream upserts into. Of several rows for a key, `newest` keeps the valid one.

    Keys are random, so replacing rows at once would rewrite the table for every micro-batch.
    Updates are appended instead, and outdated rows are dropped whenever the table has doubled.
    """

    table: TableDefinition
    newest: Callable[[DataFrame], DataFrame]

    def read(self, store: Store) -> DataFrame:
        """One row per key, also while a stream is running."""
        return self.newest(store.read(self.table.name))

    def settle(self, store: Store) -> DataFrame:
        """Drop the outdated rows of a stream that has ended, and return the stored table."""
        if self._sizes(store)[1]:
            staged = self._stage_upsert(
                store, store.read(self.table.name).limit(0), settle=True
            )
            store.commit(staged.changes, staged.progress)
        return store.read(self.table.name)

    def start(
        self,
        store: Store,
        updates: DataFrame,
        options: StreamOptions,
        as_rows: Callable[[DataFrame], DataFrame] = lambda updated: updated,
    ) -> StreamingQuery:
        """Upsert a streaming aggregation. If the table is emptied, it is computed anew.

        `as_rows` turns the groups that a micro-batch has updated into rows of the table.
        """

        def stage(updated: DataFrame, _number: int) -> list[Staged]:
            settled, appended = self._sizes(store)
            return [
                self._stage_upsert(store, as_rows(updated), settle=appended >= settled)
            ]

        store.create(self.table)
        folder = stream_dir(store, self.table.name, [self.table])
        return start_stream(store, folder, updates, stage, options, stateful=True)

    def _stage_upsert(self, store: Store, rows: DataFrame, settle: bool) -> Staged:
        table = store.table(self.table.name)
        seen = Observation()
        rows = (
            self.newest(rows.unionByName(table.read()))
            if settle
            else rows.hint("rebalance")
        )
        counted = rows.observe(seen, count("*").alias("rows"))
        change = table.overwrite(counted) if settle else table.append(counted)
        (settled, appended), written = self._sizes(store), seen.get["rows"]
        sizes = (written, 0) if settle else (settled, appended + written)
        return Staged([change], {progress_key(table.name, "sizes"): sizes})

    def _sizes(self, store: Store) -> tuple[int, int]:
        """The rows when the table last had one per key, and those appended since."""
        return store.progress(progress_key(self.table.name, "sizes"), (0, 0))


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    total = max_by("total_amount", "row_count").alias("total_amount")
    return days.groupBy("day").agg(F.max("row_count").alias("row_count"), total)


def _min_delay_per_claim(delays: DataFrame) -> DataFrame:
    return delays.groupBy("claim_id").agg(F.min("delay_ms").alias("delay_ms"))


DAILY_TOTALS = UpsertView(
    TableDefinition(
        "daily_totals", record(day=DATE, row_count=LONG, total_amount=LONG)
    ),
    _merge_daily_totals,
)
SAGA_STATUS = UpsertView(
    TableDefinition(
        "saga_status",
        record(
            saga_id=STRING,
            status=STRING,
            created_at=TIMESTAMP_NTZ,
            updated_at=TIMESTAMP_NTZ,
            status_at=TIMESTAMP_NTZ,
        ),
    ),
    sagas.merge_statuses,
)
CONFIRMATIONS = UpsertView(
    TableDefinition("confirmations", record(claim_id=STRING, delay_ms=LONG)),
    _min_delay_per_claim,
)


def start_daily_totals(
    store: Store, entries: DataFrame, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Keep entries and points per business day in DAILY_TOTALS."""
    return DAILY_TOTALS.start(store, analytics.daily_totals(entries), options)


def start_saga_status(
    store: Store, saga_log: DataFrame, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Keep each saga's current status in SAGA_STATUS."""
    return SAGA_STATUS.start(store, sagas.get_current_status(saga_log), options)


def start_confirmations(
    store: Store,
    claims: ParquetStreamSource,
    entries: ParquetStreamSource,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Confirm in CONFIRMATIONS each claim whose key is delivered within the deadline.

    Either side may come first, and a late delivery can still shorten a confirmed delay. The state
    names one claim per key and slot. A micro-batch that confirms rival claims finds their ids in
    the files of `claims`, so those files have to stay.
    """
    updates = consistency.aggregate_confirmations_by_slot(
        consistency.build_write_events(claims.stream(), entries.stream())
    )
    named = partial(consistency.with_claim_ids, read_claims=claims.read)
    return CONFIRMATIONS.start(store, updates, options, named)
