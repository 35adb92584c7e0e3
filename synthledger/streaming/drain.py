"""Drain the outbox queue into the ledger and log each micro-batch.

Running one Spark job per few thousand items would underutilize a cluster. Instead, each trigger
reads the queue's oldest files and writes all their micro-batches (a "wave") in a single job; only
the commits are sequential. The same job counts the entries in each batch. The resulting small files
are compacted as the drain runs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from synthledger.operators import outbox
from synthledger.operators.batched_fill import BATCHES_PER_CORE
from synthledger.operators.entries import with_ingested_at
from synthledger.operators.maintenance import compact_appends
from synthledger.schemas import (
    DOUBLE,
    BOOLEAN,
    LEDGER,
    LONG,
    OUTBOX,
    OUTBOX_QUARANTINE,
    OUTBOX_RECEIPTS,
    SOURCE_ID_COL,
    record,
)
from synthledger.session import Stopwatch, cached, run_concurrently, get_total_cores
from synthledger.sources.feeds import MAX_ROWS_PER_FILE, ParquetStreamSource, stream_dir
from synthledger.sources.inputs import create_small_df
from synthledger.sources.store import Staged, Store
from synthledger.sources.tables import BATCH_COL, Change, TableDefinition
from synthledger.streaming.backlog import Backlog, BacklogSlice
from synthledger.streaming.runner import StreamOptions, start_stream

# The changes to one table within a wave, keyed by micro-batch ID.
ChangesByBatch = dict[int, Change]

DEFAULT_BATCH_SIZE = 5000
DEFAULT_INTERVAL_SECONDS = 2.0
# Decoding is expensive, so even a small micro-batch benefits from multiple tasks.
MIN_TASK_ITEMS = 250
MAX_WAVE_BATCHES = 1024
MAX_WAVE_FILES = MAX_WAVE_BATCHES * DEFAULT_BATCH_SIZE // MAX_ROWS_PER_FILE
MAX_UNMERGED_APPENDS = 64

DRAIN_LOG = TableDefinition(
    "drain_log",
    record(
        batch_id=LONG, failed=BOOLEAN, items=LONG, rejected=LONG, duration_ms=DOUBLE
    ),
)


def drain_queue(
    store: Store,
    batch_size: int = DEFAULT_BATCH_SIZE,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    max_files: int | None = None,
) -> None:
    """Drain the store's outbox until stopped, or until it is empty if `interval_seconds` is None.

    Each trigger reads up to `max_files` files (default: one per core, capped at `MAX_WAVE_FILES`).
    Each micro-batch is acknowledged by receipts committed atomically with its entries. Acknowledged
    items are purged once the backlog is empty.
    """
    store.create(OUTBOX, OUTBOX_RECEIPTS)
    max_files = max_files or min(get_total_cores(store.spark), MAX_WAVE_FILES)
    drain = _DrainRun(
        store, outbox.feed(store).source(max_files), batch_size, with_receipts=True
    )
    drain.start(StreamOptions(interval_seconds)).awaitTermination()


def start_drain(
    store: Store,
    items: ParquetStreamSource,
    options: StreamOptions = StreamOptions(),
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> StreamingQuery:
    """Stream an external queue into the ledger, oldest first, quarantining invalid items."""
    return _DrainRun(store, items, batch_size, with_receipts=False).start(options)


def get_items_per_trigger(spark: SparkSession, batch_size: int) -> int:
    """Return the items per trigger needed to use all cores, capped at `MAX_WAVE_BATCHES` batches."""
    return batch_size * min(BATCHES_PER_CORE * get_total_cores(spark), MAX_WAVE_BATCHES)


def compute_drain_metrics(log_df: DataFrame) -> DataFrame:
    """Aggregate the drain log into a single row of totals and rates.

    Apart from `errors`, the metrics only include committed, non-empty batches.
    """
    is_committed = ~col("failed") & (col("items") > 0)
    items, rejected, total_ms = (
        zeroifnull(F.sum(when(is_committed, col(col_name))))
        for col_name in ("items", "rejected", "duration_ms")
    )
    delivered = items - rejected
    batches = count_if(is_committed)
    return log_df.agg(
        items.alias("items"),
        delivered.alias("delivered"),
        rejected.alias("rejected"),
        batches.alias("batches"),
        count_if("failed").alias("errors"),
        total_ms.alias("total_ms"),
        try_divide(delivered * 1000, total_ms).alias("rows_per_second"),
        try_divide(delivered, batches).alias("mean_batch_size"),
        try_divide(total_ms, batches).alias("mean_batch_ms"),
    )


class _DrainRun:
    """State and write logic for a single run of the drain query."""

    def __init__(
        self,
        store: Store,
        items: ParquetStreamSource,
        batch_size: int,
        with_receipts: bool,
    ) -> None:
        if batch_size < 1:
            raise ValueError("batch sizes must be positive")
        store.create(LEDGER, OUTBOX_QUARANTINE, DRAIN_LOG)
        self._store = store
        self._batch_size = batch_size
        self._with_receipts = with_receipts
        sinks = [LEDGER, OUTBOX_QUARANTINE, *([OUTBOX] if with_receipts else [])]
        self._folder = stream_dir(store, f"drain-{items.name}", sinks)
        self._backlog = Backlog(store, self._folder, items, "id")
        self._unmerged: dict[str, list[str]] = defaultdict(list)

    def start(self, options: StreamOptions) -> StreamingQuery:
        stream_df = self._backlog.stream()
        stage_fn = self._backlog.in_order(self._stage_wave)
        return start_stream(
            self._store,
            self._folder,
            stream_df,
            stage_fn,
            options,
            after_trigger=self._tidy_up,
        )

    def _stage_wave(self, items: BacklogSlice, first_batch_id: int) -> list[Staged]:
        """Stage `items` as micro-batches, prorating the wave's duration by batch size."""
        stopwatch = Stopwatch()
        offsets = range(0, items.size, self._batch_size)
        sizes = {
            batch_id: min(self._batch_size, items.size - offset)
            for batch_id, offset in enumerate(offsets, first_batch_id)
        }
        try:
            table_changes, delivered_counts = self._write_wave(items, first_batch_id)
        except Exception:
            failure_row = {
                "batch_id": first_batch_id,
                "failed": True,
                "duration_ms": stopwatch.ms,
            }
            self._store.append({DRAIN_LOG.name: self._log([failure_row])})
            raise
        ms_per_item = stopwatch.ms / items.size
        log_rows = [
            {
                "batch_id": batch_id,
                "failed": False,
                "items": size,
                "rejected": size - delivered_counts[batch_id],
                "duration_ms": size * ms_per_item,
            }
            for batch_id, size in sizes.items()
        ]
        log_table = self._store.table(DRAIN_LOG.name)
        table_changes.append(
            log_table.append_batches(self._log(log_rows), arranged=True)
        )
        for change in (
            change for changes in table_changes for change in changes.values()
        ):
            self._unmerged[change.table] += change.added
        return [
            Staged(
                [changes[batch_id] for changes in table_changes if batch_id in changes]
            )
            for batch_id in sizes
        ]

    def _write_wave(
        self, items: BacklogSlice, first_batch_id: int
    ) -> tuple[list[ChangesByBatch], Counter]:
        """Write a wave and return each table's changes and the ledger entry count per batch."""
        batch_id_col = (
            call_function("div", col(BATCH_COL), lit(self._batch_size)) + first_batch_id
        )
        if items.size > self._batch_size:
            # The join that assigns row numbers also distributes the items evenly across tasks.
            df = items.numbered(BATCH_COL).withColumn(BATCH_COL, batch_id_col)
        else:
            df = items.rows.withColumn(BATCH_COL, lit(first_batch_id))
            num_partitions = min(
                get_total_cores(self._store.spark), items.size // MIN_TASK_ITEMS
            )
            df = df.repartition(num_partitions, "id") if num_partitions > 1 else df

        with cached(outbox.decode(df, BATCH_COL)) as decoded_df:
            entries_df = with_ingested_at(decoded_df.filter(isnull("reason")))
            num_batches = math.ceil(items.size / self._batch_size)
            ledger_changes, delivered_counts = self._append_counted(
                entries_df, num_batches
            )
            side_outputs = {}
            if delivered_counts.total() < items.size:
                side_outputs[OUTBOX_QUARANTINE.name] = decoded_df.filter(
                    isnotnull("reason")
                )
            if self._with_receipts:
                side_outputs[OUTBOX_RECEIPTS.name] = decoded_df.select(
                    col(SOURCE_ID_COL).alias("id"), BATCH_COL
                )

            def append_side_output(table_name: str) -> ChangesByBatch:
                return self._store.table(table_name).append_batches(
                    side_outputs[table_name]
                )

            return [
                ledger_changes,
                *run_concurrently(self._store.spark, append_side_output, side_outputs),
            ], delivered_counts

    def _append_counted(
        self, entries_df: DataFrame, batches: int
    ) -> tuple[ChangesByBatch, Counter]:
        """Append ledger entries, counting them in the write tasks so retries cannot double-count."""
        ledger = self._store.table(LEDGER.name)
        observation = Observation()
        # The frequent-items sketch is exact because it has capacity for every batch ID.
        batch_counts = call_function(
            "approx_top_k", col(BATCH_COL), lit(batches), lit(batches)
        )
        rebalanced_df = ledger.layout.grouped(
            ledger.definition.conform(entries_df, BATCH_COL), BATCH_COL
        )
        observed_df = rebalanced_df.observe(observation, batch_counts.alias("entries"))
        changes = ledger.append_batches(
            ledger.layout.in_file_order(observed_df, BATCH_COL), arranged=True
        )
        return changes, Counter(dict(observation.get["entries"] if changes else ()))

    def _log(self, rows: list[dict[str, object]]) -> DataFrame:
        log_df = create_small_df(self._store.spark, rows, DRAIN_LOG.schema.toDDL())
        return log_df.withColumn(BATCH_COL, col("batch_id"))

    def _tidy_up(self) -> None:
        for table_name, paths in self._unmerged.items():
            if len(paths) >= MAX_UNMERGED_APPENDS:
                compact_appends(self._store, table_name, paths)
                paths.clear()
        if self._with_receipts and self._backlog.is_empty():
            outbox.purge_acknowledged(self._store)
