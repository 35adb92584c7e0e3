"""Jobs that read an input table as a stream, process it in micro-batches and return the result.

`batch_size` is the maximum number of rows per micro-batch. Jobs that also take `min_batches` split
a small table into about that many micro-batches, so an interruption loses only part of the run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from synthledger import schemas
from synthledger.jobs.common import DEFAULT_RANDOMNESS, get_run_id, write_requests
from synthledger.operators import claim_index, ingest, outbox
from synthledger.operators.checks import ACCEPTED
from synthledger.schemas import (
    CLAIMS,
    LEDGER,
    MESSAGES,
    OUTBOX,
    SAGA_LOG,
    SOURCE_ID_COL,
)
from synthledger.sources.feeds import (
    MAX_ROWS_PER_FILE,
    Feed,
    ParquetStreamSource,
    rate_limit_source,
)
from synthledger.sources.inputs import INPUT_SCHEMAS, get_input_path, read_input
from synthledger.sources.store import Store
from synthledger.streaming import drain, views, writes
from synthledger.streaming.drain import DEFAULT_BATCH_SIZE
from synthledger.streaming.runner import run_restart_test

# For streams of narrow rows, where per-batch overhead would dominate at the queue's batch size.
BULK_BATCH_SIZE = 10_000_000
MIN_BATCHES = 3


def _source(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> ParquetStreamSource:
    """Create a streaming source for an input table, reading only `columns` if any are given."""
    schema = INPUT_SCHEMAS[name]
    read_schema = StructType([schema[column] for column in columns or schema.names])
    return ParquetStreamSource(spark, get_input_path(data_dir, name), read_schema)


def _make_drain_starter(
    store: Store, data_dir: str, batch_size: int, min_batches: int = 1
) -> Callable[..., StreamingQuery]:
    """Return a function that starts the input queue's drain, sizing triggers to use every core."""
    queue_source = _source(store.spark, data_dir, OUTBOX.name)
    items_per_trigger = drain.get_items_per_trigger(store.spark, batch_size)
    rate_limited_source = rate_limit_source(
        store, queue_source, items_per_trigger, key="id", min_triggers=min_batches
    )
    return partial(drain.start_drain, store, rate_limited_source, batch_size=batch_size)


def _reconcile_requests(
    store: Store, data_dir: str, **undelivered: DataFrame
) -> DataFrame:
    requests = read_input(store.spark, data_dir, "write_requests")
    return ingest.reconcile_requests(
        store, requests, get_run_id(data_dir), "registrar_type_id", **undelivered
    )


def stream_checked_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = BULK_BATCH_SIZE,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Validate a stream of writes across a restart and return the resulting ledger entries."""
    store = Store(spark, store_dir)
    source = _source(spark, data_dir, "write_requests")
    requests = rate_limit_source(
        store, source, batch_size, key="request_id", min_triggers=min_batches
    )
    prior_claims = claim_index.build_claim_index(
        read_input(spark, data_dir, CLAIMS.name)
    )
    writer = ingest.CheckedWriter(
        store, ingest.make_ledger_target(DEFAULT_RANDOMNESS), prior_claims=prior_claims
    )
    run_restart_test(partial(writes.start_checked_ingest, writer, requests))
    accepted_df = ingest.get_ledger_outcomes(store).filter(col("outcome") == ACCEPTED)
    return accepted_df.select("request_id", "key_hash", *schemas.BUSINESS_KEY, "amount")


def stream_outbox_drain(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Drain the outbox queue, oldest items first, into a bucketed ledger as typed entries."""
    store = Store(spark, store_dir)
    _make_drain_starter(store, data_dir, batch_size)().awaitTermination()
    return store.read(LEDGER.name).select(
        col(SOURCE_ID_COL).alias("queue_id"), *schemas.ENTRY_COLUMNS
    )


def stream_outbox_restart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Crash the drain between append and acknowledgement, restart, and report delivery per item."""
    store = Store(spark, store_dir)
    start_query = _make_drain_starter(store, data_dir, batch_size, min_batches)
    run_restart_test(start_query)
    start_query().awaitTermination()  # Another restart must not append any rows.
    return outbox.build_delivery_report(store, read_input(spark, data_dir, OUTBOX.name))


def stream_drain_metrics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Drain the queue and report rows, batches, errors and throughput."""
    store = Store(spark, store_dir)
    _make_drain_starter(store, data_dir, batch_size, min_batches)().awaitTermination()
    return drain.compute_drain_metrics(store.read(drain.DRAIN_LOG.name))


def stream_broker_enrich(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = BULK_BATCH_SIZE,
) -> DataFrame:
    """Consume broker messages and append an enriched ledger entry for each valid one."""
    store = Store(spark, store_dir)
    messages = rate_limit_source(
        store, _source(spark, data_dir, MESSAGES.name), batch_size
    )
    writes.start_enrichment(
        store, messages.stream(), DEFAULT_RANDOMNESS
    ).awaitTermination()
    output_columns = (
        *schemas.BUSINESS_KEY,
        "amount",
        "id",
        schemas.OWNER_COL,
        schemas.PROFILE_COL,
    )
    return store.read(LEDGER.name).select(
        col(SOURCE_ID_COL).alias("message_id"), *output_columns
    )


def write_full_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Validate requests, deliver them to the ledger via the outbox, and reconcile the results."""
    store = Store(spark, store_dir)
    write_requests(
        store,
        data_dir,
        ingest.make_outbox_target(DEFAULT_RANDOMNESS),
        feed=outbox.feed(store),
    )
    drain.drain_queue(store, batch_size, interval_seconds=None)
    return _reconcile_requests(
        store, data_dir, still_queued=outbox.pending(store).select("id")
    )


def write_broker_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = BULK_BATCH_SIZE,
) -> DataFrame:
    """Validate requests, deliver them to the ledger via the broker, and reconcile the results."""
    store = Store(spark, store_dir)
    feed = Feed(store, MESSAGES, file_rows=min(batch_size, MAX_ROWS_PER_FILE))
    write_requests(store, data_dir, ingest.make_broker_target(), feed=feed)
    messages = feed.source(max(1, batch_size // MAX_ROWS_PER_FILE))
    writes.start_enrichment(
        store, messages.stream(), DEFAULT_RANDOMNESS
    ).awaitTermination()
    quarantined_ids = store.read(schemas.MESSAGE_QUARANTINE.name).select(SOURCE_ID_COL)
    return _reconcile_requests(store, data_dir, quarantined=quarantined_ids)


def stream_saga_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = BULK_BATCH_SIZE,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Maintain each saga's current status from the stream of status changes."""
    store = Store(spark, store_dir)
    source = _source(spark, data_dir, SAGA_LOG.name)
    changes = rate_limit_source(store, source, batch_size, min_triggers=min_batches)
    views.start_saga_status(store, changes.stream()).awaitTermination()
    return views.SAGA_STATUS.settle(store).drop("status_at")


def stream_consistency_check(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = BULK_BATCH_SIZE,
) -> DataFrame:
    """Confirm writes by matching the claim and entry streams within a 30-second window."""
    store = Store(spark, store_dir)
    claims = _source(spark, data_dir, CLAIMS.name)
    entries = _source(
        spark, data_dir, LEDGER.name, *schemas.BUSINESS_KEY, "ingested_at"
    )
    rate_limited_sources = (
        rate_limit_source(store, source, batch_size) for source in (claims, entries)
    )
    views.start_confirmations(store, *rate_limited_sources).awaitTermination()
    return views.CONFIRMATIONS.settle(store)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = BULK_BATCH_SIZE,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Incrementally aggregate entry counts and point totals per business day."""
    store = Store(spark, store_dir)
    source = _source(spark, data_dir, LEDGER.name, "date", "amount")
    entries = rate_limit_source(store, source, batch_size, min_triggers=min_batches)
    views.start_daily_totals(store, entries.stream()).awaitTermination()
    return views.DAILY_TOTALS.settle(store)
