"""Streams that turn write requests and broker messages into ledger entries.

Each trigger is one micro-batch, so the source's limit bounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from synthledger.operators import messages
from synthledger.operators.checks import check_each
from synthledger.operators.entries import (
    with_ingested_at,
    create_entry_generator,
    normalise_entries,
)
from synthledger.operators.ingest import CheckedWriter
from synthledger.plans.generators import GenerationContext
from synthledger.schemas import (
    CLAIMS,
    LEDGER,
    MESSAGE_QUARANTINE,
    SOURCE_ID_COL,
    WRITE_TIMESTAMP_COLUMNS,
)
from synthledger.session import cached
from synthledger.sources.feeds import FILE_COL, ParquetStreamSource, stream_dir
from synthledger.sources.store import Staged, Store
from synthledger.streaming.backlog import ROW, Backlog, BacklogSlice
from synthledger.streaming.runner import StreamOptions, start_stream


def start_checked_ingest(
    writer: CheckedWriter,
    requests: ParquetStreamSource,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Check and deliver arriving requests, oldest files first.

    Claims are kept in the store and never expire. They are looked up in hash buckets, so only the
    micro-batch is shuffled. If no request comes late, the result is that of one batch run.
    """
    if writer.check is not check_each:
        raise ValueError(
            "micro-batches would split a caller's batch; use check_each in a stream"
        )
    writer.create_tables()

    def stage(oldest: BacklogSlice, number: int) -> list[Staged]:
        return [
            writer.stage(
                writer.judge(oldest.rows.drop(FILE_COL, ROW)), f"micro-batch {number}"
            )
        ]

    store = writer.store
    sinks = [CLAIMS, LEDGER, writer.delivery.table]
    folder = stream_dir(store, f"checks-{requests.name}", sinks)
    backlog = Backlog(store, folder, requests, "request_id")
    return start_stream(
        store, folder, backlog.stream(), backlog.in_order(stage), options
    )


def start_enrichment(
    store: Store,
    bodies: DataFrame,
    randomness: GenerationContext,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Widen each good broker message to a full entry; bad ones go to quarantine."""
    store.create(LEDGER, MESSAGE_QUARANTINE)
    maker = create_entry_generator(randomness, "message")

    def stage(rows: DataFrame, _number: int) -> list[Staged]:
        good = col("reason").isNull()
        with cached(normalise_entries(messages.decode(rows))) as decoded:
            narrow = with_ingested_at(decoded.filter(good))
            entries = maker.complete_for_writing(
                narrow, *WRITE_TIMESTAMP_COLUMNS, SOURCE_ID_COL
            )
            tables = {
                LEDGER.name: entries,
                MESSAGE_QUARANTINE.name: decoded.filter(~good),
            }
            return [Staged(store.stage(tables))]

    folder = stream_dir(store, "enrichment", [LEDGER, MESSAGE_QUARANTINE])
    return start_stream(store, folder, bodies, stage, options)
