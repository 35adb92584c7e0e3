"""Jobs that validate and deliver writes, and repair the tables those writes affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from synthledger.functions.keys import bulk_load_hash
from synthledger.jobs.common import (
    DEFAULT_RANDOMNESS,
    read_ledger,
    get_run_id,
    overwrite_table,
    write_requests,
)
from synthledger.operators import consistency, ingest, outbox, recovery, sagas
from synthledger.operators.bulk_load import (
    batch_outcome,
    bulk_load,
    make_staged_row_enricher,
)
from synthledger.operators.checks import check_grouped
from synthledger.operators.frames import union_with_labels
from synthledger.schemas import BALANCES, CLAIMS, LEDGER, MESSAGES, OUTBOX, SAGA_LOG
from synthledger.session import run_concurrently
from synthledger.sources.feeds import Feed
from synthledger.sources.inputs import read_input
from synthledger.sources.store import Store, progress_key
from synthledger.sources.tables import TableDefinition

_KEY_AND_AMOUNT_SCHEMA = (
    "registrar_type_id string, registrar_id string, row int, amount int"
)


def _filter_to_input_requests(rows: DataFrame, data_dir: str) -> DataFrame:
    """Filter to this input's run ID, since the store may also hold rows from other runs."""
    return rows.filter(col("run_id") == get_run_id(data_dir))


def checked_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate each write individually and append the accepted ones directly to the ledger."""
    store = Store(spark, store_dir)
    write_requests(store, data_dir, ingest.make_ledger_target(DEFAULT_RANDOMNESS))
    outcomes = _filter_to_input_requests(ingest.get_ledger_outcomes(store), data_dir)
    return outcomes.selectExpr(
        "request_id", "key_hash", "outcome", "amount AS ledger_amount"
    )


def checked_ingest_grouped(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest by batch: a duplicate rejects its whole batch, a negative amount only its row."""
    store = Store(spark, store_dir)
    write_requests(
        store, data_dir, ingest.make_ledger_target(DEFAULT_RANDOMNESS), check_grouped
    )
    request_batches = read_input(spark, data_dir, "write_requests").select(
        "request_id", "batch_id"
    )
    outcomes = _filter_to_input_requests(ingest.get_ledger_outcomes(store), data_dir)
    return request_batches.join(outcomes.select("request_id", "outcome"), "request_id")


def checked_ingest_atomic(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Bulk-load staged batches until one fails validation; earlier batches remain committed."""
    staged_df = read_input(spark, data_dir, "staged_rows")
    violation = bulk_load(
        Store(spark, store_dir),
        staged_df,
        make_staged_row_enricher(DEFAULT_RANDOMNESS),
        f"staged rows of {data_dir}",
        prior_claims=read_input(spark, data_dir, CLAIMS.name),
    )
    return staged_df.select(
        "id",
        "batch_id",
        bulk_load_hash().alias("key_hash"),
        batch_outcome(violation).alias("outcome"),
    )


def checked_enqueue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate writes and enqueue the accepted ones in the outbox as full JSON entries."""
    store = Store(spark, store_dir)
    write_requests(store, data_dir, ingest.make_outbox_target(DEFAULT_RANDOMNESS))
    queue_df = _filter_to_input_requests(
        ingest.with_request_ids(store, store.read(OUTBOX.name), "id"), data_dir
    )
    parsed_values = from_json("payload", f"values struct<{_KEY_AND_AMOUNT_SCHEMA}>")[
        "values"
    ]
    return queue_df.withColumn("values", parsed_values).selectExpr(
        "request_id", "id AS queue_id", "operation_type", "payload", "values.*"
    )


def checked_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate writes and publish each accepted one to the store's feed as a short JSON message."""
    store = Store(spark, store_dir)
    write_requests(
        store, data_dir, ingest.make_broker_target(), feed=Feed(store, MESSAGES)
    )
    published_df = _filter_to_input_requests(
        ingest.with_request_ids(store, store.read(MESSAGES.name), "message_id"),
        data_dir,
    )
    parsed_body = from_json("body", _KEY_AND_AMOUNT_SCHEMA)
    return published_df.withColumn("sent", parsed_body).select(
        "request_id", "body", "sent.*"
    )


def outbox_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the outbox into a copy of the ledger on entry ID to avoid duplicate writes."""
    store = Store(spark, store_dir)
    overwrite_table(store, LEDGER, read_ledger(spark, data_dir))
    return outbox.merge(store, read_input(spark, data_dir, OUTBOX.name))


def rollback_writes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete rolled-back writes from copies of the check tables and return the remaining rows."""
    store = Store(spark, store_dir)
    tables = (CLAIMS, BALANCES)

    def copy_input_table(table: TableDefinition) -> None:
        overwrite_table(store, table, read_input(spark, data_dir, table.name))

    run_concurrently(spark, copy_input_table, tables)
    sagas.roll_back_sagas(store, read_input(spark, data_dir, "saga_log"))
    remaining_by_table = {
        table.name: store.read(table.name).select("id", "saga_id") for table in tables
    }
    return union_with_labels("table_name", remaining_by_table)


def saga_recovery(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recover pending sagas in copies of the saga log and check tables, and report on each."""
    store = Store(spark, store_dir)
    tables = (SAGA_LOG, CLAIMS, BALANCES)
    store.create(*tables)
    if not store.progress(
        copy_progress_key := progress_key(SAGA_LOG.name, f"copy of {data_dir}")
    ):
        inputs = {
            table.name: read_input(spark, data_dir, table.name) for table in tables
        }
        store.append(inputs, {copy_progress_key: True})
    recovery.recover_pending_sagas(
        store, read_ledger(spark, data_dir), read_input(spark, data_dir, OUTBOX.name)
    )
    return recovery.build_recovery_report(store)


def claims_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the claims with the business keys of entries that bypassed validation."""
    store = Store(spark, store_dir)
    overwrite_table(store, CLAIMS, read_input(spark, data_dir, CLAIMS.name))
    return consistency.backfill_claims(store, read_ledger(spark, data_dir))


def ledger_dedup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a copy of the ledger without the duplicates caused by redelivery after a crash."""
    store = Store(spark, store_dir)
    deduplicated_df = consistency.deduplicate_redeliveries(read_ledger(spark, data_dir))
    overwrite_table(
        store,
        TableDefinition("cleaned_ledger", deduplicated_df.schema),
        deduplicated_df,
    )
    return store.read("cleaned_ledger")
