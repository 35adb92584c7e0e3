"""Populate a ledger with synthetic entries: directly, with auxiliary tables, or from staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from synthledger import schemas
from synthledger.functions.keys import bulk_load_hash
from synthledger.functions.times import timestamp_literal, utc_now
from synthledger.operators.batched_fill import (
    FillRun,
    FillOptions,
    BatchGroup,
    dual_write,
    fill_by_position,
)
from synthledger.operators.checks import Violation, find_first_violation
from synthledger.operators.edits import delete_matching
from synthledger.operators.generation import (
    BatchReport,
    RowGenerator,
    WriteOptions,
    get_resume_point,
    generate,
)
from synthledger.operators.ingest import claim_rows
from synthledger.operators.mapping import ColumnMapping
from synthledger.operators.sagas import COMMITTED, ROLLED_BACK
from synthledger.plans.generators import GenerationContext
from synthledger.plans.ledgers import (
    checked_ledger,
    dense_ledger,
    build_sparse_ledger_spec,
)
from synthledger.plans.specs import TableSpec
from synthledger.schemas import BALANCES, CLAIMS, LOADED_BATCHES, SAGA_LOG
from synthledger.sources.store import Store, progress_key
from synthledger.sources.tables import BATCH_COL

WIDE_ENTRIES = dense_ledger("wide_entries")
NARROW_ENTRIES = "narrow_entries"
NARROW_COLUMNS = ("id", *schemas.BUSINESS_KEY, "amount", "created_at")
CHECKED_LEDGER = checked_ledger()
POSITIONAL_LEDGER = dense_ledger("positional_ledger")
STAGED_COLUMNS = ("registrar_type_id", "registrar_id", "amount")

MASS_BATCH_ROWS = 10_000_000


def mass_fill(
    store: Store,
    row_count: int,
    randomness: GenerationContext,
    batch_size: int = MASS_BATCH_ROWS,
    truncate: bool = False,
    *,
    spec: TableSpec | None = None,
    run_id: str | None = None,
) -> list[BatchReport]:
    """Bulk load unvalidated entries into the ledger in batches, using the sparse spec by default."""
    store.create(schemas.LEDGER)
    sparse_spec = build_sparse_ledger_spec()
    spec = (spec or sparse_spec).with_columns(sparse_spec.column("ingested_at"))
    options = WriteOptions(
        truncate_first=truncate, batch_size=batch_size, run_id=run_id
    )
    return generate(store, spec, row_count, randomness, options)


def fill_dual(
    store: Store,
    row_count: int,
    randomness: GenerationContext,
    options: FillOptions = FillOptions(),
) -> None:
    """Append dense entries to WIDE_ENTRIES, and their NARROW_COLUMNS to NARROW_ENTRIES."""
    mappings = [ColumnMapping(col_name, col_name) for col_name in NARROW_COLUMNS]
    dual_write(
        store, WIDE_ENTRIES, NARROW_ENTRIES, mappings, row_count, randomness, options
    )


def fill_positional(
    store: Store,
    staged: DataFrame,
    row_count: int,
    randomness: GenerationContext,
    options: FillOptions = FillOptions(),
) -> None:
    """Append a dense entry to POSITIONAL_LEDGER for each staged row numbered up to `row_count`."""
    fill_by_position(
        store, POSITIONAL_LEDGER, staged, STAGED_COLUMNS, row_count, randomness, options
    )


def fill_with_checks(
    store: Store,
    row_count: int,
    randomness: GenerationContext,
    options: FillOptions = FillOptions(),
    spec: TableSpec = CHECKED_LEDGER,
) -> Violation | None:
    """Append entries with their claims and balance rows, stopping at the first invalid batch.

    All batches are validated in one pass, against each other and the claims of every earlier run.
    Validation generates only the columns it needs; the rest are added on write. Dropping or
    truncating also deletes the claims and balance rows of earlier fills, for this table only.
    """
    fill_run = FillRun(store, [spec.definition], row_count, options)
    store.create(CLAIMS, BALANCES, LOADED_BATCHES)
    if fill_run.emptied:
        is_table_run = col("run_id").startswith(progress_key(spec.name, "fill "))
        saga_ids_df = (
            store.read(LOADED_BATCHES.name).filter(is_table_run).select("saga_id")
        )
        for table in (CLAIMS, BALANCES):
            delete_matching(store, table.name, saga_ids_df)
    spec, first_ordinal = get_resume_point(store, spec)
    narrow_generator = RowGenerator(
        spec.select(["id", *schemas.BUSINESS_KEY, "amount"]), randomness
    )
    wide_generator = RowGenerator(spec, randomness)

    def build_validation_df(group: BatchGroup) -> DataFrame:
        df = narrow_generator.complete(
            group.rows(store.spark, len(spec.columns)), BATCH_COL
        )
        return df.withColumns(
            {
                "batch_id": col(BATCH_COL),
                "key_hash": bulk_load_hash(),
                "saga_id": fill_run.saga_id(),
            }
        )

    def build_batch_log(group: BatchGroup, status: str) -> DataFrame:
        remaining_rows = (
            len(group.ordinals)
            - (col(BATCH_COL) - group.first_batch) * group.batch_rows
        )
        batch_size = least(remaining_rows, lit(group.batch_rows))
        return fill_run.sagas(group.batches, status).withColumns(
            {
                "run_id": lit(fill_run.key),
                "batch_id": col(BATCH_COL),
                "row_count": batch_size,
            }
        )

    def build_outputs(group: BatchGroup) -> dict[str, DataFrame]:
        df = build_validation_df(group)
        return {
            spec.name: wide_generator.complete_for_writing(
                group.rows(store.spark, len(spec.columns)), BATCH_COL
            ),
            CLAIMS.name: claim_rows(
                df, col("id"), timestamp_literal(utc_now()), BATCH_COL
            ),
            BALANCES.name: df,
            LOADED_BATCHES.name: build_batch_log(group, COMMITTED),
        }

    pending = fill_run.missing(first_ordinal)
    violation = (
        find_first_violation(build_validation_df(pending), store.read(CLAIMS.name))
        if pending.ordinals
        else None
    )
    first_invalid_batch_id = violation.batch_id if violation else pending.batches.stop
    valid_batches, remaining_batches = pending.split(
        first_invalid_batch_id - pending.first_batch
    )
    fill_run.write(valid_batches, build_outputs)
    if violation:
        invalid_batch, _ = remaining_batches.split(1)
        failure_log_df = build_batch_log(invalid_batch, ROLLED_BACK).withColumn(
            "violation", lit(violation.reason)
        )
        store.append(
            {SAGA_LOG.name: failure_log_df, LOADED_BATCHES.name: failure_log_df}
        )
    return violation
