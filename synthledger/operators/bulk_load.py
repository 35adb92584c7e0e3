"""Load numbered batches atomically. The first violation fails its batch and stops the load."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from synthledger.functions.draws import RandomStream
from synthledger.functions.keys import bulk_load_hash
from synthledger.functions.times import timestamp_literal, utc_now
from synthledger.operators.checks import Claims, Violation, find_first_violation
from synthledger.operators.entries import create_entry_generator, normalise_entries
from synthledger.operators.ingest import claim_rows, get_known_claims
from synthledger.operators.sagas import final_status
from synthledger.plans.generators import GenerationContext
from synthledger.schemas import (
    BALANCES,
    CLAIMS,
    LEDGER,
    LOADED_BATCHES,
    SAGA_LOG,
    WRITE_TIMESTAMP_COLUMNS,
)
from synthledger.session import materialize
from synthledger.sources.store import Store
from synthledger.sources.tables import TableDefinition

log = logging.getLogger(__name__)


def make_staged_row_enricher(
    context: GenerationContext,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that enriches staged rows into full ledger entries.

    IDs are preserved, and null amounts default to 0.
    """
    generator = create_entry_generator(context, "staged row", key="id")

    def enrich(df: DataFrame) -> DataFrame:
        timestamped_df = df.withColumns(
            dict.fromkeys(WRITE_TIMESTAMP_COLUMNS, timestamp_literal(utc_now()))
        )
        return generator.complete_for_writing(
            normalise_entries(timestamped_df).fillna({"amount": 0}),
            *WRITE_TIMESTAMP_COLUMNS,
        )

    return enrich


def bulk_load(
    store: Store,
    staged_df: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    run_id: str,
    *,
    ledger: TableDefinition = LEDGER,
    prior_claims: Claims | None = None,
) -> Violation | None:
    """Load all batches before the first invalid one, and return that batch's violation, if any.

    `staged_df` must have a unique `id`, a `batch_id`, the business key and an `amount`. Validation
    and writing take one pass each, regardless of the number of batches. Calling again with the same
    `run_id`, for example with corrected data, resumes after the last loaded batch.
    """
    store.create(ledger, CLAIMS, BALANCES, SAGA_LOG, LOADED_BATCHES)
    batch_id = col("batch_id")
    last_loaded_batch, last_failed_batch = _get_run_progress(store, run_id)
    pending_df = (
        staged_df
        if last_loaded_batch is None
        else staged_df.filter(batch_id > last_loaded_batch)
    )
    pending_df = pending_df.withColumn("key_hash", bulk_load_hash())

    violation = find_first_violation(pending_df, *get_known_claims(store, prior_claims))
    if violation:
        log.warning("load %s stops at %s", run_id, violation)
        if violation.batch_id == last_failed_batch:
            return violation

    outcome = batch_outcome(violation)
    saga_id = (RandomStream("saga", "batch_id") / run_id).uuid()
    now = timestamp_literal(utc_now())
    valid_df = pending_df.filter(outcome == "committed").withColumn("saga_id", saga_id)
    batch_log_df = (
        pending_df.filter(outcome != "not_run")
        .groupBy("batch_id")
        .agg(count("*").alias("row_count"))
    )
    batch_log_df = materialize(batch_log_df).select(
        "*",
        lit(run_id).alias("run_id"),
        saga_id.alias("saga_id"),
        final_status(outcome == "committed"),
        when(outcome == "failed", violation and violation.reason).alias("violation"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    store.append(
        {
            ledger.name: enrich(valid_df),
            CLAIMS.name: claim_rows(valid_df, col("id"), now),
            BALANCES.name: valid_df,
            SAGA_LOG.name: batch_log_df,
            LOADED_BATCHES.name: batch_log_df,
        }
    )
    return violation


def batch_outcome(violation: Violation | None) -> Column:
    """Label each row's batch `committed`, `failed` or `not_run`, given the first violation."""
    if violation is None:
        return lit("committed")
    batch_id = col("batch_id")
    return (
        when(batch_id < violation.batch_id, "committed")
        .when(batch_id == violation.batch_id, "failed")
        .otherwise("not_run")
    )


def _get_run_progress(store: Store, run_id: str) -> tuple[int | None, int | None]:
    """Return the IDs of the run's last loaded batch and last failed batch."""
    table = store.table(LOADED_BATCHES.name)
    if not table.paths:
        return None, None
    is_loaded = col("violation").isNull()
    batch_id = col("batch_id")
    batches_df = table.where_equal("run_id", run_id)
    return batches_df.agg(
        F.max(when(is_loaded, batch_id)), F.max(when(~is_loaded, batch_id))
    ).first()
