"""Recover writes left pending by a crash by looking up their keys in the ledger and the outbox.

Run only while no writers are active: any saga with only `pending` rows is treated as abandoned.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from synthledger.functions.keys import explode_key_hashes
from synthledger.functions.times import timestamp_literal, utc_now
from synthledger.operators import outbox
from synthledger.operators.checks import get_business_key_claims
from synthledger.operators.edits import delete_matching
from synthledger.operators.frames import union_with_labels, union_all
from synthledger.operators.joins import matching, prefilter_by_keys
from synthledger.operators.sagas import PENDING, get_current_status, final_status
from synthledger.schemas import (
    BALANCES,
    BUSINESS_KEY,
    CLAIMS,
    LONG,
    SAGA_LOG,
    STRING,
    record,
)
from synthledger.session import materialize
from synthledger.sources.store import Store
from synthledger.sources.tables import TableDefinition

log = logging.getLogger(__name__)

# Claim and balance row counts per recovered saga. `arrived` counts the claims whose keys were
# found in the ledger or the queue.
RECOVERED_SAGAS = TableDefinition(
    "recovered_sagas",
    record("saga_id", saga_id=STRING, claims=LONG, arrived=LONG, balance_rows=LONG),
)


def recover_pending_sagas(store: Store, ledger: DataFrame, queue: DataFrame) -> None:
    """Commit each pending saga with a claimed key in the ledger or queue, and roll back the rest.

    Rollback deletes a saga's claims and balance rows, which releases its keys. All final statuses
    are committed before the first deletion, so a rerun safely resumes an interrupted recovery.
    """
    store.create(SAGA_LOG, CLAIMS, BALANCES, RECOVERED_SAGAS)
    statuses_df = get_current_status(store.read(SAGA_LOG.name))
    pending_df = statuses_df.filter(col("status") == PENDING).select(
        "saga_id", "created_at"
    )
    pending_df = materialize(pending_df)
    if not pending_df.isEmpty():
        saga_counts_df = materialize(
            _count_pending_saga_rows(store, pending_df, ledger, queue)
        )
        updated_at = timestamp_literal(utc_now()).alias("updated_at")
        final_statuses_df = saga_counts_df.select(
            "saga_id", final_status(col("arrived") > 0), "created_at", updated_at
        )
        store.append(
            {SAGA_LOG.name: final_statuses_df, RECOVERED_SAGAS.name: saga_counts_df}
        )

    rollback_ids_df = (
        store.read(RECOVERED_SAGAS.name).filter(col("arrived") == 0).select("saga_id")
    )
    deleted_counts = {
        table.name: delete_matching(store, table.name, rollback_ids_df)
        for table in (CLAIMS, BALANCES)
    }
    log.info("rows of abandoned writes removed: %s", deleted_counts)


def build_recovery_report(store: Store) -> DataFrame:
    """Return each recovered saga with its current `status` and `rows_left` in CLAIMS and BALANCES."""
    recovered_df = store.read(RECOVERED_SAGAS.name)
    saga_log_df, *check_dfs = (
        matching(store.read(table.name), recovered_df.select("saga_id"))
        for table in (SAGA_LOG, CLAIMS, BALANCES)
    )
    remaining_counts_df = (
        union_all(df.select("saga_id") for df in check_dfs).groupBy("saga_id").count()
    )
    joined_df = recovered_df.join(
        get_current_status(saga_log_df), "saga_id", "left"
    ).join(remaining_counts_df, "saga_id", "left")
    rows_left = zeroifnull("count").alias("rows_left")
    return joined_df.select(
        "saga_id", "status", "claims", "arrived", "balance_rows", rows_left
    )


def _count_pending_saga_rows(
    store: Store, pending_df: DataFrame, ledger: DataFrame, queue: DataFrame
) -> DataFrame:
    """Compute the RECOVERED_SAGAS counts for each pending saga.

    Ledger keys are scanned once, and are not shuffled as long as there are few pending claims.
    """
    claims_df, balances_df = (
        matching(store.read(table.name), pending_df.select("saga_id"))
        for table in (CLAIMS, BALANCES)
    )
    claims_df = materialize(claims_df)
    key_claims_df = get_business_key_claims(claims_df).select("saga_id", "key_hash")
    keys_df = union_all(
        [ledger.select(*BUSINESS_KEY), outbox.extract_business_keys(queue)]
    )
    existing_hashes_df = prefilter_by_keys(
        keys_df.select(explode_key_hashes().alias("key_hash")),
        key_claims_df.select("key_hash"),
    )
    dfs_by_metric = {
        "claims": claims_df,
        "arrived": matching(key_claims_df, existing_hashes_df),
        "balance_rows": balances_df,
    }
    labelled_df = union_with_labels(
        "kind", {name: df.select("saga_id") for name, df in dfs_by_metric.items()}
    )
    count_exprs = (count_if(col("kind") == name).alias(name) for name in dfs_by_metric)
    grouped_by_saga = union_all([pending_df, labelled_df]).groupBy("saga_id")
    return grouped_by_saga.agg(F.min("created_at").alias("created_at"), *count_exprs)
