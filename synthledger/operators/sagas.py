"""Track the status of writes (sagas), and audit and repair their rows in the check tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from synthledger.operators.edits import delete_matching
from synthledger.operators.frames import union_all
from synthledger.schemas import BALANCES, CLAIMS
from synthledger.session import materialize
from synthledger.sources.store import Store

log = logging.getLogger(__name__)

PENDING = "pending"
COMMITTED = "committed"
ROLLED_BACK = "rolled_back"


def final_status(succeeded: Column) -> Column:
    """Return the status to log for a finished saga."""
    return when(succeeded, COMMITTED).otherwise(ROLLED_BACK).alias("status")


def _status_sort_key(timestamp_col: str) -> Column:
    """Build a sort key that ranks non-pending above pending, then by timestamp and status string."""
    return struct((col("status") != PENDING).alias("final"), timestamp_col, "status")


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge partial `get_current_status` results into one row per saga, however they were split."""
    latest = F.max(_status_sort_key("status_at"))
    return statuses.groupBy("saga_id").agg(
        latest["status"].alias("status"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        latest["status_at"].alias("status_at"),
    )


def get_current_status(saga_log_df: DataFrame) -> DataFrame:
    """Return each saga's status, when it was set (`status_at`), and its first and last timestamps."""
    return merge_statuses(saga_log_df.withColumn("status_at", col("updated_at")))


def audit_sagas(
    saga_log_df: DataFrame, claims_df: DataFrame, balances_df: DataFrame
) -> DataFrame:
    """Return the sagas that are unknown, stuck, leaking or incomplete.

    The three tables are unioned and aggregated once, so a saga with many rows cannot skew a join.
    """
    combined_df = union_all(
        [
            saga_log_df.select(
                "saga_id", _status_sort_key("updated_at").alias("logged")
            ),
            claims_df.select("saga_id", lit(True).alias("claim")),
            balances_df.select("saga_id", lit(True).alias("balance")),
        ]
    )
    sagas_df = (
        combined_df.filter(col("saga_id").isNotNull())
        .groupBy("saga_id")
        .agg(
            F.max("logged")["status"].alias("status"),
            count("claim").alias("claims"),
            count("balance").alias("balance_rows"),
        )
    )
    status = col("status")
    claim_count = col("claims")
    balance_count = col("balance_rows")
    finding = (
        when(status.isNull(), "unknown_saga")
        .when(status == PENDING, "stuck")
        .when((status == ROLLED_BACK) & (claim_count + balance_count > 0), "leak")
        .when(
            (status == COMMITTED)
            & ((claim_count == 0) | (claim_count != balance_count)),
            "incomplete",
        )
    )
    return sagas_df.withColumn("finding", finding).filter(col("finding").isNotNull())


def roll_back_sagas(
    store: Store,
    saga_log_df: DataFrame,
    tables: Iterable[str] = (CLAIMS.name, BALANCES.name),
) -> dict[str, int]:
    """Delete the rows of rolled-back sagas to release their keys; return the row count per table.

    Each table is updated in one commit and the delete is idempotent, so rerunning after an
    interruption completes the rollback.
    """
    rolled_back_df = get_current_status(saga_log_df).filter(
        col("status") == ROLLED_BACK
    )
    saga_ids_df = materialize(rolled_back_df.select("saga_id"))
    deleted_counts = {
        name: delete_matching(store, name, saga_ids_df) for name in tables
    }
    log.info("rows of rolled-back writes removed: %s", deleted_counts)
    return deleted_counts
