"""Set up, reset, inspect and query the five tables of a ledger store."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from synthledger import schemas
from synthledger.functions.columns import quoted
from synthledger.functions.text import empty_to_null
from synthledger.operators.edits import update_where
from synthledger.operators.frames import union_with_labels, union_all
from synthledger.schemas import BALANCES, CLAIMS, LEDGER, OUTBOX, SAGA_LOG
from synthledger.sources import catalog
from synthledger.sources.store import Store
from synthledger.sources.tables import TableSnapshot

CHECK_TABLES = (CLAIMS, BALANCES, OUTBOX)
STORE_TABLES = (LEDGER, *CHECK_TABLES, SAGA_LOG)
_WRITE_TRACKING_TABLES = (
    schemas.MESSAGES,
    schemas.ACCEPTED_REQUESTS,
    schemas.REJECTED_REQUESTS,
    schemas.LOADED_BATCHES,
    schemas.OUTBOX_RECEIPTS,
    schemas.OUTBOX_QUARANTINE,
    schemas.MESSAGE_QUARANTINE,
)

# Read-only metadata statements, which Spark handles without executing a query.
_INSPECTION_STATEMENT_PATTERN = re.compile(
    r"\s*(SHOW|DESC|DESCRIBE|EXPLAIN)\s", re.IGNORECASE
)


def create_missing_tables(store: Store) -> None:
    """Create any of the five store tables that do not exist yet."""
    store.create(*STORE_TABLES)


def clear(
    store: Store, *, checks: bool = True, ledger: bool = True, drop: bool = False
) -> None:
    """Truncate or drop the check tables, the ledger or both.

    Clearing the check tables also removes the records and run IDs of validated writes, and all
    unconsumed feeds. Clearing the ledger also removes fill run IDs. Logs are always retained. A
    stream reprocesses its input only once all other tables it has written to are cleared.
    """
    tables = [*CHECK_TABLES, *_WRITE_TRACKING_TABLES] if checks else []
    if ledger:
        tables.append(LEDGER)
    (store.drop if drop else store.truncate)(*(table.name for table in tables))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels("table_name", counts)


def _backlog(count_alias: str, prefix: str = "") -> list[Column]:
    return [
        count("*").alias(count_alias),
        F.min("id").alias(f"{prefix}min_id"),
        F.max("id").alias(f"{prefix}max_id"),
        F.min("created_at").alias(f"{prefix}oldest"),
        F.max("created_at").alias(f"{prefix}newest"),
    ]


def get_queue_status(queue_df: DataFrame) -> DataFrame:
    """Return the backlog size and age per operation type, plus a total row with a null type."""
    operation_type = coalesce(empty_to_null(col("operation_type")), lit("UNKNOWN"))
    per_type_df = queue_df.groupBy(operation_type.alias("operation_type")).agg(
        *_backlog("pending")
    )
    return union_all([per_type_df, queue_df.agg(*_backlog("pending"))])


def get_store_stats(
    ledger: DataFrame, claims_df: DataFrame, balances_df: DataFrame, queue_df: DataFrame
) -> DataFrame:
    """Return one row with ledger and check table row counts and the queue's ID and time ranges."""
    backlog_df = queue_df.agg(*_backlog("queue_rows", "queue_"))
    dfs_by_alias = {
        "ledger_rows": ledger,
        "claim_rows": claims_df,
        "balance_rows": balances_df,
    }
    row_counts = (
        df.agg(count("*")).scalar().alias(name) for name, df in dfs_by_alias.items()
    )
    return backlog_df.select(*row_counts, *backlog_df.columns)


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
) -> DataFrame:
    """Register `tables` as temporary views under their names and run a Spark SQL query.

    Parameters are bound to `:name` or `?` markers and never interpolated into the SQL text. SHOW,
    DESCRIBE and EXPLAIN are also supported. Other statements are rejected, since a write would
    bypass the store.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(quoted(name))
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    if not _INSPECTION_STATEMENT_PATTERN.match(query):
        spark.sql(
            f"DESCRIBE QUERY {query}", args=sql_args
        )  # Rejects non-queries; executes nothing.
    return spark.sql(query, args=sql_args)


class SqlConsole:
    """Runs ad hoc queries and updates in an isolated session that sees only the store's tables.

    Query planning uses statistics for the tables that have been analyzed since their last change.
    """

    def __init__(self, store: Store) -> None:
        self._store = Store(store.spark.newSession(), store.root)
        self._offered: dict[str, tuple[TableSnapshot, int | None]] = {}
        for conf_key, default in catalog.CBO_CONF.items():
            self._store.spark.conf.set(
                conf_key, store.spark.conf.get(conf_key, default)
            )

    def sql(
        self, query: str, parameters: Mapping[str, Any] | Sequence[Any] = ()
    ) -> DataFrame:
        """Refresh stale views and call `run_sql` against the latest table snapshots."""
        tables = {name: self._store.table(name) for name in self._store.table_names()}
        for name in self._offered.keys() - tables.keys():
            self._store.spark.catalog.dropTempView(name)
        states = {
            name: (table, catalog.row_count(table)) for name, table in tables.items()
        }
        stale_names = (
            name for name in tables if states[name] != self._offered.get(name)
        )
        refreshed_dfs = {name: catalog.read(tables[name]) for name in stale_names}
        self._offered = states
        return run_sql(self._store.spark, refreshed_dfs, query, parameters)

    def update(self, table: str, condition: str, assignments: Mapping[str, str]) -> int:
        """Update the rows matching `condition` and return the number of affected rows.

        The condition and the assigned values are SQL expressions.
        """
        expressions = {name: expr(value) for name, value in assignments.items()}
        return update_where(self._store, table, expr(condition), expressions)
