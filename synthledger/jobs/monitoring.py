"""Jobs that monitor the write path's backlog, latency and cross-table consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synthledger.jobs.common import read_ledger
from synthledger.operators import administration, consistency, latency, sagas
from synthledger.schemas import BALANCES, CLAIMS, LEDGER, OUTBOX, SAGA_LOG
from synthledger.sources.inputs import read_input
from synthledger.sources.tables import TableDefinition


def _read_inputs(
    spark: SparkSession, data_dir: str, *tables: TableDefinition
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table.name) for table in tables]


def queue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of the outbox backlog, per operation type and in total."""
    return administration.get_queue_status(read_input(spark, data_dir, OUTBOX.name))


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the sizes of the ledger, check tables and outbox queue."""
    return administration.get_store_stats(
        *_read_inputs(spark, data_dir, LEDGER, CLAIMS, BALANCES, OUTBOX)
    )


def consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each validated write's key reached the ledger within 30 seconds."""
    return consistency.check_arrivals(*_read_inputs(spark, data_dir, CLAIMS, LEDGER))


def consistency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of validated writes that reached the ledger on time, and their mean lag."""
    return consistency.summarise_arrivals(consistency_check(spark, data_dir))


def lost_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find committed writes that are neither in the ledger nor deliverable from the queue."""
    return consistency.find_lost_writes(
        *_read_inputs(spark, data_dir, CLAIMS, SAGA_LOG, LEDGER, OUTBOX)
    )


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that appear in more than one entry."""
    return consistency.find_duplicate_keys(read_ledger(spark, data_dir))


def saga_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and timestamps of each saga."""
    return sagas.get_current_status(read_input(spark, data_dir, SAGA_LOG.name)).drop(
        "status_at"
    )


def saga_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sagas that are stuck, partially rolled back or partially applied."""
    return sagas.audit_sagas(*_read_inputs(spark, data_dir, SAGA_LOG, CLAIMS, BALANCES))


def delivery_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the lag from write start to delivery, in one-second bins."""
    return latency.compute_lag_distribution(read_ledger(spark, data_dir))


def delivery_lag_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit delivery lag against micro-batch size to help tune the drain's batch size."""
    return latency.fit_lag_by_batch_size(read_ledger(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean and exact median call latency per table layout and operation."""
    return latency.summarise_latency(
        read_input(spark, data_dir, "api_calls"), "layout", "operation"
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail latencies per operation and compare them with the SLO thresholds."""
    return latency.estimate_percentiles(
        read_input(spark, data_dir, "api_calls"), "operation"
    )
