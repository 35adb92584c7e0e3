"""Constants and helpers shared across jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from synthledger.operators.checks import check_each
from synthledger.operators.ingest import CheckFunction, CheckedWriter, DeliveryTarget
from synthledger.operators.value_lists import load_value_lists
from synthledger.plans.generators import GenerationContext
from synthledger.plans.presets import DEFAULT_VALUE_LISTS
from synthledger.sources.feeds import Feed
from synthledger.sources.inputs import read_input
from synthledger.sources.store import Store
from synthledger.sources.tables import TableDefinition

# Snapshot date of the input tables; jobs use it as the current date.
AS_OF = dt.date(2024, 7, 1)

# Used to generate synthetic values for columns missing from a job's input.
DEFAULT_RANDOMNESS = GenerationContext(as_of=AS_OF, lists=DEFAULT_VALUE_LISTS)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bonus_ledger")


def read_api_calls(spark: SparkSession, data_dir: str, operation: str) -> DataFrame:
    """Read the API calls for the given operation."""
    return read_input(spark, data_dir, "api_calls").filter(
        col("operation") == operation
    )


def load_randomness(
    spark: SparkSession, data_dir: str, list_names: Iterable[str]
) -> GenerationContext:
    """Build a generation context that samples from the named lists in the `value_lists` table."""
    value_lists = load_value_lists(
        read_input(spark, data_dir, "value_lists"), list_names
    )
    return GenerationContext(as_of=AS_OF, lists=value_lists)


def overwrite_table(store: Store, table: TableDefinition, rows: DataFrame) -> None:
    """Create or overwrite `table` with `rows`, so a job can modify a copy instead of its input."""
    store.create(table)
    store.overwrite(table.name, rows)


def get_run_id(data_dir: str) -> str:
    """Return the run id used to write the requests from an input directory."""
    return f"requests of {data_dir}"


def write_requests(
    store: Store,
    data_dir: str,
    target: DeliveryTarget,
    check_fn: CheckFunction = check_each,
    feed: Feed | None = None,
) -> None:
    """Validate the input write requests against input and stored key claims, then deliver them."""
    requests_df, claims_df = (
        read_input(store.spark, data_dir, name)
        for name in ("write_requests", "key_claims")
    )
    CheckedWriter(store, target, check_fn, claims_df).write(
        requests_df, get_run_id(data_dir), feed
    )
