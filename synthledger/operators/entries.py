"""Convert rows to ledger entries: normalise the supplied values and generate missing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from synthledger import schemas
from synthledger.functions.text import empty_to_null
from synthledger.functions.times import timestamp_literal, utc_now, truncate_to_second
from synthledger.operators.generation import RowGenerator
from synthledger.plans.generators import GenerationContext
from synthledger.plans.ledgers import build_realistic_ledger_spec
from synthledger.sources.store import Store


def normalise_entries(entries: DataFrame) -> DataFrame:
    """Convert empty optional strings to null and truncate timestamps to whole seconds.

    Applies to whichever ledger columns are present.
    """
    present_fields = [
        field for field in schemas.ENTRY_SCHEMA if field.name in entries.columns
    ]
    string_exprs = {
        field.name: empty_to_null(col(field.name).cast("string"))
        for field in present_fields
        if field.dataType == schemas.STRING
        and field.name not in schemas.REQUIRED_STRING_COLUMNS
    }
    timestamp_exprs = {
        field.name: truncate_to_second(col(field.name).cast("timestamp_ntz"))
        for field in present_fields
        if field.dataType == schemas.TIMESTAMP_NTZ
    }
    return entries.withColumns(string_exprs | timestamp_exprs)


def with_ingested_at(entries: DataFrame) -> DataFrame:
    """Set `ingested_at` to the current UTC time, truncated to the second."""
    return entries.withColumn(
        "ingested_at", timestamp_literal(utc_now().replace(microsecond=0))
    )


def append_entries(
    store: Store, entries: DataFrame, table_name: str = schemas.LEDGER.name
) -> None:
    """Append normalised entries cast to the ledger schema, creating the table if it is missing.

    A null in a required column fails the whole append. Empty input skips the write.
    """
    store.create(schemas.define_ledger_table(table_name))
    if not entries.isEmpty():
        store.append({table_name: normalise_entries(entries)})


def create_entry_generator(
    context: GenerationContext, origin: str, key: str = schemas.SOURCE_ID_COL
) -> RowGenerator:
    """Create a generator that expands partial rows into realistic entries. Generated values are
    deterministic for a given origin and key, so retrying a write cannot produce a different entry.
    """
    return RowGenerator(build_realistic_ledger_spec(), context, key, scope=origin)
