"""Encode ledger entries as JSON outbox items, and decode and merge them into the ledger."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from synthledger import schemas
from synthledger.functions import json_text
from synthledger.functions.text import empty_to_null
from synthledger.operators.edits import delete_matching
from synthledger.operators.entries import with_ingested_at
from synthledger.operators.frames import union_all
from synthledger.operators.joins import prefilter_by_keys
from synthledger.schemas import (
    LEDGER,
    OUTBOX,
    OUTBOX_QUARANTINE,
    OUTBOX_RECEIPTS,
    SOURCE_ID_COL,
)
from synthledger.session import materialize
from synthledger.sources.feeds import Feed
from synthledger.sources.store import Store
from synthledger.sources.tables import Change

INSERT = "INSERT"
UNSUPPORTED_OPERATION = "unsupported_operation"
BAD_PAYLOAD = "bad_payload"
MISSING_ID = "missing_id"

PAYLOAD_COLUMNS = (*schemas.BUSINESS_COLUMNS, "created_at")


def feed(store: Store) -> Feed:
    """Return the feed that passes outbox items to the consumer, in files of ascending ids."""
    return Feed(store, OUTBOX, key="id")


def encode(entries: DataFrame, item_id: Column, queued_at: Column) -> DataFrame:
    """Serialize each entry as an outbox item with a JSON payload."""
    payload = json_text.to_json_object(
        lit(LEDGER.name).alias("table"), struct(*PAYLOAD_COLUMNS).alias("values")
    )
    return entries.select(
        item_id.alias("id"),
        lit(INSERT).alias("operation_type"),
        payload.alias("payload"),
        queued_at.alias("created_at"),
    )


def decode(
    items: DataFrame, *passthrough_cols: str, require_id: bool = False
) -> DataFrame:
    """Parse each item into typed entry columns, keeping `passthrough_cols` and its id as `source_id`.

    For an invalid item, `reason` holds the rejection reason and `payload` retains the raw text.
    """
    document, fields, typed_cols, validation_cols = _build_decode_expressions()
    missing_id_reason = when(lit(require_id) & (col("id") == ""), MISSING_ID)
    return (
        items.select(
            col("id").alias(SOURCE_ID_COL),
            "operation_type",
            "payload",
            *passthrough_cols,
            document,
        )
        .withColumn("fields", fields)
        .withColumns(typed_cols)
        .withColumns(validation_cols)
        .withColumn("reason", coalesce("reason", missing_id_reason))
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
        .drop("document", "fields")
    )


@cache
def _build_decode_expressions() -> (
    tuple[Column, Column, dict[str, Column], dict[str, Column]]
):
    """Build the expressions for each step of `decode`, cached for reuse across micro-batches."""
    payload_schema = f"struct<values: {json_text.string_struct_type(PAYLOAD_COLUMNS)}>"
    document = json_text.parse_json_document(col("payload"), payload_schema).alias(
        "document"
    )
    fields = col("fields")

    typed_cols, parse_errors = {}, [fields.isNull()]
    for name in PAYLOAD_COLUMNS:
        data_type = schemas.ENTRY_SCHEMA[name].dataType
        raw_value = fields[name]
        if name in schemas.REQUIRED_STRING_COLUMNS:
            typed_cols[name] = coalesce(raw_value, lit(""))
            continue
        if data_type in (schemas.STRING, schemas.DATE, schemas.TIMESTAMP_NTZ):
            raw_value = empty_to_null(raw_value)
        typed_cols[name] = json_text.cast_json_field(raw_value, data_type)
        if data_type != schemas.STRING:
            parse_errors.append(raw_value.isNotNull() & isnull(name))

    is_insert = col("operation_type").eqNullSafe(INSERT)
    has_parse_error = greatest(*parse_errors)
    reason = when(~is_insert, UNSUPPORTED_OPERATION).when(has_parse_error, BAD_PAYLOAD)
    validation_cols = {"reason": reason, "amount": zeroifnull("amount")}
    return (
        document,
        json_text.extract_single_object(col("document"))["values"],
        typed_cols,
        validation_cols,
    )


def extract_business_keys(items: DataFrame) -> DataFrame:
    """Extract the raw business key from each item's `values`, even if the item is invalid.

    Items without a `values` object, or with a non-integer `row`, are skipped.
    """
    payload_schema = (
        f"struct<values: {json_text.string_struct_type(schemas.BUSINESS_KEY)}>"
    )
    parsed_df = items.select(
        json_text.parse_json_document(col("payload"), payload_schema).alias("document")
    )
    # Exploding keeps Spark from parsing each payload again for the filter.
    values = array_compact(
        array(json_text.extract_single_object(col("document"))["values"])
    )
    line_number = json_text.cast_json_field(col("row"), schemas.INT)
    keys_df = parsed_df.select(inline(values)).filter(
        isnull("row") | line_number.isNotNull()
    )
    return keys_df.withColumn("row", line_number)


def merge(store: Store, items: DataFrame) -> DataFrame:
    """Insert items whose entry id is not yet in the ledger, and quarantine invalid items.

    Items are deduplicated by entry id, keeping the oldest. Returns `queue_id`, `entry_id` and the
    `action` taken: inserted, skipped or rejected. Writes to both tables are idempotent.
    """
    store.create(LEDGER, OUTBOX_QUARANTINE)
    decoded_df = materialize(decode(items, require_id=True))
    valid_df = decoded_df.filter(col("reason").isNull())
    invalid_df = decoded_df.filter(col("reason").isNotNull())

    existing_ids_df = prefilter_by_keys(
        store.read(LEDGER.name).select("id"), valid_df.select("id")
    )
    inserts_df = materialize(
        union_all([valid_df.select("id", SOURCE_ID_COL), existing_ids_df])
        .groupBy("id")
        .agg(
            F.min(SOURCE_ID_COL).alias(SOURCE_ID_COL),
            bool_or(isnull(SOURCE_ID_COL)).alias("stored"),
        )
        .filter(~col("stored"))
        .select(SOURCE_ID_COL, lit("inserted").alias("action"))
    )
    store.append(
        {
            LEDGER.name: with_ingested_at(
                valid_df.join(inserts_df, SOURCE_ID_COL, "semi")
            ),
            OUTBOX_QUARANTINE.name: invalid_df.join(
                store.read(OUTBOX_QUARANTINE.name), SOURCE_ID_COL, "anti"
            ),
        }
    )

    is_valid = col("reason").isNull()
    return decoded_df.join(inserts_df, SOURCE_ID_COL, "left").select(
        col(SOURCE_ID_COL).alias("queue_id"),
        when(is_valid, col("id")).alias("entry_id"),
        coalesce("action", when(is_valid, "skipped").otherwise("rejected")).alias(
            "action"
        ),
    )


def pending(store: Store) -> DataFrame:
    """Return the outbox items that have not been acknowledged by a receipt."""
    if OUTBOX_RECEIPTS.name not in store.table_names():
        return store.read(OUTBOX.name)
    # Read receipts first so that a concurrently purged item does not appear to be pending.
    receipts_df = store.read(OUTBOX_RECEIPTS.name)
    return store.read(OUTBOX.name).join(receipts_df, "id", "anti")


def purge_acknowledged(store: Store) -> int:
    """Delete acknowledged items and their receipts, and return the number of items deleted."""
    receipts = store.table(OUTBOX_RECEIPTS.name)
    if not receipts.paths:
        return 0
    deleted_count = delete_matching(store, OUTBOX.name, receipts.read())
    store.commit([Change(receipts.name, retired=receipts.paths)])
    return deleted_count


def build_delivery_report(store: Store, items: DataFrame) -> DataFrame:
    """Return the `outcome` and the ledger and quarantine row counts for each item (`queue_id`)."""
    ledger_df = store.read(LEDGER.name)
    quarantine_df = store.read(OUTBOX_QUARANTINE.name)
    combined_df = union_all(
        [
            items.select(col("id").alias(SOURCE_ID_COL), lit(True).alias("queued")),
            ledger_df.select(SOURCE_ID_COL, lit(True).alias("entry")),
            quarantine_df.select(SOURCE_ID_COL, "reason"),
        ]
    )
    outcome = coalesce(F.max("reason"), when(count("entry") > 0, "delivered"))
    return (
        combined_df.groupBy(col(SOURCE_ID_COL).alias("queue_id"))
        .agg(
            outcome.alias("outcome"),
            count("entry").alias("ledger_rows"),
            count("reason").alias("quarantine_rows"),
            F.max("queued").alias("queued"),
        )
        .filter("queued")
        .drop("queued")
    )
