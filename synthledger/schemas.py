"""Schemas for the ledger, its constraint-check tables and its input feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from synthledger.sources.layouts import BucketPartition, PartitionLayout
from synthledger.sources.tables import TableDefinition

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(20, 2)

PROFILE_COL = "accounted_for_bs_profile_id"
OWNER_COL = "bs_profile_id"
BUSINESS_KEY = ("registrar_type_id", "registrar_id", "row")
UNIQUE_CONSTRAINT_NAME = "registrar_unique"
LEDGER_BUCKETS = 32


def record(*required: str, **columns: DataType) -> StructType:
    """Build a schema from keyword arguments. Columns listed in `required` are NOT NULL."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


# An empty string is a valid value in these columns. In other string columns it is treated as null.
REQUIRED_STRING_COLUMNS = (
    "id",
    OWNER_COL,
    PROFILE_COL,
    "bonus_type_id",
    "action_source_id",
    "doc_to_track_type_id",
    "doc_to_track_id",
)

ENTRY_SCHEMA = record(
    "amount",
    *(name for name in REQUIRED_STRING_COLUMNS if name != "id"),
    id=STRING,
    date=TIMESTAMP_NTZ,
    registrar_type_id=STRING,
    registrar_id=STRING,
    row=INT,
    manager_id=INT,
    bs_profile_id=STRING,
    accounted_for_bs_profile_id=STRING,
    first_name=STRING,
    first_name_latin=STRING,
    last_name=STRING,
    last_name_latin=STRING,
    departure_id=INT,
    arrival_id=INT,
    departure_date=DATE,
    currency_entry_id=INT,
    bonus_type_id=STRING,
    action_source_id=STRING,
    bs_bonus_ticket_id=STRING,
    validity_time=INT,
    date_of_expire=DATE,
    car_type_id=STRING,
    express_carrier_id=INT,
    carrier_id=STRING,
    bs_partner_id=INT,
    bs_train_number_id=STRING,
    bs_tourism_train_id=STRING,
    accounted_in_calculation=BOOLEAN,
    cancelled=BOOLEAN,
    bs_quota_id=INT,
    doc_to_track_type_id=STRING,
    doc_to_track_id=STRING,
    doc_to_track_date=DATE,
    active_date=DATE,
    trip_for_another_person=BOOLEAN,
    ticket_number=STRING,
    currency_amount=INT,
    amount=INT,
    bs_partner_bonus_type_id=STRING,
    express_service_class_id=INT,
    date_to_cancelled=TIMESTAMP_NTZ,
    prolongable=BOOLEAN,
    active_by_trips=BOOLEAN,
    is_empty=BOOLEAN,
    amount_calculation=STRING,
    distance=INT,
    addition_amount=INT,
    operation_doc_type_id=STRING,
    is_merged=BOOLEAN,
    merged_date=DATE,
    created_at=TIMESTAMP_NTZ,
    ingested_at=TIMESTAMP_NTZ,
)
ENTRY_COLUMNS = tuple(ENTRY_SCHEMA.names)
WRITE_TIMESTAMP_COLUMNS = ("created_at", "ingested_at")
BUSINESS_COLUMNS = tuple(
    name for name in ENTRY_COLUMNS if name not in WRITE_TIMESTAMP_COLUMNS
)

# ID of the write, queue item or message that produced a stored entry; null for bulk loads.
SOURCE_ID_COL = "source_id"


def define_ledger_table(
    name: str = "bonus_ledger", buckets: int = LEDGER_BUCKETS
) -> TableDefinition:
    """Define a ledger table hash-bucketed by profile, with lookups by ID, owner and document."""
    layout = PartitionLayout.of(BucketPartition(PROFILE_COL, buckets))
    lookup_columns = ("id", OWNER_COL, "registrar_id")
    return TableDefinition(name, ENTRY_SCHEMA, layout, lookup_columns).extended(
        source_id=LONG
    )


WRITE_REQUEST_SCHEMA = record(
    "request_id",
    request_id=LONG,
    batch_id=LONG,
    registrar_type_id=STRING,
    registrar_id=STRING,
    row=INT,
    amount=INT,
    requested_at=TIMESTAMP_NTZ,
)

STAGED_ROW_SCHEMA = record(
    "id",
    "batch_id",
    "row_number",
    id=STRING,
    batch_id=LONG,
    row_number=LONG,
    registrar_type_id=STRING,
    registrar_id=STRING,
    row=INT,
    amount=INT,
)

API_CALL_SCHEMA = record(
    "call_id",
    "operation",
    call_id=LONG,
    operation=STRING,
    layout=STRING,
    profile_id=STRING,
    bonus_type_id=STRING,
    doc_type_id=STRING,
    doc_id=STRING,
    entry_id=STRING,
    on_date=DATE,
    new_amount=INT,
    page_offset=INT,
    page_limit=INT,
    called_at=TIMESTAMP_NTZ,
    duration_ms=DOUBLE,
)

EMPLOYEE_SCHEMA = record(
    "id",
    id=LONG,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    department_id=LONG,
    department_name=STRING,
    salary=DOUBLE,
    hire_date=TIMESTAMP_NTZ,
)

LEDGER = define_ledger_table()
CLAIMS = TableDefinition(
    "key_claims",
    record(
        "id",
        "name_of_uniqueness",
        "key_fields_hash",
        id=STRING,
        name_of_uniqueness=STRING,
        key_fields_hash=STRING,
        created_at=TIMESTAMP_NTZ,
        saga_id=STRING,
    ),
)
BALANCES = TableDefinition(
    "balance_checks", record("id", id=STRING, amount=MONEY, saga_id=STRING)
)
SAGA_LOG = TableDefinition(
    "saga_log",
    record(
        "saga_id",
        "status",
        saga_id=STRING,
        status=STRING,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
)
OUTBOX = TableDefinition(
    "outbox_queue",
    record(
        "id",
        "operation_type",
        "payload",
        id=LONG,
        operation_type=STRING,
        payload=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
)
MESSAGES = TableDefinition(
    "broker_messages",
    record(
        "message_id", "body", message_id=LONG, body=STRING, received_at=TIMESTAMP_NTZ
    ),
)
REJECTED_REQUESTS = TableDefinition("rejected_requests", WRITE_REQUEST_SCHEMA).extended(
    key_hash=STRING, outcome=STRING, saga_id=STRING, run_id=STRING
)
ACCEPTED_REQUESTS = TableDefinition(
    "accepted_requests", record(run_id=STRING, request_id=LONG, source_id=LONG)
)
# IDs of processed queue items that have not yet been deleted from the queue table.
OUTBOX_RECEIPTS = TableDefinition("outbox_receipts", record("id", id=LONG))
LOADED_BATCHES = TableDefinition(
    "loaded_batches",
    record(
        run_id=STRING, batch_id=LONG, saga_id=STRING, row_count=LONG, violation=STRING
    ),
)

_QUARANTINE_SCHEMA = record(
    SOURCE_ID_COL, "reason", source_id=LONG, reason=STRING, payload=STRING
)
OUTBOX_QUARANTINE = TableDefinition("outbox_quarantine", _QUARANTINE_SCHEMA).extended(
    operation_type=STRING
)
MESSAGE_QUARANTINE = TableDefinition("message_quarantine", _QUARANTINE_SCHEMA)
