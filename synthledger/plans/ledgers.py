"""Table specs for synthetic ledger entries and write requests."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from synthledger import schemas
from synthledger.plans.generators import (
    ALPHANUMERIC,
    Choice,
    Datetime,
    Generator,
    JsonObject,
    ListChoice,
    RandomFloat,
    RandomInt,
    RandomString,
    Sequence,
    Uuid,
    WriteTime,
)
from synthledger.plans.specs import ColumnSpec, TableSpec

_NOW = dt.timedelta(0)
_PAST_DATETIME = Datetime()
_LAST_30_DAYS = Datetime(dt.timedelta(days=-30), _NOW)
_NEXT_YEAR = Datetime(_NOW, dt.timedelta(days=365))
_RANDOM_BOOLEAN = Choice((True, False))
_REGISTRAR_TYPE = ListChoice("registrar_types")

# Nominal null probability and value generator for each ledger column.
NOMINAL_COLUMN_PROFILES: dict[str, tuple[float, Generator]] = {
    "id": (0, Uuid()),
    "date": (0.2, _PAST_DATETIME),
    "registrar_type_id": (0.2, _REGISTRAR_TYPE),
    "registrar_id": (0.2, Uuid()),
    "row": (0.2, RandomInt(1, 10)),
    "manager_id": (0.3, RandomInt(1, 1000)),
    "bs_profile_id": (0, Uuid()),
    "accounted_for_bs_profile_id": (0, Uuid()),
    "first_name": (0.4, Uuid()),
    "first_name_latin": (0.4, Uuid()),
    "last_name": (0.4, Uuid()),
    "last_name_latin": (0.4, Uuid()),
    "departure_id": (0.5, RandomInt(1, 100)),
    "arrival_id": (0.5, RandomInt(1, 100)),
    "departure_date": (0.5, _PAST_DATETIME),
    "currency_entry_id": (0.5, RandomInt(1, 10)),
    "bonus_type_id": (0, ListChoice("bonus_types")),
    "action_source_id": (0, ListChoice("action_sources")),
    "bs_bonus_ticket_id": (0.8, Uuid()),
    "validity_time": (0.6, RandomInt(30, 365)),
    "date_of_expire": (0.6, _NEXT_YEAR),
    "car_type_id": (0.8, RandomString(5, 10)),
    "express_carrier_id": (0.7, RandomInt(1, 50)),
    "carrier_id": (0.6, ListChoice("carriers")),
    "bs_partner_id": (0.7, RandomInt(1, 20)),
    "bs_train_number_id": (0.8, RandomString(5, 15)),
    "bs_tourism_train_id": (0.8, RandomString(5, 15)),
    "accounted_in_calculation": (0.7, _RANDOM_BOOLEAN),
    "cancelled": (0.7, _RANDOM_BOOLEAN),
    "bs_quota_id": (0.8, RandomInt(1, 100)),
    "doc_to_track_type_id": (0, _REGISTRAR_TYPE),
    "doc_to_track_id": (0, Uuid()),
    "doc_to_track_date": (0.5, _PAST_DATETIME),
    "active_date": (0.7, _PAST_DATETIME),
    "trip_for_another_person": (0.7, _RANDOM_BOOLEAN),
    "ticket_number": (0.8, RandomString(10, 20)),
    "currency_amount": (0.8, RandomInt(100, 10_000)),
    "amount": (0, RandomInt(-1000, 10_000)),
    "bs_partner_bonus_type_id": (0.8, RandomString(5, 15)),
    "express_service_class_id": (0.8, RandomInt(1, 5)),
    "date_to_cancelled": (0.9, _NEXT_YEAR),
    "prolongable": (0.7, _RANDOM_BOOLEAN),
    "active_by_trips": (0.7, _RANDOM_BOOLEAN),
    "is_empty": (0.7, _RANDOM_BOOLEAN),
    "amount_calculation": (0.7, Uuid()),
    "distance": (0.7, RandomInt(100, 5000)),
    "addition_amount": (0.8, RandomInt(10, 500)),
    "operation_doc_type_id": (0.3, ListChoice("operation_types")),
    "is_merged": (0.7, _RANDOM_BOOLEAN),
    "merged_date": (0.9, _PAST_DATETIME),
    "created_at": (0, _PAST_DATETIME),
    "ingested_at": (0, WriteTime()),
}

_NAME_GENERATORS = {
    "first_name": ListChoice("latin_first_names"),
    "first_name_latin": ListChoice("latin_first_names"),
    "last_name": ListChoice("latin_last_names"),
    "last_name_latin": ListChoice("latin_last_names"),
}

# Generator overrides for the dense ledger. Its other string columns have 10 characters.
_DENSE_GENERATORS: dict[str, Generator] = {
    "id": Uuid(),
    "registrar_type_id": Choice(tuple(f"TYPE_{number}" for number in range(1, 6))),
    "row": RandomInt(1, 1000),
    **_NAME_GENERATORS,
    "bonus_type_id": RandomString(8),
    "action_source_id": RandomString(8),
    "bs_bonus_ticket_id": RandomString(12),
    "car_type_id": RandomString(5),
    "carrier_id": RandomString(8),
    "bs_partner_id": RandomInt(1, 100),
    "bs_quota_id": RandomInt(1, 1000),
    "doc_to_track_type_id": RandomString(5),
    "ticket_number": RandomString(15),
    "bs_partner_bonus_type_id": RandomString(8),
    "amount_calculation": RandomString(20),
    "addition_amount": RandomInt(0, 1000),
    "operation_doc_type_id": RandomString(5),
}

# Generator overrides for the realistic ledger.
_REALISTIC_GENERATORS: dict[str, Generator] = {
    **_NAME_GENERATORS,
    "amount": RandomInt(100, 10_000),
    "amount_calculation": JsonObject(
        {
            "method": Choice(("fixed", "percentage", "distance")),
            "value": RandomInt(1, 100),
        }
    ),
}


def _build_column_spec(
    name: str, generator: Generator, null_probability: float = 0
) -> ColumnSpec:
    return ColumnSpec(
        name,
        schemas.ENTRY_SCHEMA[name].dataType,
        generator,
        null_probability > 0,
        null_probability,
    )


def _build_non_null_columns(*names: str) -> list[ColumnSpec]:
    return [
        _build_column_spec(name, NOMINAL_COLUMN_PROFILES[name][1]) for name in names
    ]


def build_sparse_ledger_spec() -> TableSpec:
    """Build a spec for all 52 columns using their nominal profiles and the ledger's bucketing."""
    columns = (
        _build_column_spec(name, generator, null_probability)
        for name, (null_probability, generator) in NOMINAL_COLUMN_PROFILES.items()
    )
    return TableSpec(schemas.LEDGER.name, tuple(columns), layout=schemas.LEDGER.layout)


def dense_ledger(name: str = "dense_ledger") -> TableSpec:
    """Build a spec with 51 non-null columns and a fractional amount, for storage and scan tests."""

    def get_generator(column: str) -> Generator:
        generators_by_type = {
            schemas.STRING: RandomString(10),
            schemas.TIMESTAMP_NTZ: _PAST_DATETIME,
            schemas.DATE: _PAST_DATETIME,
        }
        default = generators_by_type.get(
            schemas.ENTRY_SCHEMA[column].dataType, NOMINAL_COLUMN_PROFILES[column][1]
        )
        return _DENSE_GENERATORS.get(column, default)

    columns = (*schemas.BUSINESS_COLUMNS, "created_at")
    spec = TableSpec(
        name,
        tuple(_build_column_spec(column, get_generator(column)) for column in columns),
    )
    return spec.with_columns(
        ColumnSpec("amount", schemas.DOUBLE, RandomFloat(0, 10_000))
    )


def build_realistic_ledger_spec() -> TableSpec:
    """Build a spec for the 50 business columns with realistic names, recent dates and JSON.

    The profile column shares the owner column's random stream, so entries are booked to their owner.
    """

    def build_realistic_column(name: str) -> ColumnSpec:
        null_probability, generator = NOMINAL_COLUMN_PROFILES[name]
        if generator is _PAST_DATETIME:
            generator = _LAST_30_DAYS
        elif isinstance(generator, RandomString):
            generator = replace(generator, alphabet=ALPHANUMERIC)
        column_spec = _build_column_spec(
            name, _REALISTIC_GENERATORS.get(name, generator), null_probability
        )
        return (
            replace(column_spec, draws_of=schemas.OWNER_COL)
            if name == schemas.PROFILE_COL
            else column_spec
        )

    return replace(
        build_sparse_ledger_spec(),
        columns=tuple(map(build_realistic_column, schemas.BUSINESS_COLUMNS)),
    )


def checked_ledger(name: str = "checked_ledger") -> TableSpec:
    """Build a spec for realistic entries that pass validation: non-null business key, no debits."""
    return replace(build_realistic_ledger_spec(), name=name).with_columns(
        *_build_non_null_columns(*schemas.BUSINESS_KEY),
        _build_column_spec("amount", RandomInt(0, 10_000)),
    )


def write_requests() -> TableSpec:
    """Build a spec for validated-ingest requests. About one in eleven has a negative amount."""
    request_id = ColumnSpec("request_id", schemas.LONG, Sequence())
    return TableSpec(
        "write_requests",
        (request_id, *_build_non_null_columns(*schemas.BUSINESS_KEY, "amount")),
    )
