"""Preset scenarios and default value lists for callers that do not provide their own."""

from __future__ import annotations

from collections.abc import Callable

from synthledger.plans.generators import (
    Choice,
    Constant,
    Datetime,
    ListChoice,
    RandomFloat,
    RandomInt,
    RandomString,
    Sequence,
)
from synthledger.plans.ledgers import dense_ledger, write_requests
from synthledger.plans.scenarios import GenerateStep, Scenario, TransformStep
from synthledger.plans.specs import ColumnSpec, TableSpec
from synthledger.plans.transformations import TransformBatch, Lookup, Template
from synthledger.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ

# All names and codes are fictional.
DEFAULT_VALUE_LISTS = {
    "latin_first_names": (
        "Alma",
        "Boris",
        "Cleo",
        "Dario",
        "Edda",
        "Farid",
        "Gwen",
        "Hiro",
    ),
    "latin_last_names": (
        "Arden",
        "Brandt",
        "Castell",
        "Dorn",
        "Ekwall",
        "Ferro",
        "O'Hale",
    ),
    "cyrillic_first_names": (
        "Агата",
        "Богдан",
        "Веста",
        "Глеб",
        "Дина",
        "Ефим",
        "Злата",
    ),
    "cyrillic_last_names": (
        "Белых",
        "Вербицких",
        "Гончар",
        "Долгих",
        "Журба",
        "Коваль",
    ),
    "registrar_types": (
        "accrual",
        "purchase",
        "promotion",
        "correction",
        "redemption",
        "refund",
    ),
    "bonus_types": ("spendable", "tier"),
    "action_sources": ("system", "desk"),
    "carriers": ("north", "coast", "metro"),
    "operation_types": ("transfer", "upgrade", "manual"),
}

NUM_DEPARTMENTS = 10_000
EMAIL_TEMPLATE = Template(
    "email", "{first_name}.{last_name}@example.com", lowercase=True
)
DEPARTMENT_NAME_LOOKUP = Lookup(
    "department_name", "departments", "name", "department_id", "id"
)

_ID = ColumnSpec("id", LONG, Sequence())
_STATUS = ColumnSpec("status", STRING, Choice(("active", "pending", "inactive")))
_CREATED_AT = ColumnSpec("created_at", TIMESTAMP_NTZ, Datetime())
_SALARY = ColumnSpec("salary", DOUBLE, RandomFloat(30_000, 200_000))
_HIRE_DATE = ColumnSpec("hire_date", TIMESTAMP_NTZ, Datetime())


def _build_person_columns(script: str) -> tuple[ColumnSpec, ...]:
    return (
        _ID,
        ColumnSpec("first_name", STRING, ListChoice(f"{script}_first_names")),
        ColumnSpec("last_name", STRING, ListChoice(f"{script}_last_names")),
    )


def simple(rows: int) -> Scenario:
    """Build a scenario that generates a single five-column table."""
    name = ColumnSpec("name", STRING, RandomString(10))
    value = ColumnSpec("value", DOUBLE, RandomFloat(0, 1000))
    table = TableSpec("samples", (_ID, name, value, _STATUS, _CREATED_AT))
    return Scenario((GenerateStep(table, rows),))


def build_people_scenario(rows: int, script: str) -> Scenario:
    """Build a scenario that generates people with "latin" or "cyrillic" names and email addresses."""
    email = ColumnSpec("email", STRING, Constant(""))
    score = ColumnSpec("score", DOUBLE, RandomFloat(0, 100))
    table = TableSpec(
        f"{script}_people",
        (*_build_person_columns(script), email, score, _STATUS, _CREATED_AT),
    )
    return Scenario((GenerateStep(table, rows, (TransformBatch.of(EMAIL_TEMPLATE),)),))


def staff_with_departments(rows: int) -> Scenario:
    """Build a scenario that generates departments and staff, then joins department names to staff."""
    department_columns = (
        ColumnSpec("id", INT, Sequence()),
        ColumnSpec("name", STRING, RandomString(12)),
        ColumnSpec("budget", DOUBLE, RandomFloat(100_000, 10_000_000)),
    )
    staff_columns = (
        *_build_person_columns("latin"),
        ColumnSpec("department_id", INT, RandomInt(1, NUM_DEPARTMENTS)),
        ColumnSpec("department_name", STRING, Constant("")),
        _SALARY,
        _HIRE_DATE,
    )
    return Scenario(
        (
            GenerateStep(TableSpec("departments", department_columns), NUM_DEPARTMENTS),
            GenerateStep(TableSpec("staff", staff_columns), rows),
            TransformStep("staff", (TransformBatch.of(DEPARTMENT_NAME_LOOKUP),)),
        )
    )


def employees(name: str = "employees") -> TableSpec:
    """Return a spec for synthetic rows that match the schema of an existing employees table."""
    columns = (
        *_build_person_columns("latin"),
        ColumnSpec("email", STRING, Constant("new.hire@example.com")),
        ColumnSpec("department_id", LONG, RandomInt(1, NUM_DEPARTMENTS)),
        ColumnSpec("department_name", STRING, RandomString(12)),
        _SALARY,
        _HIRE_DATE,
    )
    return TableSpec(name, columns)


SCENARIOS: dict[str, Callable[[int], Scenario]] = {
    "simple": simple,
    "latin-names": lambda rows: build_people_scenario(rows, "latin"),
    "cyrillic-names": lambda rows: build_people_scenario(rows, "cyrillic"),
    "staff-lookup": staff_with_departments,
    "dense-ledger": lambda rows: Scenario((GenerateStep(dense_ledger(), rows),)),
    "write-requests": lambda rows: Scenario((GenerateStep(write_requests(), rows),)),
}
