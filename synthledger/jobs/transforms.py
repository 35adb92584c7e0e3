"""Jobs that derive, look up or deliberately corrupt columns in a stored copy of the employees."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from synthledger.jobs.common import read_ledger, overwrite_table
from synthledger.operators.mapping import ColumnMapping, map_columns
from synthledger.operators.transform import (
    apply_batches,
    count_non_empty_batches,
    transform_table,
)
from synthledger.plans.presets import DEPARTMENT_NAME_LOOKUP, EMAIL_TEMPLATE
from synthledger.plans.transformations import TransformBatch, Mutate, Swap, Template
from synthledger.schemas import BOOLEAN, STRING
from synthledger.sources.inputs import read_input
from synthledger.sources.store import Store
from synthledger.sources.tables import TableDefinition

ERROR_RATE = 0.1

WORK_EMAIL = replace(
    EMAIL_TEMPLATE, template="{first_name}.{last_name}@{department_name}.example.com"
)
SWAP_ALL_NAMES = Swap("first_name", "last_name", probability=1)
SWAP_SOME_NAMES = Swap("first_name", "last_name", ERROR_RATE, record_as="swapped")

ENTRY_MAPPING = [
    {"sourceColumn": "id", "targetColumn": "entry_id"},
    {"sourceColumn": "registrar_type_id", "targetColumn": "doc_type"},
    {"sourceColumn": "registrar_id", "targetColumn": "doc_id"},
    {"sourceColumn": "row", "targetColumn": "line_no", "type": "bigint"},
    {"sourceColumn": "amount", "targetColumn": "points", "type": "decimal(20,2)"},
    {"sourceColumn": "created_at", "targetColumn": "created_on", "type": "date"},
    {
        "sourceColumn": "action_source_id",
        "targetColumn": "action_source_id",
        "generator": {"kind": "constant", "value": "mapped"},
    },
]


def _transform_employees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    *batches: TransformBatch,
    **extra_columns: DataType,
) -> DataFrame:
    """Write the employees table with `extra_columns` in its schema, transform it and return it."""
    store = Store(spark, store_dir)
    employees_df = read_input(spark, data_dir, "employees")
    store.drop("employees")
    overwrite_table(
        store,
        TableDefinition("employees", employees_df.schema).extended(**extra_columns),
        employees_df,
    )
    lookup_names = {name for batch in batches for name in batch.lookup_tables}
    lookup_tables = {name: read_input(spark, data_dir, name) for name in lookup_names}
    transform_table(store, "employees", batches, key=["id"], tables=lookup_tables)
    return store.read("employees")


def _corrupt_employees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    *corruptions: Mutate | Swap,
    **extra_columns: DataType,
) -> DataFrame:
    """Inject errors after saving each affected column's original value as `old_<column>`."""
    backups = [
        Template(f"old_{name}", f"{{{name}}}")
        for corruption in corruptions
        for name in corruption.reads
    ]
    extra_columns |= {backup.column: STRING for backup in backups}
    return _transform_employees(
        spark,
        data_dir,
        store_dir,
        TransformBatch.of(*backups),
        TransformBatch.of(*corruptions),
        **extra_columns,
    )


def template_email(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive an email address, a badge label and a short name from each employee's columns."""
    batch = TransformBatch.of(
        EMAIL_TEMPLATE,
        Template("badge", "{id}-{last_name}/{department_id}"),
        Template("short_name", "{first_name}"),
    )
    transformed_df = _transform_employees(
        spark, data_dir, store_dir, batch, badge=STRING, short_name=STRING
    )
    return transformed_df.select("id", "email", "badge", "short_name")


def mutate_single_operation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Inject one type of typo per column: replace in emails, delete and insert in the names."""
    column_operations = {
        "email": "replace",
        "first_name": "delete",
        "last_name": "insert",
    }
    mutations = (
        Mutate(name, ERROR_RATE, (operation,))
        for name, operation in column_operations.items()
    )
    corrupted_df = _corrupt_employees(spark, data_dir, store_dir, *mutations)
    return corrupted_df.select(
        "id",
        *(f"{prefix}{name}" for name in column_operations for prefix in ("old_", "")),
    )


def mutate_mixed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Inject a typo into 10% of the last names, choosing the edit operation per row."""
    mutation = Mutate("last_name", ERROR_RATE, record_as="edit")
    corrupted_df = _corrupt_employees(spark, data_dir, store_dir, mutation, edit=STRING)
    return corrupted_df.select("id", "old_last_name", "last_name", "edit")


def swap_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Swap the first and last name in 10% of the rows."""
    corrupted_df = _corrupt_employees(
        spark, data_dir, store_dir, SWAP_SOME_NAMES, swapped=BOOLEAN
    )
    return corrupted_df.select(
        "id", "old_first_name", "old_last_name", "first_name", "last_name", "swapped"
    )


def lookup_department(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up each employee's department name, setting it to null if there is no match."""
    return _transform_employees(
        spark, data_dir, store_dir, TransformBatch.of(DEPARTMENT_NAME_LOOKUP)
    )


def lookup_department_keep(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up each employee's department name, keeping the existing value if there is no match."""
    batch = TransformBatch.of(replace(DEPARTMENT_NAME_LOOKUP, keep_on_miss=True))
    return _transform_employees(spark, data_dir, store_dir, batch)


def transform_batch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply a single batch, so the email uses the swapped names and the old department."""
    batch = TransformBatch.of(DEPARTMENT_NAME_LOOKUP, WORK_EMAIL, SWAP_ALL_NAMES)
    return _transform_employees(spark, data_dir, store_dir, batch)


def transform_chain(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply batches in sequence, so the email uses the new department and the unswapped names."""
    batches = (
        TransformBatch.of(DEPARTMENT_NAME_LOOKUP),
        TransformBatch(),
        TransformBatch.of(WORK_EMAIL),
        TransformBatch.of(SWAP_ALL_NAMES),
    )
    transformed_df = _transform_employees(spark, data_dir, store_dir, *batches)
    return transformed_df.withColumn(
        "batches_applied", lit(count_non_empty_batches(batches))
    )


def corrupted_copy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a copy of the employees with swaps and typos, keeping the ground truth for each id."""
    batches = (
        TransformBatch.of(
            EMAIL_TEMPLATE, replace(EMAIL_TEMPLATE, column="clean_email")
        ),
        TransformBatch.of(SWAP_SOME_NAMES),
        TransformBatch.of(
            Mutate("last_name", ERROR_RATE, record_as="name_edit"),
            Mutate("email", ERROR_RATE, ("replace",), record_as="email_edit"),
        ),
    )
    store = Store(spark, store_dir)
    corrupted_df = apply_batches(
        read_input(spark, data_dir, "employees"), batches, key=["id"]
    )
    overwrite_table(
        store, TableDefinition("corrupted_employees", corrupted_df.schema), corrupted_df
    )
    return store.read("corrupted_employees").select(
        *(
            "id",
            "clean_email",
            "first_name",
            "last_name",
            "email",
            "swapped",
            "name_edit",
        ),
        (col("email_edit") != "none").alias("email_edited"),
    )


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename, cast and override ledger columns according to ENTRY_MAPPING."""
    mappings = [ColumnMapping.from_data(spec) for spec in ENTRY_MAPPING]
    return map_columns(read_ledger(spark, data_dir), mappings)
