"""Data generation jobs. Each generates as many rows as the corresponding input table."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from synthledger import schemas
from synthledger.jobs.common import (
    DEFAULT_RANDOMNESS,
    read_ledger,
    get_run_id,
    overwrite_table,
    load_randomness,
)
from synthledger.operators import ledger_fill, profile_pool
from synthledger.operators.batched_fill import FillOptions
from synthledger.operators.frames import union_with_labels
from synthledger.operators.generation import (
    WriteOptions,
    measure_spec_drift,
    generate,
    generate_batches,
    generate_rows,
)
from synthledger.operators.sagas import get_current_status
from synthledger.operators.scenarios import run_scenario
from synthledger.plans import ledgers, presets
from synthledger.plans.scenarios import GenerateStep, Scenario
from synthledger.plans.specs import TableSpec
from synthledger.session import run_concurrently
from synthledger.sources.inputs import read_input
from synthledger.sources.store import Store
from synthledger.sources.tables import TableDefinition

SCENARIO_BATCHES = 2

MEMBERS_SPEC = {
    "name": "members",
    "description": "One column of every kind of generator",
    "columns": [
        {
            "name": "id",
            "type": "bigint",
            "generator": {"kind": "sequence", "start": 2**31, "step": 5},
        },
        {
            "name": "level",
            "type": "integer",
            "generator": {"kind": "randomInt", "min": -5, "max": 5},
        },
        {
            "name": "ratio",
            "type": "float",
            "generator": {"kind": "randomFloat", "min": 0, "max": 1, "precision": 3},
        },
        {
            "name": "code",
            "type": "string",
            "generator": {"kind": "randomString", "length": 40},
        },
        {
            "name": "tier",
            "type": "string",
            "generator": {"kind": "choice", "values": ["A", "A", "B", "C"]},
        },
        {
            "name": "surname",
            "type": "string",
            "generator": {"kind": "choiceByLookup", "listName": "latin_last_names"},
        },
        {
            "name": "note",
            "type": "string",
            "generator": {"kind": "constant", "value": "it's"},
        },
        {
            "name": "seen_on",
            "type": "date",
            "generator": {"kind": "datetime", "from": "2024-06-01", "to": "2024-07-01"},
        },
        {
            "name": "token",
            "type": "string",
            "generator": {"kind": "uuid"},
            "nullable": True,
            "nullProbability": 0.3,
        },
        {
            "name": "always_null",
            "type": "string",
            "generator": {"kind": "randomString", "length": 5},
            "nullable": True,
            "nullProbability": 1,
        },
        {
            "name": "never_null",
            "type": "boolean",
            "generator": {"kind": "constant", "value": True},
            "nullProbability": 0.5,
        },
    ],
}


def _run_scenario(
    spark: SparkSession, data_dir: str, store_dir: str | None, scenario: Scenario
) -> Store:
    store = Store(spark, store_dir)
    max_row_count = max(
        step.row_count for step in scenario.steps if isinstance(step, GenerateStep)
    )
    options = WriteOptions(
        batch_size=math.ceil(max_row_count / SCENARIO_BATCHES), run_id="scenario"
    )
    run_scenario(
        store,
        scenario,
        load_randomness(spark, data_dir, scenario.list_names()),
        options,
    )
    return store


def scenario_simple(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Populate a five-column table in batches, then compact and verify it."""
    scenario = presets.simple(read_ledger(spark, data_dir).count())
    return _run_scenario(spark, data_dir, store_dir, scenario).read("samples")


def scenario_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate people with Latin and Cyrillic names, and derive their email addresses."""
    row_count = read_input(spark, data_dir, "employees").count()
    scripts = ("latin", "cyrillic")
    steps = tuple(
        step
        for script in scripts
        for step in presets.build_people_scenario(row_count, script).steps
    )
    store = _run_scenario(spark, data_dir, store_dir, Scenario(steps))
    return union_with_labels(
        "script", {script: store.read(f"{script}_people") for script in scripts}
    )


def scenario_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate departments and staff, then look up each employee's department name."""
    scenario = presets.staff_with_departments(
        read_input(spark, data_dir, "employees").count()
    )
    return _run_scenario(spark, data_dir, store_dir, scenario).read("staff")


def scenario_dense_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate a 51-column ledger without nulls, for storage and scan tests."""
    step = GenerateStep(ledgers.dense_ledger(), read_ledger(spark, data_dir).count())
    return _run_scenario(spark, data_dir, store_dir, Scenario((step,))).read(
        step.table_name
    )


def scenario_dual_write(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dual-write entries to a narrow and a wide table, and count wide matches per narrow row."""
    store = Store(spark, store_dir)
    join_keys = list(ledger_fill.NARROW_COLUMNS)
    row_count = read_ledger(spark, data_dir).count()
    ledger_fill.fill_dual(
        store, row_count, DEFAULT_RANDOMNESS, FillOptions(run_id=data_dir)
    )

    match_counts = store.read(ledger_fill.WIDE_ENTRIES.name).groupBy(*join_keys).count()
    return (
        store.read(ledger_fill.NARROW_ENTRIES)
        .join(match_counts, join_keys, "left")
        .select(
            "batch_no", "saga_id", *join_keys, zeroifnull("count").alias("wide_matches")
        )
    )


def scenario_ledger_with_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate a ledger with batch validation, and join each entry to its claim and balance."""
    store = Store(spark, store_dir)
    spec = ledger_fill.CHECKED_LEDGER
    randomness = load_randomness(spark, data_dir, spec.list_names())
    row_count = read_ledger(spark, data_dir).count()
    ledger_fill.fill_with_checks(
        store, row_count, randomness, FillOptions(run_id=data_dir)
    )

    entries = store.read(spec.name).select("id", *schemas.BUSINESS_KEY, "amount")
    balances = store.read(schemas.BALANCES.name).selectExpr(
        "id", "amount AS balance_amount"
    )
    saga_statuses = get_current_status(store.read(schemas.SAGA_LOG.name)).select(
        "saga_id", "status"
    )
    batches = store.read(schemas.LOADED_BATCHES.name).join(saga_statuses, "saga_id")
    return (
        entries.join(store.read(schemas.CLAIMS.name), "id")
        .join(balances, "id")
        .join(batches, "saga_id")
        .select(
            col("batch_id").alias("batch_no"),
            "saga_id",
            "status",
            *schemas.BUSINESS_KEY,
            "amount",
            "name_of_uniqueness",
            col("key_fields_hash").alias("key_hash"),
            "balance_amount",
        )
    )


def positional_fill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate wide ledger rows by row number, copying some columns from the staged rows."""
    store = Store(spark, store_dir)
    staged_df = read_input(spark, data_dir, "staged_rows")
    options = FillOptions(run_id=data_dir)
    ledger_fill.fill_positional(
        store, staged_df, staged_df.count(), DEFAULT_RANDOMNESS, options
    )
    return store.read(ledger_fill.POSITIONAL_LEDGER.name).select(
        "staged_id",
        "row_number",
        *ledger_fill.STAGED_COLUMNS,
        "id",
        "row",
        schemas.PROFILE_COL,
        "date",
    )


def batched_refill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report row counts for the three batched fills after each load, replay and reload."""
    store = Store(spark, store_dir)
    staged_df = read_input(spark, data_dir, "staged_rows")
    staged_count = staged_df.count()
    stages = {
        "first": (staged_count, FillOptions(run_id="1")),
        "second": (2 * staged_count, FillOptions(run_id="2")),
        "replay": (2 * staged_count, FillOptions(run_id="2")),
        "truncate": (staged_count, FillOptions(run_id="1", truncate_first=True)),
        "drop": (staged_count, FillOptions(run_id="1", drop_first=True)),
    }
    fills = {
        "dual_write": (partial(ledger_fill.fill_dual, store), ledger_fill.WIDE_ENTRIES),
        "with_checks": (
            partial(ledger_fill.fill_with_checks, store),
            ledger_fill.CHECKED_LEDGER,
        ),
        "positional": (
            partial(ledger_fill.fill_positional, store, staged_df),
            ledger_fill.POSITIONAL_LEDGER,
        ),
    }
    aux_table_metrics = {
        "narrow_rows": ("dual_write", ledger_fill.NARROW_ENTRIES, count("*")),
        "claims": (
            "with_checks",
            schemas.CLAIMS.name,
            count_distinct("key_fields_hash"),
        ),
        "balance_rows": ("with_checks", schemas.BALANCES.name, count("*")),
    }

    def fill_and_count(
        fill_name: str, row_count: int, options: FillOptions
    ) -> DataFrame:
        fill_fn, ledger_spec = fills[fill_name]
        fill_fn(row_count, DEFAULT_RANDOMNESS, options)
        aux_counts = {
            label: (
                store.read(table).agg(agg_expr).scalar()
                if metric_fill == fill_name
                else lit(None)
            )
            for label, (metric_fill, table, agg_expr) in aux_table_metrics.items()
        }
        ledger_aggs = count("*").alias("ledger_rows"), count_distinct("id").alias(
            "distinct_ids"
        )
        return store.read(ledger_spec.name).agg(*ledger_aggs).withColumns(aux_counts)

    def run_stages(fill_name: str) -> DataFrame:
        return union_with_labels(
            "stage",
            {stage: fill_and_count(fill_name, *args) for stage, args in stages.items()},
        )

    return union_with_labels(
        "fill", dict(zip(fills, run_concurrently(spark, run_stages, fills)))
    )


def ledger_mass_fill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Populate the bucketed ledger with sparse rows covering all 52 columns."""
    store = Store(spark, store_dir)
    randomness = load_randomness(
        spark, data_dir, ledgers.build_sparse_ledger_spec().list_names()
    )
    row_count = read_ledger(spark, data_dir).count()
    ledger_fill.mass_fill(store, row_count, randomness, run_id="mass fill")
    return store.read(schemas.LEDGER.name).select(*schemas.ENTRY_COLUMNS)


def ledger_realistic_fill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Populate the bucketed ledger with realistic entries: names, recent dates and JSON text."""
    store = Store(spark, store_dir)
    spec = ledgers.build_realistic_ledger_spec()
    randomness = load_randomness(spark, data_dir, spec.list_names())
    row_count = read_ledger(spark, data_dir).count()
    ledger_fill.mass_fill(
        store, row_count, randomness, spec=spec, run_id="realistic fill"
    )
    return store.read(schemas.LEDGER.name).select(*schemas.BUSINESS_COLUMNS)


def generate_from_spec(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate the table defined by the `MEMBERS_SPEC` dictionary."""
    store = Store(spark, store_dir)
    spec = TableSpec.from_data(MEMBERS_SPEC)
    randomness = load_randomness(spark, data_dir, spec.list_names())
    row_count = read_ledger(spark, data_dir).count()
    generate(store, spec, row_count, randomness, WriteOptions(run_id=spec.name))
    return store.read(spec.name)


def generate_write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate requests for the checked ingest, about 9% of them with a negative amount."""
    spec = ledgers.write_requests()
    row_count = read_input(spark, data_dir, "write_requests").count()
    return generate_rows(
        spark, spec, row_count, load_randomness(spark, data_dir, spec.list_names())
    )


def generate_resume(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Double a copy of the employees table in four batches, restarting after the second."""
    store = Store(spark, store_dir)
    spec = presets.employees()
    employees = read_input(spark, data_dir, "employees")
    row_count, max_id = employees.agg(count("*"), F.max("id")).first()
    options = WriteOptions(batch_size=math.ceil(row_count / 4), run_id="new employees")
    if spec.name not in store.table_names() or not store.table(spec.name).paths:
        overwrite_table(store, TableDefinition(spec.name, employees.schema), employees)

    list(
        islice(generate_batches(store, spec, row_count, DEFAULT_RANDOMNESS, options), 2)
    )
    reopened_store = Store(spark, store.root)
    generate(reopened_store, spec, row_count, DEFAULT_RANDOMNESS, options)
    return reopened_store.read(spec.name).withColumn("is_new", col("id") > lit(max_id))


def write_modes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate into copies of the employees table in resume, append, truncate and drop modes."""
    store = Store(spark, store_dir)
    employees = read_input(spark, data_dir, "employees")
    row_count = employees.count()
    modes = {
        "resume": WriteOptions(),
        "append": WriteOptions(resume_sequences=False),
        "truncate": WriteOptions(truncate_first=True),
        "drop": WriteOptions(drop_first=True),
    }

    def run_mode(mode: str) -> DataFrame:
        spec = presets.employees(f"employees_{mode}")
        overwrite_table(
            store, replace(spec.definition, schema=employees.schema), employees
        )
        generate(store, spec, row_count, DEFAULT_RANDOMNESS, modes[mode])
        return store.read(spec.name).agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )

    return union_with_labels(
        "mode", dict(zip(modes, run_concurrently(spark, run_mode, modes)))
    )


def assign_profiles_with_reuse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign a profile to each write request, reusing an existing profile for one in ten."""
    store = Store(spark, store_dir)
    profile_pool.preload_pool(
        store, read_ledger(spark, data_dir).select(schemas.PROFILE_COL)
    )
    requests = read_input(spark, data_dir, "write_requests")
    profile_pool.assign_profiles(store, requests, get_run_id(data_dir))
    return profile_pool.assignments(store, get_run_id(data_dir))


def ledger_spec_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each ledger column's nulls and values against the mass fill spec."""
    spec = ledgers.build_sparse_ledger_spec()
    randomness = load_randomness(spark, data_dir, spec.list_names())
    return measure_spec_drift(read_ledger(spark, data_dir), spec, randomness)
