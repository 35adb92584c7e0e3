"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from synthledger import schemas
from synthledger.jobs import all_jobs
from synthledger.operators import (
    administration,
    analytics,
    consistency,
    edits,
    ingest,
    ledger_fill,
    maintenance,
    outbox,
    recovery,
    sagas,
)
from synthledger.operators.batched_fill import FillOptions
from synthledger.operators.bulk_load import bulk_load, make_staged_row_enricher
from synthledger.operators.checks import Violation, check_each, check_grouped
from synthledger.operators.frames import union_with_labels
from synthledger.operators.generation import WriteOptions
from synthledger.operators.profile_pool import (
    assign_profiles,
    preload_pool,
    with_profiles,
)
from synthledger.operators.query_suite import run_suite
from synthledger.operators.reader import LedgerReader
from synthledger.operators.relayout import copy_in_pages
from synthledger.operators.scenarios import run_scenario
from synthledger.operators.value_lists import load_value_lists
from synthledger.plans import ledgers, presets
from synthledger.plans.generators import GenerationContext
from synthledger.plans.scenarios import Scenario
from synthledger.schemas import (
    BALANCES,
    CLAIMS,
    LEDGER,
    MESSAGES,
    PROFILE_COL,
    WRITE_REQUEST_SCHEMA,
)
from synthledger.sources.databases import Database
from synthledger.sources.feeds import Feed, ParquetStreamSource
from synthledger.sources.inputs import create_small_df
from synthledger.sources.store import Store
from synthledger.streaming.drain import drain_queue
from synthledger.streaming.runner import StreamOptions
from synthledger.streaming.writes import start_checked_ingest, start_enrichment

log = logging.getLogger(__name__)


def _randomness(
    spark: SparkSession, args: Namespace, list_names: set[str] | None = None
) -> GenerationContext:
    list_names = (
        ledgers.build_realistic_ledger_spec().list_names()
        if list_names is None
        else list_names
    )
    custom_lists = args.lists and load_value_lists(
        spark.read.parquet(args.lists), list_names
    )
    return GenerationContext(
        args.seed, args.as_of, custom_lists or presets.DEFAULT_VALUE_LISTS
    )


def _sizes(store: Store, table_names: Sequence[str]) -> DataFrame:
    tables = map(store.table, table_names)
    size_reports = {
        table.name: maintenance.build_size_report(table.read(), table.files())
        for table in tables
    }
    return union_with_labels("table_name", size_reports)


def _raise_on_violation(violation: Violation | None) -> None:
    if violation:
        raise ValueError(f"batch {violation.batch_id} was refused: {violation.reason}")


def job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a directory of input tables."""
    job_fn = all_jobs()[args.name]
    options = {"store_dir": args.store, "batch_size": args.batch_size}
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := job_kwargs.keys() - inspect.signature(job_fn).parameters:
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    return job_fn(spark, args.data, **job_kwargs)


def generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate tables from a preset scenario or a JSON scenario spec."""
    if args.spec:
        scenario = Scenario.from_data(json.loads(Path(args.spec).read_text("utf-8")))
    else:
        scenario = presets.SCENARIOS[args.scenario](args.rows)
    options = WriteOptions(
        drop_first=args.drop,
        truncate_first=args.truncate,
        batch_size=args.batch_size,
        run_id=args.run_id,
    )
    store = Store(spark, args.store)
    run_scenario(
        store, scenario, _randomness(spark, args, scenario.list_names()), options
    )
    if args.jdbc_url:
        for name in scenario.table_names:
            Database(args.jdbc_url).write(store.read(name), name, args.jdbc_mode)
    return _sizes(store, scenario.table_names)


def fill_ledger(spark: SparkSession, args: Namespace) -> None:
    """Append synthetic entries to the ledger without validation."""
    spec = (
        ledgers.build_realistic_ledger_spec()
        if args.realistic
        else ledgers.build_sparse_ledger_spec()
    )
    store = Store(spark, args.store)
    context = _randomness(spark, args, spec.list_names())
    ledger_fill.mass_fill(
        store,
        args.rows,
        context,
        args.batch_size,
        args.truncate,
        spec=spec,
        run_id=args.run_id,
    )


def fill(spark: SparkSession, args: Namespace) -> None:
    """Append synthetic entries to a ledger and its auxiliary tables, committing per batch."""
    store = Store(spark, args.store)
    context = _randomness(spark, args)
    options = FillOptions(args.batch_size, args.run_id, args.drop, args.truncate)
    if args.kind == "dual_write":
        ledger_fill.fill_dual(store, args.rows, context, options)
    elif args.kind == "with_checks":
        _raise_on_violation(
            ledger_fill.fill_with_checks(store, args.rows, context, options)
        )
    elif args.staged:
        staged_df = spark.read.schema(schemas.STAGED_ROW_SCHEMA).parquet(args.staged)
        ledger_fill.fill_positional(store, staged_df, args.rows, context, options)
    else:
        raise ValueError("a positional fill needs --staged")


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the ledger, its check tables, the queue and the saga log."""
    administration.create_missing_tables(Store(spark, args.store))


def clear(spark: SparkSession, args: Namespace) -> None:
    """Truncate or drop the check tables, the ledger or both."""
    clear_checks = args.what != "ledger"
    clear_ledger = args.what != "checks"
    administration.clear(
        Store(spark, args.store),
        checks=clear_checks,
        ledger=clear_ledger,
        drop=args.drop,
    )


def write(spark: SparkSession, args: Namespace) -> None:
    """Validate a table of write requests and deliver the accepted ones."""
    store = Store(spark, args.store)
    context = _randomness(spark, args)
    target = {
        "ledger": ingest.make_ledger_target(context),
        "outbox": ingest.make_outbox_target(context),
        "broker": ingest.make_broker_target(),
    }[args.to]
    feed_factories = {"outbox": outbox.feed, "broker": partial(Feed, table=MESSAGES)}
    feed = feed_factories[args.to](store) if args.to in feed_factories else None
    writer = ingest.CheckedWriter(
        store, target, check_grouped if args.grouped else check_each
    )
    requests_df = spark.read.schema(WRITE_REQUEST_SCHEMA).parquet(args.requests)
    run_id = args.run_id or args.requests
    if args.reuse_profiles:
        store.create(LEDGER)
        preload_pool(store, store.read(LEDGER.name).select(PROFILE_COL))
        assign_profiles(store, requests_df, run_id, args.reuse_profiles, args.seed)
        requests_df = with_profiles(store, requests_df, run_id)
    writer.write(requests_df, run_id, feed)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Stream request files from a directory and write the valid requests to the ledger."""
    writer = ingest.CheckedWriter(
        Store(spark, args.store), ingest.make_ledger_target(_randomness(spark, args))
    )
    source = ParquetStreamSource(
        spark, args.requests, WRITE_REQUEST_SCHEMA, args.max_files
    )
    start_checked_ingest(
        writer, source, StreamOptions(args.interval)
    ).awaitTermination()


def load(spark: SparkSession, args: Namespace) -> None:
    """Bulk-load staged batches, stopping at the first one with a violation."""
    staged_df = spark.read.schema(schemas.STAGED_ROW_SCHEMA).parquet(args.staged)
    enrich = make_staged_row_enricher(_randomness(spark, args))
    _raise_on_violation(
        bulk_load(
            Store(spark, args.store), staged_df, enrich, args.run_id or args.staged
        )
    )


def drain(spark: SparkSession, args: Namespace) -> None:
    """Drain the queue into the ledger in micro-batches."""
    drain_queue(
        Store(spark, args.store), args.batch_size, args.interval, args.max_files
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume published broker messages and enrich them into ledger entries in micro-batches."""
    store = Store(spark, args.store)
    messages_df = Feed(store, MESSAGES).source(args.max_files).stream()
    options = StreamOptions(args.interval)
    start_enrichment(
        store, messages_df, _randomness(spark, args), options
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analytics report on the ledger."""
    period = analytics.Period(args.date_from, args.date_to)
    table = Store(spark, args.store).table(args.table)
    ledger_df = table.where_between("date", period.start, period.end)
    return analytics.run_report(ledger_df, args.kind, args.limit, period)


def page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a page of ledger entries."""
    reader = LedgerReader(Store(spark, args.store).table(LEDGER.name))
    return reader.list_page(args.offset, args.limit, args.sort_by, not args.ascending)


def get(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up a ledger entry by id."""
    return LedgerReader(Store(spark, args.store).table(LEDGER.name)).by_id(args.id)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query, or SHOW, DESCRIBE or EXPLAIN, over the store's tables."""
    return administration.SqlConsole(Store(spark, args.store)).sql(
        args.text, args.parameters
    )


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the rows that match a condition and show the affected row count."""
    assignments = (assignment.partition("=") for assignment in args.assignments)
    values = {name.strip(): value for name, _, value in assignments}
    updated_count = administration.SqlConsole(Store(spark, args.store)).update(
        args.table, args.where, values
    )
    return create_small_df(spark, [{"row_count": updated_count}], "row_count long")


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete ledger entries by id."""
    deleted_count = edits.delete_where(
        Store(spark, args.store), LEDGER.name, col("id") == args.id
    )
    log.info("deleted %d entries", deleted_count)


def stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the sizes of the ledger, the check tables and the queue."""
    store = Store(spark, args.store)
    table_dfs = (store.read(table.name) for table in (LEDGER, CLAIMS, BALANCES))
    return administration.get_store_stats(*table_dfs, outbox.pending(store))


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the proportion of validated writes that reached the ledger on time."""
    store = Store(spark, args.store)
    arrivals_df = consistency.check_arrivals(
        store.read(CLAIMS.name), store.read(LEDGER.name)
    )
    return consistency.summarise_arrivals(arrivals_df)


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Clean up the check tables after rolled-back writes."""
    store = Store(spark, args.store)
    sagas.roll_back_sagas(store, store.read(schemas.SAGA_LOG.name))


def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Commit or roll back writes left pending by a crash. Stop all writers first."""
    store = Store(spark, args.store)
    administration.create_missing_tables(store)
    recovery.recover_pending_sagas(
        store, store.read(LEDGER.name), store.read(schemas.OUTBOX.name)
    )
    return recovery.build_recovery_report(store)


def rebucket(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the ledger into a table with a different bucket count. The copy is resumable."""
    store = Store(spark, args.store)
    target = schemas.define_ledger_table(f"ledger_bucket{args.buckets}", args.buckets)
    list(
        copy_in_pages(
            store, store.read(LEDGER.name), target, "id", args.run_id, args.pages
        )
    )
    return _sizes(store, [target.name])


def optimize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's small files and refresh its column statistics."""
    store = Store(spark, args.store)
    maintenance.compact(store, args.table)
    maintenance.analyze(store, args.table)
    return _sizes(store, [args.table])


def unused_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a table's unreferenced (obsolete or uncommitted) files."""
    return maintenance.find_unreferenced_files(
        Store(spark, args.store).table(args.table)
    )


def measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Benchmark the ten operational queries against a ledger table."""
    return run_suite(Store(spark, args.store), args.table, args.runs, patch=args.patch)
