"""Jobs that write the ledger in different storage layouts, then compare and maintain them."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, pmod, xxhash64

from synthledger.jobs.common import read_api_calls, read_ledger
from synthledger.operators import key_choice, maintenance, partitioning
from synthledger.operators.frames import union_with_labels, union_all
from synthledger.operators.reader import LedgerReader
from synthledger.operators.relayout import copy_in_pages
from synthledger.schemas import (
    ENTRY_SCHEMA,
    ENTRY_COLUMNS,
    PROFILE_COL,
    define_ledger_table,
)
from synthledger.session import Stopwatch, run_concurrently, materialize
from synthledger.sources.inputs import read_input
from synthledger.sources.layouts import PartitionLayout, MonthPartition
from synthledger.sources.store import Store
from synthledger.sources.tables import BATCH_COL, TableSnapshot, TableDefinition

log = logging.getLogger(__name__)

NUM_APPENDS = 8
RELAYOUT_PAGES = 3


def _write_candidate_layouts(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> dict[str, TableSnapshot]:
    """Write the ID and timestamp (`dt`) of every entry that has both in each candidate layout."""
    store = Store(spark, store_dir)
    entries = read_ledger(spark, data_dir).select("id", col("date").alias("dt"))
    entries = entries.filter((col("id") != "") & col("dt").isNotNull())
    tables = {
        name: TableDefinition(f"layout_{name}", entries.schema, layout)
        for name, layout in partitioning.build_candidate_layouts("id", "dt").items()
    }
    for (
        table
    ) in tables.values():  # Write sequentially so that load times are comparable.
        partitioning.fill(store, table, entries)
    return {name: store.table(table.name) for name, table in tables.items()}


def _write_bucketed_ledgers(
    store: Store,
    ledger: DataFrame,
    bucket_counts: Iterable[int],
    empty_first: bool = True,
) -> dict[int, TableSnapshot]:
    """Write one copy of the ledger per bucket count."""
    tables = {
        num_buckets: define_ledger_table(f"ledger_bucket{num_buckets}", num_buckets)
        for num_buckets in bucket_counts
    }
    fill_table = partial(partitioning.fill, store, rows=ledger, empty_first=empty_first)
    run_concurrently(store.spark, fill_table, tables.values())
    return {
        num_buckets: store.table(table.name) for num_buckets, table in tables.items()
    }


def layout_six_ways(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the same rows in six layouts and return each stored row with its partition values."""
    tables = _write_candidate_layouts(spark, data_dir, store_dir)
    layout_dfs = run_concurrently(spark, partitioning.with_partitions, tables.values())
    combined_df = union_with_labels("layout", dict(zip(tables, layout_dfs)))
    return combined_df.select("layout", "id", "dt", "month", "prefix", "bucket")


def layout_lookup_by_id(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up the requested IDs in each of six layouts and log the duration per layout."""
    ids = (
        read_api_calls(spark, data_dir, "by_id")
        .select(col("entry_id").alias("id"))
        .dropna()
    )
    results = {}
    for name, table in _write_candidate_layouts(spark, data_dir, store_dir).items():
        stopwatch = Stopwatch()
        results[name] = materialize(partitioning.lookup_keys(table, ids, "dt"))
        log.info("looked up under %s in %.0f ms", name, stopwatch.ms)
    return union_with_labels("layout", results).toDF(
        "layout", "entry_id", "matches", "first_dt"
    )


def ledger_bucket_distribution(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    empty_first: bool = True,
) -> DataFrame:
    """Split the ledger by profile into 16, 32, 64 and 128 buckets; report each bucket's share."""
    ledger = read_ledger(spark, data_dir)
    tables = _write_bucketed_ledgers(
        Store(spark, store_dir), ledger, (16, 32, 64, 128), empty_first
    )
    distributions = {
        num_buckets: partitioning.compute_bucket_distribution(table)
        for num_buckets, table in tables.items()
    }
    return union_with_labels("bucket_count", distributions).withColumnRenamed(
        "keys", "profiles"
    )


def ledger_bucket_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fetch the largest profile's entries from 32- and 64-bucket tables, pruned to one bucket."""
    ledger = read_ledger(spark, data_dir)
    top_profile = (
        ledger.groupBy(PROFILE_COL).count().orderBy(desc("count"), PROFILE_COL).first()
    )
    entries = {
        num_buckets: LedgerReader(table)
        .by_profile(top_profile and top_profile[PROFILE_COL])
        .select(*ENTRY_COLUMNS)
        for num_buckets, table in _write_bucketed_ledgers(
            Store(spark, store_dir), ledger, (32, 64)
        ).items()
    }
    return union_with_labels("bucket_count", entries)


def hot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the profiles with about 0.2% of the entries or more, enough to skew the buckets."""
    return partitioning.find_hot_values(
        read_ledger(spark, data_dir), PROFILE_COL, min_share=0.002
    )


def partition_key_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the API filter columns as partition keys by how many rows the calls would scan."""
    calls = read_input(spark, data_dir, "api_calls")
    return key_choice.rank_partition_keys(read_ledger(spark, data_dir), calls)


def relayout_resume(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy the ledger into 64 buckets, paginating by ID and restarting after the first page."""
    store = Store(spark, store_dir)
    target = define_ledger_table("ledger_bucket64", 64)
    copy_args = (
        read_ledger(spark, data_dir),
        target,
        "id",
        f"copy of {data_dir}",
        RELAYOUT_PAGES,
    )
    next(copy_in_pages(store, *copy_args), None)
    reopened_store = Store(spark, store.root)
    list(copy_in_pages(reopened_store, *copy_args))
    return reopened_store.read(target.name).select(*ENTRY_COLUMNS)


def layout_sorted(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the ledger sorted by ID and return each row's file number and position in the file."""
    store = Store(spark, store_dir)
    table = TableDefinition("sorted_ledger", ENTRY_SCHEMA)
    store.create(table)
    partitioning.write_sorted(store, table.name, read_ledger(spark, data_dir))
    positions_df = partitioning.with_file_positions(store.table(table.name))
    return positions_df.select("id", "amount", "file_no", "position")


def compact_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a month-partitioned ledger in eight appends, compact it, and report monthly stats."""
    store = Store(spark, store_dir)
    month_partition = MonthPartition("date")
    table_name = "monthly_ledger"
    store.create(
        TableDefinition(table_name, ENTRY_SCHEMA, PartitionLayout.of(month_partition))
    )
    store.truncate(table_name)
    batch_no = pmod(xxhash64("id", "created_at"), lit(NUM_APPENDS))
    ledger = read_ledger(spark, data_dir).withColumn(BATCH_COL, batch_no)
    for change in store.table(table_name).append_batches(ledger).values():
        store.commit([change])

    snapshot_before = store.table(table_name)
    maintenance.compact(store, table_name)
    snapshot_after = store.table(table_name)

    month_col = month_partition.label().alias("month")
    metrics_df = union_all(
        [
            snapshot_after.scan.select(month_col, "amount"),
            snapshot_before.files().select(
                month_col, col("bytes").alias("bytes_before")
            ),
            snapshot_after.files().select(month_col, "bytes"),
        ]
    )
    return metrics_df.groupBy("month").agg(
        count("amount").alias("row_count"),
        F.sum("amount").alias("total_amount"),
        count("bytes_before").alias("files_before"),
        count("bytes").alias("files_after"),
        count_if(col("bytes") < maintenance.SMALL_FILE_BYTES).alias(
            "small_files_after"
        ),
    )
