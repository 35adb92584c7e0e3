"""Populate tables in small batches, each committed atomically across all of its tables.

Running one Spark job per 100,000-row batch would underutilise the cluster. Instead, each job writes
a group of batches, one directory per batch, and the batches are then committed sequentially.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit

from synthledger.functions.draws import RandomStream
from synthledger.functions.times import timestamp_literal, utc_now
from synthledger.operators.generation import (
    RowGenerator,
    get_resume_point,
    get_next_ordinal_key,
    ordinals,
)
from synthledger.operators.mapping import ColumnMapping, map_columns
from synthledger.operators.sagas import COMMITTED, ROLLED_BACK
from synthledger.plans.generators import ORDINAL_COL, GenerationContext
from synthledger.plans.specs import TableSpec
from synthledger.schemas import LONG, SAGA_LOG, STRING
from synthledger.session import run_concurrently, get_total_cores
from synthledger.sources.store import Store, progress_key
from synthledger.sources.tables import BATCH_COL, Change, TableDefinition

BATCH_ROWS = 100_000
BATCHES_PER_CORE = 16

BATCH_NO = "batch_no"


@dataclass(frozen=True)
class FillOptions:
    """Options for a fill run. Table setup runs in the order drop, create, truncate.

    Each run appends new rows. With a `run_id`, an interrupted run resumes from its checkpoint
    without dropping or truncating again. Rerunning a completed run adds no rows unless its tables
    are cleared first.
    """

    batch_rows: int = BATCH_ROWS
    run_id: str | None = None
    drop_first: bool = False
    truncate_first: bool = False

    def __post_init__(self) -> None:
        if self.batch_rows < 1:
            raise ValueError("the batch size must be positive")


class BatchWriteError(RuntimeError):
    """Raised when a batch write fails. None of its rows are committed; all earlier batches are."""

    def __init__(self, batch: int) -> None:
        super().__init__(f"batch {batch} failed; earlier batches are committed")
        self.batch = batch


@dataclass(frozen=True)
class BatchGroup:
    """A range of consecutive `ordinals`, split into batches numbered from `first_batch`."""

    ordinals: range
    first_batch: int
    batch_rows: int

    @property
    def batches(self) -> range:
        count = math.ceil(len(self.ordinals) / self.batch_rows)
        return range(self.first_batch, self.first_batch + count)

    def split(self, batches: int) -> tuple[BatchGroup, BatchGroup]:
        """Split the group into its first `batches` batches and the remainder."""
        head = replace(self, ordinals=self.ordinals[: batches * self.batch_rows])
        return head, BatchGroup(
            self.ordinals[len(head.ordinals) :], head.batches.stop, self.batch_rows
        )

    def batch_of(self, ordinal_col: str) -> Column:
        """Return each row's batch number, derived from `ordinal_col`."""
        offset = col(ordinal_col) - self.ordinals.start
        return call_function("div", offset, lit(self.batch_rows)) + self.first_batch

    def rows(self, spark: SparkSession, num_columns: int) -> DataFrame:
        """Return the ordinals with BATCH_COL, in partitions sized for `num_columns` columns."""
        ordinals_df = ordinals(
            spark, self.ordinals.start, len(self.ordinals), num_columns
        )
        return ordinals_df.withColumn(BATCH_COL, self.batch_of(ORDINAL_COL))


class FillRun:
    """A resumable run that populates `tables`. Clearing the first table resets its checkpoint.

    `emptied` indicates whether this instance dropped or truncated the tables.
    """

    def __init__(
        self,
        store: Store,
        tables: Sequence[TableDefinition],
        row_count: int,
        options: FillOptions,
    ) -> None:
        if row_count < 0:
            raise ValueError("the row count must not be negative")
        self._store = store
        self._batch_rows = options.batch_rows
        self._table = tables[0].name
        self.key = progress_key(
            self._table, f"fill {options.run_id or uuid.uuid4().hex}"
        )

        checkpoint = store.progress(self.key)
        is_resumed = checkpoint and 0 < checkpoint["done"] < checkpoint["wanted"]
        tables_to_reset = [] if is_resumed else [table.name for table in tables]
        self.emptied = bool(tables_to_reset) and (
            options.drop_first or options.truncate_first
        )
        if options.drop_first:
            store.drop(*tables_to_reset)
        store.create(*tables, SAGA_LOG)
        if options.truncate_first:
            store.truncate(*tables_to_reset)

        if store.progress(self.key) is None:
            # The run counter persists when the table is dropped, so runs never share a saga ID.
            run_counter_key = f"fills of {self._table}"
            run_number = store.progress(run_counter_key, 0) + 1
            initial_state = {
                "number": run_number,
                "wanted": row_count,
                "done": 0,
                "batches": 0,
            }
            store.commit([], {run_counter_key: run_number, self.key: initial_state})
        self._state = {**store.progress(self.key), "wanted": row_count}

    @property
    def number(self) -> int:
        """The 1-based sequence number of this run among the table's fills."""
        return self._state["number"]

    def missing(self, first_ordinal: int | None = None) -> BatchGroup:
        """Return the pending batches. Ordinals default to 1-based row positions within the run."""
        start = self._state["done"] + 1 if first_ordinal is None else first_ordinal
        count = max(self._state["wanted"] - self._state["done"], 0)
        return BatchGroup(
            range(start, start + count), self._state["batches"] + 1, self._batch_rows
        )

    def saga_id(self) -> Column:
        """Return the saga ID for each row's BATCH_COL."""
        return (RandomStream("fill", BATCH_COL) / self._table / self.number).uuid()

    def sagas(self, batches: range, status: str) -> DataFrame:
        """Build one saga log row per batch."""
        now = timestamp_literal(utc_now())
        batches_df = self._store.spark.range(batches.start, batches.stop).toDF(
            BATCH_COL
        )
        timestamps = {"created_at": now, "updated_at": now}
        return batches_df.withColumns(
            {"saga_id": self.saga_id(), "status": lit(status), **timestamps}
        )

    def write(
        self,
        pending: BatchGroup,
        build_rows: Callable[[BatchGroup], Mapping[str, DataFrame]],
    ) -> None:
        """Write and commit `pending`, which must be the next batches reported by `missing`.

        `build_rows(group)` returns each table's rows, already partitioned and with BATCH_COL set.
        A failed group is bisected to isolate the failing batch, whose saga is logged as rolled
        back.
        """
        group_size = BATCHES_PER_CORE * get_total_cores(self._store.spark)
        while pending.ordinals:
            group, remaining = pending.split(group_size)
            rows = {
                **build_rows(group),
                SAGA_LOG.name: self.sagas(group.batches, COMMITTED),
            }
            try:
                table_changes = self._write_wave(rows)
            except (PySparkException, Py4JJavaError) as error:
                if len(group.batches) == 1:
                    self._store.append(
                        {SAGA_LOG.name: self.sagas(group.batches, ROLLED_BACK)}
                    )
                    raise BatchWriteError(group.first_batch) from error
                group_size = len(group.batches) // 2
                continue
            for batch_no in group.batches:
                batch, group = group.split(1)
                self._commit(
                    batch,
                    [
                        changes[batch_no]
                        for changes in table_changes
                        if batch_no in changes
                    ],
                )
            pending = remaining

    def _write_wave(self, rows: Mapping[str, DataFrame]) -> list[dict[int, Change]]:
        def write_table(name: str) -> dict[int, Change]:
            return self._store.table(name).append_batches(rows[name], arranged=True)

        return run_concurrently(self._store.spark, write_table, rows)

    def _commit(self, batch: BatchGroup, changes: list[Change]) -> None:
        rows_written = self._state["done"] + len(batch.ordinals)
        state = {**self._state, "done": rows_written, "batches": batch.first_batch}
        progress = {
            self.key: state,
            get_next_ordinal_key(self._table): batch.ordinals.stop,
        }
        self._store.commit(changes, progress)
        self._state = state


def dual_write(
    store: Store,
    wide_spec: TableSpec,
    narrow_name: str,
    mapping: Sequence[ColumnMapping],
    row_count: int,
    context: GenerationContext,
    options: FillOptions = FillOptions(),
) -> None:
    """Write the same generated rows to a wide table and, through `mapping`, to a narrow table.

    Each batch is one saga and one atomic commit across both tables; narrow rows include its
    `batch_no` and `saga_id`. The tables stay consistent without a join because both compute the
    same deterministic random values.
    """
    mapping = [
        *mapping,
        ColumnMapping(BATCH_COL, BATCH_NO),
        ColumnMapping(BATCH_COL, BATCH_COL),
    ]

    def generate_wide_and_narrow(
        generator: RowGenerator, group: BatchGroup
    ) -> tuple[DataFrame, DataFrame]:
        # Sort the ordinals by batch first so the writer does not have to sort the wide rows.
        ordinals_df = group.rows(
            store.spark, len(wide_spec.columns)
        ).sortWithinPartitions(BATCH_COL)
        wide_df = generator.complete(ordinals_df, ORDINAL_COL, BATCH_COL)
        return wide_df, map_columns(wide_df, mapping, context, [ORDINAL_COL])

    _, schema_df = generate_wide_and_narrow(
        RowGenerator(wide_spec, context), BatchGroup(range(0), 1, 1)
    )
    narrow_table = TableDefinition(
        narrow_name, schema_df.drop(BATCH_COL).schema
    ).extended(saga_id=STRING)
    run = FillRun(store, [wide_spec.definition, narrow_table], row_count, options)
    resumed_spec, first_ordinal = get_resume_point(store, wide_spec)
    generator = RowGenerator(resumed_spec, context)

    def build_rows(group: BatchGroup) -> dict[str, DataFrame]:
        wide_df, narrow_df = generate_wide_and_narrow(generator, group)
        return {
            wide_spec.name: wide_df,
            narrow_name: narrow_df.withColumn("saga_id", run.saga_id()),
        }

    run.write(run.missing(first_ordinal), build_rows)


def fill_by_position(
    store: Store,
    wide_spec: TableSpec,
    staged_df: DataFrame,
    copied_cols: Sequence[str],
    row_count: int,
    context: GenerationContext,
    options: FillOptions = FillOptions(),
) -> None:
    """Append a wide row for each staged row whose `row_number` is in 1..`row_count`.

    `copied_cols` come from the staged row, and the other columns are regenerated on each run.
    `staged_id` and `row_number` identify the source row. Because ordinals are consecutive, a range
    filter replaces a join, and rows are partitioned by batch before being widened.
    """
    nullable_specs = (
        replace(wide_spec.column(name), nullable=True) for name in copied_cols
    )
    table = wide_spec.with_columns(*nullable_specs).definition.extended(
        staged_id=STRING, row_number=LONG
    )
    run = FillRun(store, [table], row_count, options)
    generator = RowGenerator(
        wide_spec, context, key="staged_id", scope=f"{wide_spec.name} {run.number}"
    )
    narrow_df = staged_df.select(
        col("id").alias("staged_id"), "row_number", *copied_cols
    )

    def build_rows(group: BatchGroup) -> dict[str, DataFrame]:
        in_group = col("row_number").between(group.ordinals[0], group.ordinals[-1])
        df = narrow_df.filter(in_group).withColumn(
            BATCH_COL, group.batch_of("row_number")
        )
        # Include the ID in the range partition key to split batches skewed by duplicate row numbers.
        num_partitions = max(len(group.batches), get_total_cores(store.spark))
        df = df.repartitionByRange(
            num_partitions, BATCH_COL, "staged_id"
        ).sortWithinPartitions(BATCH_COL)
        return {
            wide_spec.name: generator.complete(df, "staged_id", "row_number", BATCH_COL)
        }

    run.write(run.missing(), build_rows)
