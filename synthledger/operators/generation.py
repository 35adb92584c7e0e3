"""Generate data from a spec: build a DataFrame, fill in missing columns, or write to a table."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, try_divide

from synthledger.functions.columns import column, quoted
from synthledger.functions.draws import RandomStream
from synthledger.plans.generators import ORDINAL_COL, GenerationContext, Sequence
from synthledger.plans.specs import ColumnSpec, TableSpec
from synthledger.session import Stopwatch, get_total_cores, prefetch_results
from synthledger.sources.store import Store, progress_key
from synthledger.sources.tables import BATCH_COL, Change, TableSnapshot

log = logging.getLogger(__name__)

# Each task writes one file, so bounding the values per task keeps file sizes reasonable.
MIN_TASK_VALUES = 250_000
MAX_TASK_VALUES = 50_000_000
MAX_CONCURRENT_BATCHES = 128

BatchTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class WriteOptions:
    """Options for writing generated rows to a table. Drop, create and truncate run in that order.

    With `resume_sequences`, the first sequence column continues from the table's existing values.
    An unset or non-positive `batch_size` means a single batch. With a `run_id`, progress is
    checkpointed with each batch, and rerunning with the same id writes only the remaining rows.
    """

    create_table: bool = True
    drop_first: bool = False
    truncate_first: bool = False
    resume_sequences: bool = True
    batch_size: int | None = None
    run_id: str | None = None


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one committed batch of generated rows."""

    table: str
    rows: int
    duration_ms: float


class RowGenerator:
    """Generates a spec's columns as expressions over `key`, cached for reuse across DataFrames.

    Rows with the same key get the same values. `scope` namespaces the keys and defaults to the
    spec's name.
    """

    def __init__(
        self,
        spec: TableSpec,
        context: GenerationContext,
        key: str = ORDINAL_COL,
        scope: str | None = None,
    ) -> None:
        self.spec = spec
        self._randomness = context
        self._draws = RandomStream(context.seed, key) / (scope or spec.name)
        self._built: dict[str, Column] = {}
        self._joined = [
            column_spec.name
            for column_spec in spec.columns
            if any(map(context.long_list, column_spec.generator.list_names()))
        ]

    def complete(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the spec's columns followed by `extra_columns`, generating those missing from `rows`."""
        return self._select(rows, [*self.spec.column_names, *extra_columns])

    def complete_for_writing(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Like `complete`, but with the rows grouped by the partitions of the spec's layout.

        Rows are shuffled while still narrow, and the remaining columns are generated in the write
        task. If `extra_columns` includes BATCH_COL, rows are grouped by it first.
        """
        layout = self.spec.layout
        batch_columns = [name for name in extra_columns if name == BATCH_COL]
        narrow_df = self._select(
            rows, dict.fromkeys([*rows.columns, *layout.sources, *self._joined])
        )
        return self.complete(
            layout.arranged(narrow_df, *batch_columns), *extra_columns, *layout.names
        )

    def _select(self, rows: DataFrame, names: Iterable[str]) -> DataFrame:
        input_columns = set(rows.columns)
        return rows.select(
            *(quoted(n) if n in input_columns else self._made_up(n) for n in names)
        )

    def _made_up(self, name: str) -> Column:
        if name not in self._built:
            self._built[name] = self.spec.column(name).expression(
                self._draws, self._randomness
            )
        return self._built[name]


def ordinals(
    spark: SparkSession, start: int, count: int, num_columns: int = 1
) -> DataFrame:
    """Return `count` consecutive ordinals, partitioned for generating rows of `num_columns` columns."""
    _validate_row_count(count)
    num_tasks = _compute_task_count(spark, count * num_columns)
    # Coalescing ends the range's codegen stage. The expensive stage that follows then contains no
    # range bounds, so it is compiled once for all batches.
    return (
        spark.range(start, start + count, 1, num_tasks)
        .toDF(ORDINAL_COL)
        .coalesce(num_tasks)
    )


def generate_rows(
    spark: SparkSession, spec: TableSpec, row_count: int, context: GenerationContext
) -> DataFrame:
    """Generate rows 1 to `row_count` of a spec without a shuffle."""
    return RowGenerator(spec, context).complete(
        ordinals(spark, 1, row_count, len(spec.columns))
    )


def prepare_table(
    store: Store, spec: TableSpec, options: WriteOptions
) -> TableSnapshot:
    """Drop, create and truncate the table according to `options`, unless the run has already started."""
    run_key = _get_run_progress_key(spec, options)
    if store.progress(run_key) is None:
        if options.drop_first:
            store.drop(spec.name)
        if options.create_table:
            store.create(spec.definition)
        if options.truncate_first:
            store.truncate(spec.name)
        if run_key and spec.name in store.table_names():
            store.commit([], {run_key: 0})
    return store.table(spec.name)


def get_next_ordinal_key(table: str) -> str:
    """Return the progress key that stores a table's next unused ordinal."""
    return progress_key(table, "next ordinal")


def generate_batches(
    store: Store,
    spec: TableSpec,
    row_count: int,
    context: GenerationContext,
    options: WriteOptions = WriteOptions(),
    transform: BatchTransform | None = None,
) -> Iterator[BatchReport]:
    """Generate rows into a table, yielding a report after each committed batch.

    The caller may stop between batches. `transform` is applied to each batch before it is written.
    The generated rows do not depend on the batch size or on interruptions. Batches too small to
    saturate the cluster are written concurrently, but still committed one at a time in order.
    """
    _validate_row_count(row_count)
    context.require_lists(spec.list_names())
    table = prepare_table(store, spec, options)
    run_key = _get_run_progress_key(spec, options)
    rows_written = store.progress(run_key, 0)
    spec, start_ordinal = (
        get_resume_point(store, spec)
        if options.resume_sequences
        else (spec, rows_written + 1)
    )
    generator = RowGenerator(spec, context)
    batch_size = max(0, options.batch_size or 0) or max(1, row_count)
    pending_ordinals = range(start_ordinal, start_ordinal + row_count - rows_written)

    def write_batch(batch: range) -> tuple[range, Change, float]:
        stopwatch = Stopwatch()
        ordinals_df = ordinals(store.spark, batch.start, len(batch), len(spec.columns))
        rows = (
            transform(generator.complete(ordinals_df))
            if transform
            else generator.complete_for_writing(ordinals_df)
        )
        return batch, table.append(rows), stopwatch.ms

    batches = (
        pending_ordinals[i : i + batch_size]
        for i in range(0, len(pending_ordinals), batch_size)
    )
    concurrency = _compute_batch_concurrency(store.spark, spec, batch_size)
    for batch, change, duration_ms in prefetch_results(
        store.spark, write_batch, batches, concurrency
    ):
        rows_written += len(batch)
        progress = {run_key: rows_written} if run_key else {}
        store.commit(
            [change], {get_next_ordinal_key(spec.name): batch.stop, **progress}
        )
        report = BatchReport(spec.name, len(batch), duration_ms)
        log.info("%s, %d rows to go", report, row_count - rows_written)
        yield report


def generate(
    store: Store,
    spec: TableSpec,
    row_count: int,
    context: GenerationContext,
    options: WriteOptions = WriteOptions(),
    transform: BatchTransform | None = None,
) -> list[BatchReport]:
    """Generate `row_count` rows into a table and return a report for each batch."""
    return list(generate_batches(store, spec, row_count, context, options, transform))


def measure_spec_drift(
    rows: DataFrame, spec: TableSpec, context: GenerationContext
) -> DataFrame:
    """Measure per-column drift between real data and what a spec generates, in a single scan.

    This shows whether tests on generated data are still representative of the real table.
    `foreign_values` counts the values that the column's generator could not have produced.
    """

    def build_drift_metrics(column_spec: ColumnSpec) -> Column:
        value = column(column_spec.name)
        return struct(
            lit(column_spec.name).alias("column_name"),
            lit(column_spec.null_share).alias("declared_null_share"),
            try_divide(F.count("*") - F.count(value), F.count("*")).alias("null_share"),
            column_spec.generator.count_foreign(rows, value, context).alias(
                "foreign_values"
            ),
        )

    return rows.agg(
        array(*map(build_drift_metrics, spec.columns)).alias("columns")
    ).select(inline("columns"))


def _get_run_progress_key(spec: TableSpec, options: WriteOptions) -> str | None:
    return progress_key(spec.name, options.run_id and f"run {options.run_id}")


def _validate_row_count(count: int) -> None:
    if count < 0:
        raise ValueError("the row count must not be negative")


def _compute_task_count(spark: SparkSession, num_values: int) -> int:
    num_waves = math.ceil(num_values / (get_total_cores(spark) * MAX_TASK_VALUES))
    return max(
        1, min(num_waves * get_total_cores(spark), num_values // MIN_TASK_VALUES)
    )


def _compute_batch_concurrency(
    spark: SparkSession, spec: TableSpec, batch_size: int
) -> int:
    """Return how many batches saturate all cores. A partitioned batch has one write task per partition."""
    num_tasks = _compute_task_count(spark, batch_size * len(spec.columns))
    if spec.layout.fields:
        num_tasks = min(num_tasks, spec.layout.buckets)
    return min(MAX_CONCURRENT_BATCHES, math.ceil(get_total_cores(spark) / num_tasks))


def get_resume_point(store: Store, spec: TableSpec) -> tuple[TableSpec, int]:
    """Return the spec and starting ordinal that continue from the table's existing rows.

    Without a sequence column, ordinals only need to be unused, even after rows have been deleted.
    """
    table = store.table(spec.name)
    if not table.paths:
        return spec, 1
    sequence_spec = next(
        (
            column_spec
            for column_spec in spec.columns
            if isinstance(column_spec.generator, Sequence)
        ),
        None,
    )
    if sequence_spec is None:
        return spec, max(
            store.progress(get_next_ordinal_key(spec.name), 1), table.read().count() + 1
        )

    start = sequence_spec.generator.start
    step = sequence_spec.generator.step
    agg_func = F.max if step > 0 else F.min
    last_value = (
        table.read().agg(agg_func(column(sequence_spec.name).cast("bigint"))).first()[0]
    )
    if last_value is None:
        return spec, 1
    num_steps, remainder = divmod(last_value - start, step)
    aligned_spec = replace(sequence_spec, generator=Sequence(start + remainder, step))
    return spec.with_columns(aligned_spec), num_steps + 2
