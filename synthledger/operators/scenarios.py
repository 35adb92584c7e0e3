"""Run a scenario's steps against a store."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from synthledger.operators.generation import WriteOptions, generate, prepare_table
from synthledger.operators.maintenance import TableSummary, compact, summarize
from synthledger.operators.transform import (
    apply_batches,
    count_non_empty_batches,
    lookup_tables,
    transform_table,
)
from synthledger.plans.generators import GenerationContext
from synthledger.plans.scenarios import GenerateStep, Scenario, Step
from synthledger.session import Stopwatch, run_concurrently
from synthledger.sources.store import Store, progress_key

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepReport:
    """Metrics for one scenario step."""

    table: str
    rows_inserted: int
    batches_applied: int
    duration_ms: float


@dataclass(frozen=True)
class ScenarioReport:
    """Step metrics and final table summaries for a scenario run."""

    steps: list[StepReport]
    tables: list[TableSummary]
    optimize_ms: float

    @property
    def rows_inserted(self) -> int:
        return sum(step.rows_inserted for step in self.steps)


def run_scenario(
    store: Store,
    scenario: Scenario,
    context: GenerationContext,
    options: WriteOptions = WriteOptions(),
    *,
    optimize: bool = True,
) -> ScenarioReport:
    """Run the steps in order, optionally compact each affected table once, and summarize them."""
    context.require_lists(scenario.list_names())
    step_reports = []
    for index, step in enumerate(scenario.steps):
        label = f"{step.table_name}/step {index}"
        step_options = replace(
            options, run_id=options.run_id and f"{options.run_id}/{label}"
        )
        step_reports.append(
            _run_step(store, step, context, step_options, f"{context.seed}/{label}")
        )

    stopwatch = Stopwatch()
    if optimize:
        run_concurrently(store.spark, partial(compact, store), scenario.table_names)
    optimize_ms = stopwatch.ms
    table_summaries = run_concurrently(
        store.spark, summarize, map(store.table, scenario.table_names)
    )
    for report in (*step_reports, *table_summaries):
        log.info("%s", report)
    return ScenarioReport(step_reports, table_summaries, optimize_ms)


def _run_step(
    store: Store,
    step: Step,
    context: GenerationContext,
    options: WriteOptions,
    seed: str,
) -> StepReport:
    stopwatch = Stopwatch()
    batches = step.transformations
    transform_progress_key = progress_key(
        step.table_name, options.run_id and f"transformed {options.run_id}"
    )
    written_batches, fused_transform = [], None

    if isinstance(step, GenerateStep):
        if _can_fuse_transforms(store, step, options, transform_progress_key):
            tables = lookup_tables(store, batches)
            fused_transform = partial(
                apply_batches, batches=batches, key=step.key, seed=seed, tables=tables
            )
        written_batches = generate(
            store, step.table, step.row_count, context, options, fused_transform
        )

    if fused_transform is None and store.progress(transform_progress_key) is None:
        progress = (
            {transform_progress_key: "by rewrite"} if transform_progress_key else None
        )
        transform_table(
            store, step.table_name, batches, key=step.key, seed=seed, progress=progress
        )
    rows_inserted = sum(batch.rows for batch in written_batches)
    return StepReport(
        step.table_name, rows_inserted, count_non_empty_batches(batches), stopwatch.ms
    )


def _can_fuse_transforms(
    store: Store,
    step: GenerateStep,
    options: WriteOptions,
    transform_progress_key: str | None,
) -> bool:
    """Return whether rows can be transformed during generation, avoiding a table rewrite.

    This requires that the table has no existing rows to transform and that no lookup reads the
    table itself. The decision is recorded so that a resumed run uses the same strategy.
    """
    if store.progress(transform_progress_key) == "while generating":
        return True
    has_self_lookup = any(
        step.table_name in batch.lookup_tables for batch in step.transformations
    )
    if has_self_lookup or not count_non_empty_batches(step.transformations):
        return False
    if prepare_table(store, step.table, options).paths:
        return False
    if transform_progress_key:
        store.commit([], {transform_progress_key: "while generating"})
    return True
