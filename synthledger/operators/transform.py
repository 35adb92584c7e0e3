"""Apply any number of declared transformation batches in a single pass over the table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from synthledger.functions.columns import column, quoted, require_columns
from synthledger.functions.draws import DEFAULT_SEED, RandomStream
from synthledger.functions.text import render_template, lower_case, inject_typo
from synthledger.operators.joins import skew_aware_join
from synthledger.plans.transformations import (
    TransformBatch,
    Lookup,
    Mutate,
    Swap,
    Template,
)
from synthledger.sources.store import Progress, Store

_ROW_KEY = "_row_key"
_MATCH_KEY = "_match_key"


def apply_batches(
    rows: DataFrame,
    batches: Iterable[TransformBatch],
    *,
    key: Sequence[str] = (),
    seed: int | str = DEFAULT_SEED,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply batches in order, each to the output of the previous one.

    Random draws depend on `seed` and the `key` columns (the first column by default); they are
    independent across rows as long as the key is unique. `tables` holds the lookup tables.
    """
    keyed_df = rows.withColumn(
        _ROW_KEY, xxhash64(*map(quoted, key or rows.columns[:1]))
    )
    for index, batch in enumerate(batches):
        keyed_df = _apply_batch(
            keyed_df,
            batch,
            RandomStream(seed, _ROW_KEY) / "batch" / index,
            tables or {},
        )
    return keyed_df.drop(_ROW_KEY)


def transform_table(
    store: Store,
    table_name: str,
    batches: Sequence[TransformBatch],
    *,
    key: Sequence[str] = (),
    seed: int | str = DEFAULT_SEED,
    tables: Mapping[str, DataFrame] | None = None,
    progress: Progress | None = None,
) -> int:
    """Rewrite a stored table in one commit and return the number of non-empty batches.

    Lookup tables missing from `tables` are read from the store.
    """
    batch_count = count_non_empty_batches(batches)
    if batch_count:
        table = store.table(table_name)
        tables = lookup_tables(store, batches, tables)
        transformed_df = apply_batches(
            table.read(), batches, key=key, seed=seed, tables=tables
        )
        require_columns(
            table.definition.schema.names,
            transformed_df.columns,
            f"a rewrite of {table_name}",
        )
        store.commit([table.overwrite(transformed_df)], progress)
    return batch_count


def count_non_empty_batches(batches: Iterable[TransformBatch]) -> int:
    """Count the batches that contain at least one transformation."""
    return sum(1 for batch in batches if batch.transformations)


def lookup_tables(
    store: Store,
    batches: Iterable[TransformBatch],
    overrides: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return the lookup tables the batches use, from `overrides` or otherwise from the store."""
    overrides = overrides or {}
    names = {name for batch in batches for name in batch.lookup_tables}
    return {
        name: overrides[name] if name in overrides else store.read(name)
        for name in names
    }


def _apply_batch(
    rows: DataFrame,
    batch: TransformBatch,
    rng: RandomStream,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    steps = list(enumerate(batch.transformations))
    for index, step in steps:
        require_columns(rows.columns, step.reads, f"a {type(step).__name__.lower()}")
        if isinstance(step, Swap):
            rows = rows.withColumns(_build_swap_columns(step, rng / index))

    assignments: dict[str, Column] = {}
    match_cols: list[str] = []
    for index, step in steps:
        match step:
            case Template():
                rendered = render_template(step.template)
                assignments[step.column] = (
                    lower_case(rendered) if step.lowercase else rendered
                )
            case Mutate():
                assignments |= _build_mutation_columns(step, rng / index)
            case Lookup():
                match_cols.append(f"_match_{index}")
                rows = _join_lookup(rows, step, tables, match_cols[-1])
                assignments[step.column] = _looked_up(step, col(match_cols[-1]))
    return rows.withColumns(assignments).drop(*match_cols)


def _build_swap_columns(swap: Swap, rng: RandomStream) -> dict[str, Column]:
    should_swap = rng.chance(swap.probability)
    first = column(swap.column1)
    second = column(swap.column2)
    assignments = {
        swap.column1: when(should_swap, second).otherwise(first),
        swap.column2: when(should_swap, first).otherwise(second),
    }
    return assignments | ({swap.record_as: should_swap} if swap.record_as else {})


def _build_mutation_columns(mutate: Mutate, rng: RandomStream) -> dict[str, Column]:
    should_mutate = (rng / "hit").chance(mutate.probability)
    operation = when(should_mutate, (rng / "kind").choice(mutate.operations)).otherwise(
        "none"
    )
    assignments = {
        mutate.column: inject_typo(column(mutate.column), operation, rng / "position")
    }
    return assignments | ({mutate.record_as: operation} if mutate.record_as else {})


def _join_lookup(
    rows: DataFrame, lookup: Lookup, tables: Mapping[str, DataFrame], match_col: str
) -> DataFrame:
    """Left-join the lookup table, adding `match_col`: a struct of the value, or null if unmatched."""
    if lookup.from_table not in tables:
        raise ValueError(f"a lookup names the unknown table {lookup.from_table}")
    lookup_df = tables[lookup.from_table]
    required_cols = [lookup.lookup_column, lookup.from_column]
    require_columns(
        lookup_df.columns, required_cols, f"a lookup in {lookup.from_table}"
    )

    left_key = column(lookup.target_column)
    right_key = column(lookup.lookup_column)
    key_type = (
        rows.select(left_key).union(lookup_df.select(right_key)).schema[0].dataType
    )
    entries_df = lookup_df.filter(right_key.isNotNull()).select(
        right_key.cast(key_type).alias(_MATCH_KEY),
        struct(column(lookup.from_column).alias("value")).alias(match_col),
    )
    duplicate = entries_df.groupBy(_MATCH_KEY).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"the lookup table {lookup.from_table} repeats the key {duplicate[0]!r}"
        )
    keyed_df = rows.withColumn(_MATCH_KEY, left_key.cast(key_type))
    return skew_aware_join(keyed_df, entries_df, [_MATCH_KEY], "left").drop(_MATCH_KEY)


def _looked_up(lookup: Lookup, match: Column) -> Column:
    if lookup.keep_on_miss:
        return when(match.isNull(), column(lookup.column)).otherwise(match["value"])
    return match["value"]
