"""Load the value lists that generators sample from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from synthledger.operators.ranking import numbered
from synthledger.plans.generators import TableBackedList, ValueList

# Lists up to this size are inlined as literals in the query plan, which is sent to every task.
MAX_CONSTANT_ENTRIES = 100_000


def load_value_lists(
    entries_df: DataFrame,
    names: Iterable[str],
    max_inline_entries: int = MAX_CONSTANT_ENTRIES,
) -> dict[str, ValueList]:
    """Load the named lists from a (`list_name`, `entry_no`, `entry`) table, ordered by `entry_no`.

    A list too large to inline stays a DataFrame and is joined; the generated rows are the same.
    """
    names = list(names)
    filtered_df = entries_df.filter(col("list_name").isin(names)).select(
        "list_name", "entry_no", "entry"
    )
    rows = sorted(filtered_df.take(max_inline_entries + 1)) if names else []
    if len(rows) <= max_inline_entries:
        return {
            name: tuple(entry for list_name, _, entry in rows if list_name == name)
            for name in names
        }
    if len(names) > 1:
        return {
            name: load_value_lists(entries_df, [name], max_inline_entries)[name]
            for name in names
        }
    indexed_df = numbered(filtered_df, ["entry_no"]).select("position", "entry")
    return {names[0]: TableBackedList(indexed_df, filtered_df.count())}
