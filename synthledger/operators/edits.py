"""Delete and update rows of a stored table using copy-on-write.

A column-pruned scan first finds the files that contain matching rows. Only those files are
rewritten, in a single commit; all other files, and therefore whole partitions, are left untouched.

Full-width rows are never shuffled for a condition or a small key set. A large key set is matched
in the pruned scan, and the full-width rows are then joined to their matches by file. This takes
one shuffle, which hot keys cannot skew and which leaves the rows grouped by partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from synthledger.functions.columns import column, quoted, require_columns
from synthledger.operators.frames import union_all
from synthledger.operators.joins import skew_aware_join
from synthledger.session import default_settings, can_broadcast, materialize
from synthledger.sources.store import Store
from synthledger.sources.tables import FILE_PATH_COL, MAX_LISTED_FILES, TableSnapshot

Rewrite = Callable[[DataFrame], DataFrame]

# Marker column: non-null for matching rows and null for all others.
_MATCH_COLUMN = "_hit"
# Row location columns: file path, numeric file id and row index within the file.
_FILE = "_file"
_FILE_NUMBER = "_file_number"
_PLACE = "_place"

# Allow a join on file and row index to use inputs that are partitioned by file alone.
_JOIN_BY_FILE_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class _Selection:
    """The matching rows of a table: the `files` that contain them and a function to `mark` them.

    `files` is None if there are too many to list.
    """

    table: TableSnapshot
    files: list[Row] | None
    row_count: int
    mark: Rewrite

    def marked(self, files: list[Row] | None) -> DataFrame:
        """Return all rows of `files`, or of the whole table if None, with matching rows marked."""
        snapshot = (
            self.table
            if files is None
            else self.table.only(file.path for file in files)
        )
        rows = self.mark(_with_row_locations(snapshot))
        # Without limit(0), Spark would read and shuffle all markers before finding no files to scan.
        return rows if snapshot.paths else rows.limit(0)


def delete_where(store: Store, table_name: str, condition: Column) -> int:
    """Delete the rows where `condition` is true and return the number deleted."""
    return _delete_selection(
        store, _select_by_condition(store.table(table_name), condition)
    )


def delete_matching(store: Store, table_name: str, keys_df: DataFrame) -> int:
    """Delete the rows that match `keys_df` on all of its columns and return the number deleted."""
    markers_df = keys_df.distinct().withColumn(_MATCH_COLUMN, lit(True))
    return _delete_selection(
        store, _select_by_join(store.table(table_name), markers_df)
    )


def update_where(
    store: Store, table_name: str, condition: Column, assignments: Mapping[str, object]
) -> int:
    """Set columns to constants or expressions where `condition` is true; return the match count."""
    return _update_selection(
        store, _select_by_condition(store.table(table_name), condition), assignments
    )


def update_matching(
    store: Store, table_name: str, updates_df: DataFrame, key: str
) -> int:
    """Update rows with the other columns of `updates_df`, joining on `key`; return the match count.

    `key` must be unique in `updates_df`. Nulls overwrite existing values like any other value.
    """
    update_columns = [name for name in updates_df.columns if name != key]
    markers_df = updates_df.select(
        quoted(key), struct(*map(quoted, update_columns)).alias(_MATCH_COLUMN)
    )
    assignments = {name: col(_MATCH_COLUMN)[name] for name in update_columns}
    return _update_selection(
        store, _select_by_join(store.table(table_name), markers_df), assignments
    )


def _with_row_locations(table: TableSnapshot) -> DataFrame:
    """Return the table's rows with their file path and row index within that file."""
    location_columns = {_FILE: col(FILE_PATH_COL), _PLACE: col("_metadata.row_index")}
    return table.scan.withColumns(location_columns).drop(*table.layout.names)


def _select_by_condition(table: TableSnapshot, condition: Column) -> _Selection:
    return _select_by_marker(
        table, lambda rows: rows.withColumn(_MATCH_COLUMN, when(condition, True))
    )


def _select_by_marker(table: TableSnapshot, mark_matches: Rewrite) -> _Selection:
    count_exprs = (count(_MATCH_COLUMN).alias("hits"), count("*").alias("rows"))
    return _select(
        table,
        mark_matches(_with_row_locations(table)).groupBy(_FILE).agg(*count_exprs),
        mark_matches,
    )


def _select_by_join(table: TableSnapshot, markers_df: DataFrame) -> _Selection:
    """Select rows with a join, choosing the strategy from the materialized size of `markers_df`."""
    markers_df, key = materialize(markers_df), markers_df.drop(_MATCH_COLUMN).columns
    if can_broadcast(markers_df):
        return _select_by_marker(
            table, lambda rows: skew_aware_join(rows, markers_df, key, "left")
        )

    row_counts_df = (
        _with_row_locations(table).groupBy(_FILE).agg(count("*").alias("rows"))
    )
    files_df = materialize(
        row_counts_df.withColumn(_FILE_NUMBER, monotonically_increasing_id())
    )
    matches_df = materialize(
        _locate_matched_rows(_with_row_locations(table), files_df, markers_df, key)
    )

    def mark_matches(rows: DataFrame) -> DataFrame:
        # Repeated paths compress well on disk, so `matches_df` may only appear small enough to broadcast.
        matches_by_file_df = matches_df.repartition(_FILE).hint("merge")
        return rows.repartition(_FILE).join(matches_by_file_df, [_FILE, _PLACE], "left")

    count_exprs = (count(_MATCH_COLUMN).alias("hits"), F.sum("rows").alias("rows"))
    return _select(
        table,
        union_all([files_df, matches_df]).groupBy(_FILE).agg(*count_exprs),
        mark_matches,
    )


def _locate_matched_rows(
    rows: DataFrame, files_df: DataFrame, markers_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the file path, row index and marker of each matching row.

    A numeric id replaces the file path during the join. Spark sizes tasks by compressed shuffle
    size, where repeated paths are negligible even though they would be most of what a task sorts.
    """
    files_df = broadcast(files_df.select(_FILE, _FILE_NUMBER))
    matches_df = skew_aware_join(
        rows.join(files_df, _FILE, "left").drop(_FILE), markers_df, key, "inner"
    )
    return matches_df.join(files_df, _FILE_NUMBER, "left").select(
        _FILE, _PLACE, _MATCH_COLUMN
    )


def _select(
    table: TableSnapshot, file_counts_df: DataFrame, mark_matches: Rewrite
) -> _Selection:
    """List the files (`path`) with matches, given per-file match (`hits`) and total (`rows`) counts."""
    matched_files_df = file_counts_df.withColumnRenamed(_FILE, "path").filter(
        col("hits") > 0
    )
    files = matched_files_df.take(MAX_LISTED_FILES + 1) if table.paths else []
    if len(files) > MAX_LISTED_FILES:
        return _Selection(
            table, None, matched_files_df.agg(F.sum("hits")).first()[0], mark_matches
        )
    return _Selection(table, files, sum(file.hits for file in files), mark_matches)


def _delete_selection(store: Store, selection: _Selection) -> int:
    if selection.row_count:
        # A file whose rows all match is removed from the table without being read.
        partially_matched_files = selection.files and [
            file for file in selection.files if file.hits < file.rows
        ]
        _rewrite_files(
            store,
            selection,
            selection.marked(partially_matched_files).filter(isnull(_MATCH_COLUMN)),
        )
    return selection.row_count


def _update_selection(
    store: Store, selection: _Selection, assignments: Mapping[str, object]
) -> int:
    require_columns(selection.table.definition.schema.names, assignments, "the update")
    if selection.row_count:
        update_exprs = {
            name: when(isnull(_MATCH_COLUMN), column(name)).otherwise(value)
            for name, value in assignments.items()
        }
        rows = selection.marked(selection.files).withColumns(update_exprs)
        moved = not set(assignments).isdisjoint(selection.table.layout.sources)
        _rewrite_files(store, selection, rows, moved=moved)
    return selection.row_count


def _rewrite_files(
    store: Store, selection: _Selection, rows: DataFrame, *, moved: bool = False
) -> None:
    """Replace the selected files, repartitioning the rows if they may have `moved` between partitions."""
    table, files = selection.table, selection.files
    with default_settings(store.spark, _JOIN_BY_FILE_CONF):
        if files is None:
            change = table.overwrite(rows, arranged=not moved)
        else:
            change = table.rewrite(
                [file.path for file in files], rows, arranged=not moved
            )
    store.commit([change])
