"""Process a stream's files in key order, regardless of modification time.

Spark selects a limited number of files per trigger by modification time, which gives an arbitrary
order for files that were copied or written concurrently. If files with lower keys are still
pending, a trigger reads those in place of the same number of files Spark selected. Determining the
order only scans the backlog's key column; no rows are sorted or copied.

Spark cannot apply column pruning to a micro-batch, so every action rereads all of its columns. The
stream therefore carries only the keys, and full rows are read directly from the files to process.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count, takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from synthledger.functions.columns import column
from synthledger.sources.feeds import (
    FILE_COL,
    FileKeyRange,
    ParquetStreamSource,
    get_file_key_ranges,
)
from synthledger.sources.folders import HadoopFolder
from synthledger.sources.inputs import file_uri_column, get_input_files, create_small_df
from synthledger.sources.store import Staged, Store
from synthledger.streaming.runner import StageFunction

ROW = "_row"
_FILE_NUMBER_COL = "_file_number"


@dataclass(frozen=True)
class BacklogSlice:
    """The `rows` of the oldest pending `files`, with file URI (`FILE_COL`) and row index (`ROW`)."""

    rows: DataFrame
    files: list[FileKeyRange]
    key: str

    @property
    def size(self) -> int:
        return sum(file.rows for file in self.files)

    def numbered(self, output_col: str) -> DataFrame:
        """Return the rows with a zero-based row number in key order as `output_col`.

        Only the keys are sorted, per file unless key ranges overlap. The full rows are then streamed
        through a hash join to get their numbers, so no task buffers them, however wide they are.
        """
        offsets = []
        row_count = 0
        offset = 0
        max_key = self.files[0].first
        for file_number, file in enumerate(self.files):
            offset = row_count if file.first >= max_key else offset
            offsets.append(
                {FILE_COL: file.file, _FILE_NUMBER_COL: file_number, output_col: offset}
            )
            row_count = row_count + file.rows
            max_key = max(max_key, file.last)
        schema_ddl = f"{FILE_COL} string, {_FILE_NUMBER_COL} int, {output_col} long"
        join_keys = [_FILE_NUMBER_COL, ROW]
        offsets_df = create_small_df(self.rows.sparkSession, offsets, schema_ddl)
        df = self.rows.join(broadcast(offsets_df), FILE_COL, "left")
        row_number = F.row_number().over(
            Window.partitionBy(output_col).orderBy(self.key, *join_keys)
        )
        row_numbers_df = df.select(
            *join_keys, (col(output_col) + row_number - 1).alias(output_col)
        )
        return (
            df.drop(output_col)
            .join(row_numbers_df.hint("shuffle_hash"), join_keys)
            .drop(_FILE_NUMBER_COL)
        )


class Backlog:
    """A queue of a stream's files, ordered by the integer column `key`.

    The order is persisted in manifests under `stream_dir`. Late-arriving files are queued after
    those already registered, so they are never skipped.
    """

    def __init__(
        self, store: Store, stream_dir: str, source: ParquetStreamSource, key: str
    ) -> None:
        self._store = store
        self._source = source
        self._key = key
        self._notes = HadoopFolder(store.spark, f"{stream_dir}/order")
        self._taken = f"files taken by {stream_dir.removeprefix(store.root)}"
        manifest_names = list(takewhile(self._notes.contains, map(str, count())))
        manifests = map(json.loads, self._notes.read_texts(manifest_names))
        self._files = [
            FileKeyRange(*file) for manifest in manifests for file in manifest
        ]
        self._known = {file.file for file in self._files}
        self._next_note = count(len(manifest_names))

    def stream(self) -> DataFrame:
        """Return the stream of keys and file URIs to use with an `in_order` stage function."""
        return self._source.stream().select(
            column(self._key), file_uri_column().alias(FILE_COL)
        )

    def in_order(
        self, stage_fn: Callable[[BacklogSlice, int], list[Staged]]
    ) -> StageFunction:
        """Wrap `stage_fn` to receive the oldest pending files, as many as the trigger selected."""

        def stage_oldest_files(batch_df: DataFrame, batch_id: int) -> list[Staged]:
            trigger_files = get_file_key_ranges(batch_df, self._key)
            offset = self._store.progress(self._taken, 0)
            self._note_new_files(trigger_files)
            next_files = self._files[offset : offset + len(trigger_files)]
            if not next_files:
                return []
            next_files.sort()
            # Use the stream's own session, which is configured for wide rows.
            source = replace(self._source, spark=batch_df.sparkSession)
            df = _with_row_index(
                source.read(_escape_glob(file.file) for file in next_files)
            )
            first_batch, *other_batches = stage_fn(
                BacklogSlice(df, next_files, self._key), batch_id
            )
            return [
                first_batch + Staged([], {self._taken: offset + len(next_files)}),
                *other_batches,
            ]

        return stage_oldest_files

    def is_empty(self) -> bool:
        """Return whether all registered files have been consumed."""
        return self._store.progress(self._taken, 0) == len(self._files)

    def _note_new_files(self, trigger_files: list[FileKeyRange]) -> None:
        new_files = [file for file in trigger_files if file.file not in self._known]
        if not new_files:
            return
        if (
            pending_uris := get_input_files(self._source.read())
            - self._known
            - {file.file for file in new_files}
        ):
            new_files = sorted(
                new_files
                + get_file_key_ranges(self._source.read(pending_uris), self._key)
            )
        self._notes.publish_text(str(next(self._next_note)), json.dumps(new_files))
        self._files += new_files
        self._known.update(file.file for file in new_files)


def _escape_glob(uri: str) -> str:
    """Escape glob characters in a file URI so that readers treat it as a literal path."""
    return quote(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)))


def _with_row_index(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW, col("_metadata.row_index"))
