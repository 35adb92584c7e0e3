"""Apply Python functions to Arrow batches of text in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from synthledger.functions.columns import column

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches() -> None:
    """Limit the session's Arrow batch size to SLICE_BYTES, unless the user has configured one.

    Spark's default 64 MB batch is buffered several times, in JVM off-heap memory and in the Python
    worker. The setting is not restored, because the caller executes the plan later.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused by other operators."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def valid_utf8_text() -> Column:
    """Return the `text` column as valid UTF-8, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_bytes() -> Column:
    """Return the `text` column as binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def batch_slices(texts: pa.Array) -> list[slice]:
    """Split an array into slices of about SLICE_BYTES each, plus at most one oversized text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text_col: Column, return_type: str
) -> Column:
    """Apply `func`, which returns one `return_type` value per text, as an Arrow UDF."""

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in batch_slices(batch)]
        )
        release_memory()
        return result

    use_small_batches()
    # The UDF is deterministic, but marking it otherwise stops a later filter from re-evaluating it.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(text_col)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` to `rows` as columns, replacing any of the same name."""
    field_names = rows.select(struct_col).schema[0].dataType.names
    other_columns = struct(*map(column, rows.drop(*field_names).columns))
    return rows.select(other_columns.alias("row"), struct_col.alias("new")).select(
        "row.*", "new.*"
    )
