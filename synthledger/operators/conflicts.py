"""Resolve key conflicts between batches.

A batch fails if an earlier batch that passed claims one of its keys. Most failures are found with
a join: they share a key with a batch that has no earlier conflict itself. The remaining verdicts
form dependency chains of arbitrary length, so one join per dependency would not scale. Instead,
their (batch, key) rows are range-partitioned into bounded blocks of consecutive batches. One task
scans each block in order, resolving whole chains at once and leaving open only the batches that
depend on an earlier block. The verdicts are then propagated with a join, and the unresolved
batches are scanned again. Each iteration resolves at least the first block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from synthledger.operators.frames import union_all
from synthledger.operators.joins import skew_aware_join
from synthledger.session import materialize

KEY_USES_PER_BLOCK = 1_000_000

# In ascending order of precedence, for merging the verdicts of a batch that spans several blocks.
PASSED, OPEN, FAILED = range(3)


def find_conflicting_batches(
    batch_keys_df: DataFrame, rows_per_block: int = KEY_USES_PER_BLOCK
) -> DataFrame:
    """Return the `batch_id` of each batch that fails because of a key conflict.

    `batch_keys_df` has one row per `batch_id` and `key_hash`. Its `claims` column indicates whether
    the batch would claim the key if it passed.
    """
    conflicts_df = materialize(_get_contested_uses(batch_keys_df))
    failed_dfs = [materialize(_find_immediate_failures(conflicts_df))]
    batch_keys_df = skew_aware_join(
        conflicts_df.drop("first_claimer"), failed_dfs[0], ["batch_id"], "anti"
    )
    while True:
        conflicts_df = materialize(_get_contested_uses(batch_keys_df))
        row_count, min_batch_id = conflicts_df.agg(
            count("*"), F.min("batch_id")
        ).first()
        if not row_count:
            break
        verdicts_df = materialize(
            _resolve_batch_verdicts(
                conflicts_df, min_batch_id, math.ceil(row_count / rows_per_block)
            )
        )
        failed_dfs.append(
            verdicts_df.filter(col("verdict") == FAILED).select("batch_id")
        )
        if (
            row_count <= rows_per_block
            or verdicts_df.filter(col("verdict") == OPEN).isEmpty()
        ):
            break
        newly_failed_df, batch_keys_df = _propagate_verdicts(conflicts_df, verdicts_df)
        failed_dfs.append(newly_failed_df)
    return union_all(failed_dfs)


def _get_contested_uses(batch_keys_df: DataFrame) -> DataFrame:
    """Return the rows involved in a potential key conflict, each with the key's `first_claimer`."""
    conflicting_keys_df = (
        batch_keys_df.groupBy("key_hash")
        .agg(
            F.min(when(col("claims"), col("batch_id"))).alias("first_claimer"),
            F.max("batch_id").alias("last_user"),
        )
        .filter(col("first_claimer") < col("last_user"))
        .drop("last_user")
    )
    joined_df = skew_aware_join(
        batch_keys_df, conflicting_keys_df, ["key_hash"], "inner"
    )
    return joined_df.filter(col("batch_id") >= col("first_claimer"))


def _find_immediate_failures(conflicts_df: DataFrame) -> DataFrame:
    """Return the batches that use a key claimed by an earlier batch that is certain to pass.

    A batch is certain to pass if none of its keys has an earlier claimer.
    """
    has_earlier_claimer = col("first_claimer") < col("batch_id")
    batches_df = conflicts_df.groupBy("batch_id").agg(
        bool_or(has_earlier_claimer).alias("rivalled")
    )
    passed_df = batches_df.filter(~col("rivalled")).select(
        col("batch_id").alias("first_claimer")
    )
    failed_df = skew_aware_join(
        conflicts_df.filter(has_earlier_claimer), passed_df, ["first_claimer"], "semi"
    )
    return failed_df.select("batch_id").distinct()


def _resolve_batch_verdicts(
    conflicts_df: DataFrame, min_batch_id: int, num_blocks: int
) -> DataFrame:
    """Return a `verdict` per batch. Batch `min_batch_id` has no earlier conflict and always passes."""

    def resolve_block(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_batches = list(record_batches)
        if not record_batches:
            return
        block = pa.Table.from_batches(record_batches)
        key_ids = (
            block["key_hash"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        row_batch_ids, first_claimers, claims_key = (
            block[name].to_numpy() for name in ("batch_id", "first_claimer", "claims")
        )
        batch_ids, offsets = np.unique(row_batch_ids, return_index=True)
        # The block's first batch may have started in the previous block, so treat it as external.
        external_verdicts = np.select(
            [first_claimers == min_batch_id, first_claimers <= batch_ids[0]],
            [FAILED, OPEN],
            PASSED,
        )
        verdicts = np.maximum.reduceat(
            np.where(first_claimers < row_batch_ids, external_verdicts, PASSED), offsets
        )
        # Per key, the verdict that the claims seen so far in this block imply for a later batch.
        key_verdicts = np.full(len(key_ids), PASSED)
        for i, batch_slice in enumerate(
            map(slice, offsets[1:], [*offsets[2:], None]), 1
        ):
            verdicts[i] = max(verdicts[i], key_verdicts[key_ids[batch_slice]].max())
            if verdicts[i] != FAILED:
                key_verdicts[key_ids[batch_slice][claims_key[batch_slice]]] = (
                    FAILED if verdicts[i] == PASSED else OPEN
                )
        yield pa.record_batch(
            [batch_ids, verdicts.astype(np.int32)], ["batch_id", "verdict"]
        )

    return (
        conflicts_df.repartitionByRange(num_blocks, "batch_id", "key_hash")
        .sortWithinPartitions("batch_id")
        .mapInArrow(resolve_block, "batch_id bigint, verdict int")
        .groupBy("batch_id")
        .agg(F.max("verdict").alias("verdict"))
    )


def _propagate_verdicts(
    conflicts_df: DataFrame, verdicts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the open batches that lose a key to a passed batch, and the rows of those still open."""
    joined_df = materialize(
        skew_aware_join(conflicts_df, verdicts_df, ["batch_id"], "inner")
    )
    claimed_df = joined_df.filter((col("verdict") == PASSED) & col("claims"))
    claimed_df = claimed_df.select("key_hash", col("batch_id").alias("winner"))
    unresolved_df = joined_df.filter(col("verdict") == OPEN).select(
        "batch_id", "key_hash", "claims"
    )
    failed_df = materialize(
        skew_aware_join(unresolved_df, claimed_df, ["key_hash"], "inner")
        .filter(col("winner") < col("batch_id"))
        .select("batch_id")
        .distinct()
    )
    return failed_df, skew_aware_join(unresolved_df, failed_df, ["batch_id"], "anti")
