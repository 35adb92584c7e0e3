"""Uniqueness and amount checks for writes, with three policies for handling violations.

A business key may be claimed only once, and an amount must not be negative; zero and null are
valid. The amount check applies to individual rows, not to a running balance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    raise_error,
    row_number,
    when,
    xxhash64,
)

from synthledger.functions.keys import single_write_hash
from synthledger.operators.conflicts import find_conflicting_batches
from synthledger.operators.frames import union_with_labels, union_all
from synthledger.operators.joins import matching, skew_aware_join, prefilter_by_keys
from synthledger.schemas import UNIQUE_CONSTRAINT_NAME
from synthledger.session import can_broadcast, materialize
from synthledger.sources.buckets import BucketedTable

# A claims DataFrame, or a bucketed index of claimed key hashes built by `claim_index`.
Claims = DataFrame | BucketedTable

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
NEGATIVE = "negative_amount"
BATCH_FAILED = "batch_failed"


@dataclass(frozen=True)
class Violation:
    """A failed batch, its offending key and reason (`claimed_key`, `repeated_key` or `negative_amount`)."""

    batch_id: int
    reason: str
    key_hash: str


def is_negative() -> Column:
    return coalesce(col("amount") < 0, lit(False))


def get_business_key_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on business keys, with their hash column renamed to `key_hash`."""
    key_claims_df = claims.filter(col("name_of_uniqueness") == UNIQUE_CONSTRAINT_NAME)
    return key_claims_df.withColumnRenamed("key_fields_hash", "key_hash")


def _prefilter_claimed_hashes(
    claims: Sequence[Claims], hashed_df: DataFrame
) -> DataFrame:
    """Return the claimed hashes, filtering out most of those absent from `hashed_df`.

    A bucketed index is joined without being shuffled. A plain DataFrame is prefiltered if 64-bit
    digests of the keys are small enough to broadcast.
    """

    def prefilter_source(source: Claims) -> DataFrame:
        if isinstance(source, BucketedTable):
            return source.matching(hashed_df)
        digest = xxhash64("key_hash").alias("digest")
        claimed_df = get_business_key_claims(source).select("key_hash", digest)
        return prefilter_by_keys(claimed_df, hashed_df.select(digest)).drop("digest")

    return union_all(map(prefilter_source, claims))


def find_conflicting_keys(hashed_df: DataFrame, *claims: Claims) -> DataFrame:
    """Return each `key_hash` that occurs more than once across the requests and claims.

    `_claims` is the number of existing claims and `_winner` is the earliest valid request id.
    """
    candidates_df = hashed_df.select(
        "key_hash", when(~is_negative(), col("request_id")).alias("bid")
    )
    claimed_df = _prefilter_claimed_hashes(claims, hashed_df).withColumn(
        "claim", lit(True)
    )
    return (
        union_all([candidates_df, claimed_df])
        .groupBy("key_hash")
        .agg(
            F.min("bid").alias("_winner"),
            count("claim").alias("_claims"),
            count("*").alias("parties"),
        )
        .filter(col("parties") > 1)
        .drop("parties")
    )


def check_each(requests: DataFrame, *claims: Claims) -> DataFrame:
    """Add `key_hash` and `outcome`, validating each request individually in `request_id` order.

    An unclaimed key goes to its earliest request with a valid amount, so a per-key minimum replaces
    a sort. The requests and conflicting keys are materialized, so the result is the same on every
    read. The result itself is materialized only if their join requires a shuffle.
    """
    hashed_df = materialize(requests.withColumn("key_hash", single_write_hash()))
    conflicts_df = materialize(find_conflicting_keys(hashed_df, *claims))
    is_duplicate = (col("_claims") > 0) | (col("_winner") < col("request_id"))
    outcome = (
        when(is_duplicate, DUPLICATE).when(is_negative(), NEGATIVE).otherwise(ACCEPTED)
    )
    joined_df = skew_aware_join(hashed_df, conflicts_df, ["key_hash"], "left")
    result_df = joined_df.select(*hashed_df.columns, outcome.alias("outcome"))
    return result_df if can_broadcast(conflicts_df) else materialize(result_df)


def check_grouped(requests: DataFrame, *claims: Claims) -> DataFrame:
    """Add `key_hash` and `outcome`, validating batches in `batch_id` order.

    A duplicate key fails the whole batch, while a negative amount fails only its row. A failed
    batch claims no keys, which can allow a later batch to pass. The result is materialized.
    """
    hashed_df = requests.withColumn("key_hash", single_write_hash())
    batch_id = coalesce("batch_id", raise_error("a grouped request needs a batch_id"))
    batch_keys_df = materialize(
        hashed_df.groupBy(batch_id.alias("batch_id"), "key_hash").agg(
            count("*").alias("copies"), bool_or(~is_negative()).alias("claims")
        )
    )
    repeated_df = batch_keys_df.filter(col("copies") > 1)
    already_claimed_df = matching(
        batch_keys_df, _prefilter_claimed_hashes(claims, batch_keys_df)
    )
    invalid_df = materialize(
        repeated_df.unionByName(already_claimed_df).select("batch_id").distinct()
    )

    candidates_df = skew_aware_join(
        batch_keys_df.drop("copies"), invalid_df, ["batch_id"], "anti"
    )
    failed_df = invalid_df.unionByName(
        find_conflicting_batches(candidates_df)
    ).withColumn("_failed", lit(True))
    outcome = (
        when(col("_failed"), BATCH_FAILED)
        .when(is_negative(), NEGATIVE)
        .otherwise(ACCEPTED)
    )
    joined_df = skew_aware_join(hashed_df, failed_df, ["batch_id"], "left")
    return materialize(joined_df.select(*hashed_df.columns, outcome.alias("outcome")))


def find_first_violation(hashed_df: DataFrame, *claims: Claims) -> Violation | None:
    """Return a violation from the earliest invalid batch, or None. Rows must have a `key_hash`.

    All earlier batches are valid, so the second occurrence of a key is a violation regardless of
    where the first occurred.
    """
    batch_keys_df = hashed_df.select("batch_id", "key_hash")
    # Existing claims sort before every batch. The rank filter lets Spark keep only two rows per key
    # in each task before the shuffle, no matter how often a key occurs.
    ranked_df = (
        union_all(
            [batch_keys_df, _prefilter_claimed_hashes(claims, hashed_df).distinct()]
        )
        .withColumn(
            "use", row_number().over(Window.partitionBy("key_hash").orderBy("batch_id"))
        )
        .filter(col("use") <= 2)
    )
    duplicates_df = (
        ranked_df.groupBy("key_hash")
        .agg(
            F.max("use").alias("uses"),
            F.max("batch_id").alias("batch_id"),
            when(count("batch_id") == 2, "repeated_key")
            .otherwise("claimed_key")
            .alias("reason"),
        )
        .filter(col("uses") == 2)
        .drop("uses")
    )
    negative_df = union_with_labels(
        "reason",
        {NEGATIVE: hashed_df.filter(is_negative()).select(*batch_keys_df.columns)},
    )
    first_row = (
        duplicates_df.unionByName(negative_df)
        .orderBy("batch_id", "reason", "key_hash")
        .first()
    )
    return Violation(**first_row.asDict()) if first_row else None
