"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, struct, to_json, xxhash64

from synthledger.functions.columns import column
from synthledger.operators.joins import skew_aware_join
from synthledger.session import default_settings, discarding_intermediates, materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and let Spark clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it wrote."""
    caller_context = copy_context()
    with discarding_intermediates(spark):
        # Write the result in the caller's context so it is not deleted with the intermediates.
        return caller_context.run(stored, compute())


def document_key(*extra_cols: str) -> Column:
    """Build a document key from `doc_id` and a hash of the text and any `extra_cols`.

    The key identifies a document even when ids are null or duplicated. Keys sort by `doc_id`, nulls
    first, and are null-safe in joins, unlike the id alone.
    """
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("version"))


def sample_by_hash(rows: DataFrame, limit: int, hash_col: Column) -> DataFrame:
    """Return the `limit` rows with the lowest 64-bit `hash_col` values, in ascending order.

    Rows are prefiltered by a hash threshold so that tasks do not each send `limit` rows.
    """
    threshold = (2 * limit + 100) / max(rows.count(), 1)
    return (
        rows.filter(fraction(hash_col) < threshold)
        .orderBy(fraction(hash_col))
        .limit(limit)
    )


def fraction(hash_col: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)


def select_documents_by_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of `docs` per row of `keys_df`, matching `key` to its `doc` column.

    Documents that share a key are deduplicated deterministically.
    """
    metadata_cols = [column(name) for name in docs.columns if name != "text"]
    keyed = docs.select(
        # Match the other side's key type exactly so the join reuses the window's shuffle.
        key.cast(keys_df.schema["doc"].dataType).alias("doc"),
        xxhash64(to_json(struct(*metadata_cols))).alias("choice"),
        struct(*map(column, docs.columns)).alias("row"),
    )
    # Spark also applies this limit before the shuffle, so duplicates are not shuffled in bulk.
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("choice"))
    deduplicated = keyed.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated.join(keys_df.select("doc"), "doc").select("row.*")


def join_lookup(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join `rows` to `lookup`, matching `key` to the first column of `lookup`.

    The remaining lookup columns are added, replacing any columns of `rows` with the same names.
    No other column names can collide.
    """
    key_name, *value_cols = lookup.columns
    passthrough_cols = rows.drop(*value_cols).columns
    keyed = rows.select(
        key.alias(key_name), struct(*map(column, passthrough_cols)).alias("_row")
    )
    return skew_aware_join(keyed, lookup, [key_name], "left").select(
        "_row.*", *value_cols
    )
