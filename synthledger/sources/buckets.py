"""Spark bucketed tables, which can be joined on the bucket key without being shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from synthledger.functions.columns import column, quoted, sql_string_literal
from synthledger.session import get_shuffle_partitions, get_source_bytes
from synthledger.sources.catalog import ensure_database

# Maximum on-disk size of the join keys per bucket for which a shuffle hash join is used.
MAX_HASHED_BYTES = 32 * 2**20
TARGET_BUCKET_BYTES = 256 * 2**20
# Spark's default limit on buckets per table.
MAX_BUCKETS = 100_000


def choose_bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count based on shuffle parallelism and the source size of `rows`."""
    num_buckets = max(
        get_shuffle_partitions(rows.sparkSession),
        get_source_bytes(rows) // TARGET_BUCKET_BYTES,
    )
    return min(num_buckets, MAX_BUCKETS)


@dataclass(frozen=True)
class BucketedTable:
    """Parquet files at `path`, bucketed and sorted by `key` into `buckets` buckets.

    Spark only gets bucketing metadata from a catalog, so the directory is temporarily registered
    as a table whenever it is opened. The table is external, so dropping it deletes no files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    buckets: int

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, writing one file to each bucket that receives data."""
        writer = rows.repartition(self.buckets, column(self.key)).write
        with self._declared() as table_name:
            writer.bucketBy(self.buckets, self.key).sortBy(self.key)
            writer.saveAsTable(table_name, "parquet", "append")

    def read(self) -> DataFrame:
        """Read the current rows with bucketing metadata, so Spark knows their partitioning."""
        with self._declared() as table_name:
            return self.spark.table(table_name)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Semi-join the table to `rows` on the key, shuffling only the distinct keys of `rows`."""
        # With more partitions than buckets, Spark would shuffle the bucketed side to match.
        keys_df = (
            rows.select(column(self.key))
            .distinct()
            .repartition(self.buckets, column(self.key))
        )
        use_hash_join = get_source_bytes(keys_df) <= MAX_HASHED_BYTES * self.buckets
        return self.read().join(
            keys_df.hint("shuffle_hash" if use_hash_join else "merge"), self.key, "semi"
        )

    @contextmanager
    def _declared(self) -> Iterator[str]:
        table_name = f"{ensure_database(self.spark)}.opened_{uuid.uuid4().hex}"
        quoted_key = quoted(self.key)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {self.buckets} BUCKETS "
            f"LOCATION {sql_string_literal(self.path)}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
