"""Register stored tables in the Spark catalog so the optimizer can use their statistics.

Each catalog entry describes one table snapshot and is ignored once the table changes. Entries are
permanent with a metastore, and otherwise last until the application ends. The optimizer uses row
counts and column statistics when CBO_CONF is applied.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from synthledger.functions.columns import sql_string_literal
from synthledger.session import (
    get_total_cores,
    default_settings,
    get_shuffle_partitions,
)
from synthledger.sources.inputs import file_uri_column, get_input_files
from synthledger.sources.tables import TableSnapshot

CBO_CONF = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}

DATABASE = "synthledger"
MAX_FOLDERS_PER_STATEMENT = 1000

_FOLDER_COL = "_folder"


def ensure_database(spark: SparkSession) -> str:
    """Create the database for this library's external tables if needed, and return its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    return DATABASE


def analyze_table(table: TableSnapshot) -> None:
    """Register the snapshot in the catalog and compute its statistics in a single scan.

    Entries for earlier snapshots are dropped without deleting any files. Catalog partitions point
    to whole directories, so the statistics include any obsolete files stored alongside live ones;
    `read` filters out their rows.
    """
    spark = table.spark
    table_name = _get_catalog_table_name(table)
    existing_tables_df = spark.sql(
        f"SHOW TABLES IN {ensure_database(spark)} LIKE '{_get_table_name_prefix(table)}*'"
    )
    for existing_table in existing_tables_df.collect():
        spark.sql(f"DROP TABLE {DATABASE}.{existing_table.tableName}")
    schema_ddl = (
        table.definition.schema.toNullable().add(_FOLDER_COL, "integer").toDDL()
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet PARTITIONED BY ({_FOLDER_COL}) "
        f"LOCATION {sql_string_literal(table.folder)}"
    )
    partition_dirs = sorted(
        {posixpath.dirname(unquote(file)) for file in get_input_files(table.scan)}
    )
    partition_clauses = [
        f"PARTITION ({_FOLDER_COL} = {index}) LOCATION {sql_string_literal(partition_dir)}"
        for index, partition_dir in enumerate(partition_dirs)
    ]
    for start in range(0, len(partition_clauses), MAX_FOLDERS_PER_STATEMENT):
        partitions_sql = " ".join(
            partition_clauses[start : start + MAX_FOLDERS_PER_STATEMENT]
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {partitions_sql}")
    # A single task merges every partition's sketches, so cap the partition count for large tables.
    max_partitions = max(2 * get_total_cores(spark), get_shuffle_partitions(spark))
    with default_settings(spark, {"spark.sql.files.maxPartitionNum": max_partitions}):
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")


def row_count(table: TableSnapshot) -> int | None:
    """Return the row count from catalog statistics, or None if this snapshot was not analyzed."""
    spark = table.spark
    table_name = _get_catalog_table_name(table)
    if not spark.catalog.tableExists(table_name):
        return None
    (metadata_json,) = spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").first()
    return json.loads(metadata_json).get("statistics", {}).get("num_rows")


def read(table: TableSnapshot) -> DataFrame:
    """Read the table, using catalog statistics if they are up to date."""
    if row_count(table) is None:
        return table.read()
    df = table.spark.table(_get_catalog_table_name(table))
    if obsolete_files := get_input_files(df) - get_input_files(table.scan):
        df = df.filter(~file_uri_column().isin(obsolete_files))
    return df.drop(_FOLDER_COL)


def _get_catalog_table_name(table: TableSnapshot) -> str:
    return f"{DATABASE}.{_get_table_name_prefix(table)}" + _digest(
        f"{table.definition.schema} {table.paths}"
    )


def _get_table_name_prefix(table: TableSnapshot) -> str:
    return f"analyzed_{_digest(table.folder)}_"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
