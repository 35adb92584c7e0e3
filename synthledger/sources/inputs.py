"""Read input tables stored at `<input_dir>/<name>.parquet` (a single file or a directory)."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, replace

from synthledger import schemas
from synthledger.schemas import DOUBLE, LONG, STRING, record
from synthledger.sources.tables import FILE_PATH_COL

INPUT_SCHEMAS = {
    "bonus_ledger": schemas.ENTRY_SCHEMA,
    "write_requests": schemas.WRITE_REQUEST_SCHEMA,
    "staged_rows": schemas.STAGED_ROW_SCHEMA,
    "key_claims": schemas.CLAIMS.schema,
    "balance_checks": schemas.BALANCES.schema,
    "saga_log": schemas.SAGA_LOG.schema,
    "outbox_queue": schemas.OUTBOX.schema,
    "broker_messages": schemas.MESSAGES.schema,
    "api_calls": schemas.API_CALL_SCHEMA,
    "employees": schemas.EMPLOYEE_SCHEMA,
    "departments": record(id=LONG, name=STRING, budget=DOUBLE),
    "value_lists": record(list_name=STRING, entry_no=LONG, entry=STRING),
}


def get_input_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(input_dir, name)
    )


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files at `path` as `file` and `bytes`, excluding marker and checksum files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        col(FILE_PATH_COL).alias("file"), col("length").alias("bytes")
    )


def file_uri_column() -> Column:
    """Return each row's source file URI, normalized to match `get_input_files`.

    Spark reports the same URI with either `:///` or `:/` after the scheme.
    """
    return replace(col(FILE_PATH_COL), lit(":///"), lit(":/"))


def get_input_files(rows: DataFrame) -> set[str]:
    """Return the normalized URIs of the source files of `rows`."""
    return {uri.replace(":///", ":/") for uri in rows.inputFiles()}


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few report rows without starting Python workers."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = from_json(
        lit(rows_json), f"array<struct<{schema_ddl}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))
