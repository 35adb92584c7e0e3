"""Helpers for building small test DataFrames and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from synthledger import schemas

# Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def entry(**values):
    """Build a ledger entry from the given values, with defaults for the required columns only."""
    return {
        **dict.fromkeys(schemas.REQUIRED_STRING_COLUMNS, "x"),
        "amount": 1,
        **values,
    }


def request(request_id, key, amount=1, batch_id=1):
    """Build a write request with `key` as its `registrar_id`; the rest of the business key is fixed."""
    business_key = {"registrar_type_id": "type", "registrar_id": key, "row": 1}
    return {
        "request_id": request_id,
        "batch_id": batch_id,
        **business_key,
        "amount": amount,
    }


def claim(key_hash, constraint_name=schemas.UNIQUE_CONSTRAINT_NAME, **values):
    return {
        "id": key_hash,
        "name_of_uniqueness": constraint_name,
        "key_fields_hash": key_hash,
        **values,
    }


def collect_dicts(rows):
    """Collect a DataFrame as a list of dicts."""
    return rows.toArrow().to_pylist()


def collect_multiset(rows):
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in collect_dicts(rows))


def read_input_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and floating-point rounding."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [repr(v) for v in row.values() if not isinstance(v, float)],
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: (
                pytest.approx(value, rel=1e-9, abs=1e-6)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }


def assert_count_near(count, expected):
    """Assert that a random count is within about six standard deviations of its expected value."""
    assert abs(count - expected) <= 6 * math.sqrt(expected) + 6, (count, expected)


def assert_drawn_from(values, choices):
    """Assert that the values fit uniform sampling from `choices`, where duplicates add weight."""
    counts = Counter(values)
    weights = Counter(choices)
    assert set(counts) <= set(weights)
    for choice, weight in weights.items():
        assert_count_near(counts[choice], counts.total() * weight / weights.total())


def assert_uniform_in_range(values, low, high):
    """Assert that the values lie in [low, high] and are uniform across ten equal-width bins."""
    values = list(values)
    assert low <= min(values) and max(values) <= high
    assert_drawn_from(
        (min(9, int((v - low) / (high - low) * 10)) for v in values), range(10)
    )


def get_physical_plan(rows) -> str:
    with settings(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return rows._jdf.queryExecution().executedPlan().toString()


def walk_plan_nodes(rows):
    """Yield each physical plan node with the names of its ancestors, nearest first."""
    stack = [(rows._jdf.queryExecution().executedPlan(), [])]
    while stack:
        node, ancestors = stack.pop()
        node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        yield node, ancestors
        children = map(node.children().apply, range(node.children().size()))
        stack += [(child, [node.nodeName(), *ancestors]) for child in children]
