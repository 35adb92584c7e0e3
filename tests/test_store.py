import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from synthledger.operators import administration
from synthledger.schemas import INT, LONG, STRING, record
from synthledger.sources.layouts import BucketPartition, PartitionLayout
from synthledger.sources.tables import TableSnapshot, TableDefinition
from tests.support import create_df, collect_multiset

NUMBERS = TableDefinition(
    "numbers",
    record("id", id=LONG, group=INT, note=STRING),
    PartitionLayout.of(BucketPartition("group", 4)),
)


def numbers(spark, start, stop):
    return spark.range(start, stop).withColumn("group", col("id") % 10)


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_commits", "a=b"])
def test_rejects_path_unsafe_table_names(name):
    with pytest.raises(ValueError):
        TableDefinition(name, NUMBERS.schema)


def test_sql_parameters_are_bound_not_interpolated(spark):
    tables = {
        "words": create_df(spark, "word string", [("a",), ("' OR ''='",), ("{x}",)])
    }
    named_df = administration.run_sql(
        spark, tables, "SELECT * FROM words WHERE word = :w", {"w": "' OR ''='"}
    )
    positional_df = administration.run_sql(
        spark, tables, "SELECT * FROM words WHERE word IN (?, '{x}')", ["a"]
    )
    assert (named_df.count(), positional_df.count()) == (1, 2)
