"""Tests for the uniqueness check's hash-bucketed claim index, which stays in sync with the claims."""

import pytest

from synthledger import schemas
from synthledger.operators.checks import check_each
from synthledger.schemas import BALANCES, CLAIMS, LEDGER
from synthledger.sources import buckets
from tests.support import create_df, request, collect_multiset


def test_requests_are_materialized_once_when_few_keys_conflict(spark, own_shared_dir):
    requests_df = create_df(
        spark, schemas.WRITE_REQUEST_SCHEMA, map(request, range(5), "abcda")
    )
    outcomes_df = check_each(requests_df, create_df(spark, CLAIMS.schema, []))
    assert [row.outcome[0] for row in outcomes_df.orderBy("request_id").collect()] == [
        *"aaaad"
    ]
    row_counts = (
        spark.read.parquet(str(path)).count() for path in own_shared_dir.iterdir()
    )
    assert sorted(row_counts) == [1, 5]
