"""Tests for on-time, late, lost and abandoned writes, with hand-computed expected results."""

import datetime as dt
import hashlib
import json

import pytest

from synthledger import schemas
from synthledger.operators import administration, consistency
from synthledger.schemas import BALANCES, CLAIMS, OUTBOX, SAGA_LOG
from tests import models
from tests.support import (
    claim,
    entry,
    create_df,
    collect_dicts,
    request,
    collect_multiset,
)

NOON = dt.datetime(2024, 6, 1, 12)


def compute_write_hash(key, **overrides):
    return models.write_hash({**request(0, key), **overrides})


def queued(item_id, key, **overrides):
    return (
        item_id,
        "UPDATE",
        json.dumps({"values": {**request(0, key), "date": "never", **overrides}}),
    )


def test_arrival_check_handles_on_time_late_missing_and_null_timestamp_writes(spark):
    delays_by_key = {
        "quick": [45, 1.0009],
        "just": [30],
        "late": [30.001],
        "early": [-5],
        "missing": [],
    }
    entries = [
        entry(**request(0, "untimed")),
        entry(**request(0, "unclocked"), ingested_at=NOON),
    ]
    for key, delays in delays_by_key.items():
        entries += [
            entry(**request(0, key), ingested_at=NOON + dt.timedelta(0, seconds))
            for seconds in delays
        ]
    claims = [
        claim(compute_write_hash(key), id=key, created_at=NOON)
        for key in (*delays_by_key, "untimed")
    ]
    claims += [
        claim(compute_write_hash("unclocked"), id="unclocked"),
        claim(compute_write_hash("quick"), "email_unique"),
    ]
    claims_df = create_df(spark, CLAIMS.schema, claims)
    ledger_df = create_df(spark, schemas.ENTRY_SCHEMA, entries)

    arrivals_df = consistency.check_arrivals(claims_df, ledger_df)
    assert sorted(collect_multiset(arrivals_df).elements()) == [
        ("early", True, 0, True),
        ("just", True, 30_000, True),
        ("late", True, 30_001, False),
        ("missing", False, None, False),
        ("quick", True, 1000, True),
        ("unclocked", True, None, False),
        ("untimed", True, None, False),
    ]
    (summary,) = collect_multiset(consistency.summarise_arrivals(arrivals_df))
    assert summary == pytest.approx((7, 3, 4, 300 / 7, 31_000 / 3))

    outbox_df = create_df(
        spark, OUTBOX.schema, [(9, "INSERT", "", NOON), (4, "", "", None)]
    )
    (stats,) = collect_dicts(
        administration.get_store_stats(
            ledger_df, claims_df, claims_df.limit(2), outbox_df
        )
    )
    assert list(stats.values()) == [7, 8, 2, 2, 4, 9, NOON, NOON]
