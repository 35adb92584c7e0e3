import random

import pytest

from synthledger import schemas
from synthledger.functions.keys import bulk_load_hash, single_write_hash
from synthledger.operators.checks import check_each, check_grouped, find_first_violation
from synthledger.operators.conflicts import find_conflicting_batches
from tests import models
from tests.support import claim, create_df, collect_dicts, request, collect_multiset

# Seven (batch_id, key, amount) requests on which the three validation policies differ.
# Key Z is already claimed.
EXAMPLE_REQUESTS = list(zip([1, 2, 2, 3, 3, 4, 4], "ABCZDBD", [0, -5, 7, 1, 2, 9, 3]))


def collect_outcomes(spark, check, requests, claims):
    outcomes_df = check(
        create_df(spark, schemas.WRITE_REQUEST_SCHEMA, requests),
        create_df(spark, schemas.CLAIMS.schema, claims),
    )
    rows = collect_dicts(outcomes_df.orderBy("request_id"))
    assert len(rows) == len(requests)
    return {row["request_id"]: row["outcome"] for row in rows}


def violation(spark, rows, claims=()):
    hashed_df = create_df(spark, schemas.WRITE_REQUEST_SCHEMA, rows).withColumn(
        "key_hash", bulk_load_hash()
    )
    return find_first_violation(
        hashed_df, create_df(spark, schemas.CLAIMS.schema, claims)
    )


def make_numbered_requests(rows):
    return [
        request(request_id, key, amount, batch_id)
        for request_id, (batch_id, key, amount) in enumerate(rows)
    ]


def test_key_hashes_match_reference_model(spark):
    keys = [("type", "r1", 1), (None, None, None), ("", "null", -1), ("Ёж ", "a|b", 10)]
    keys_df = create_df(
        spark, "registrar_type_id string, registrar_id string, row int", keys
    )
    for row in collect_dicts(
        keys_df.withColumns({"single": single_write_hash(), "bulk": bulk_load_hash()})
    ):
        assert (row["single"], row["bulk"]) == (
            models.write_hash(row),
            models.bulk_hash(row),
        )


def test_validation_policies_differ_on_example_requests(spark):
    requests = make_numbered_requests(EXAMPLE_REQUESTS)
    claims = [
        claim(models.write_hash(requests[3])),
        claim(models.write_hash(requests[0]), "other"),
    ]
    ok = "accepted"
    negative = "negative_amount"
    duplicate = "duplicate"
    failed = "batch_failed"
    row_outcomes = collect_outcomes(spark, check_each, requests, claims)
    batch_outcomes = collect_outcomes(spark, check_grouped, requests, claims)
    assert list(row_outcomes.values()) == [
        ok,
        negative,
        ok,
        duplicate,
        ok,
        ok,
        duplicate,
    ]
    assert list(batch_outcomes.values()) == [ok, negative, ok, failed, failed, ok, ok]
    assert violation(spark, requests).batch_id == 2


@pytest.mark.parametrize("seed", range(3))
def test_checks_match_sequential_model(spark, as_if_large, seed):
    rng = random.Random(seed)
    keys = [None, "", "null", *["hot"] * 300, *map(str, range(2000))]
    requests = make_numbered_requests(
        (rng.randrange(1500), rng.choice(keys), rng.choice([None, -1, 0, 5, 9]))
        for _ in range(4000)
    )
    claims = [claim(models.write_hash(row)) for row in rng.sample(requests, 5)] * 2
    assert collect_outcomes(
        spark, check_each, requests, claims
    ) == models.get_row_level_outcomes(requests, claims)
    assert collect_outcomes(
        spark, check_grouped, requests, claims
    ) == models.get_batch_level_outcomes(requests, claims)


def test_check_grouped_raises_on_null_batch_id(spark):
    with pytest.raises(Exception, match="needs a batch_id"):
        collect_outcomes(spark, check_grouped, [request(1, "a", batch_id=None)], [])


def collect_failed_batches(spark, key_uses, block_uses):
    key_uses_df = create_df(
        spark, "batch_id bigint, key_hash string, claims boolean", key_uses
    )
    return sorted(
        row["batch_id"]
        for row in collect_dicts(find_conflicting_batches(key_uses_df, block_uses))
    )


@pytest.mark.parametrize("block_uses", [100_000, 3000])
def test_long_conflict_chain_fails_every_other_batch(spark, block_uses):
    chain = [
        (batch_id, str(batch_id + offset), True)
        for batch_id in range(5000)
        for offset in (0, 1)
    ]
    assert collect_failed_batches(spark, chain, block_uses) == list(range(1, 5000, 2))


@pytest.mark.parametrize(("seed", "giant"), [(0, 0), (1, 60), (2, 149)])
def test_conflicts_match_sequential_model_when_batch_spans_blocks(spark, seed, giant):
    rng = random.Random(seed)
    key_uses, claimed_keys, expected = [], set(), []
    for batch_id in range(150):
        keys = rng.sample(range(400), 250 if batch_id == giant else rng.randint(1, 4))
        batch_uses = [(batch_id, str(key), rng.random() < 0.8) for key in keys]
        key_uses += batch_uses
        if any(key in claimed_keys for _, key, _ in batch_uses):
            expected.append(batch_id)
        else:
            claimed_keys.update(key for _, key, claims_key in batch_uses if claims_key)
    assert collect_failed_batches(spark, key_uses, block_uses=60) == expected


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1, "A", 0), (2, "B", None)], None),
        ([], None),
        ([(1, "A", 1), (5, "B", 1), (5, "B", 1), (6, "C", -1)], (5, "repeated_key")),
        ([(9, "A", 1), (1, "A", 1), (4, "A", 1)], (4, "repeated_key")),
        ([(1, None, 1), (2, "", 1)], (2, "repeated_key")),
        ([(1, "A", 1), (3, "Z", 1), (4, "Z", 1)], (3, "claimed_key")),
        ([(-2, "A", -1), (3, "Z", 1)], (-2, "negative_amount")),
    ],
)
def test_find_first_violation(spark, rows, expected):
    claims = [claim(models.bulk_hash(request(0, key))) for key in "ZZYY"]
    actual = violation(spark, make_numbered_requests(rows), claims)
    assert (actual and (actual.batch_id, actual.reason)) == expected
    assert (actual and actual.batch_id) == models.find_first_invalid_batch(
        make_numbered_requests(rows), claims
    )


@pytest.mark.parametrize("check", [check_each, check_grouped])
def test_empty_input_returns_no_outcomes(spark, check):
    empty_df = create_df(spark, schemas.WRITE_REQUEST_SCHEMA, [])
    assert not collect_multiset(
        check(empty_df, create_df(spark, schemas.CLAIMS.schema, []))
    )
