import json
from collections import Counter

import pytest

from synthledger import schemas
from synthledger.jobs import ingest as jobs
from synthledger.jobs import monitoring
from synthledger.operators import consistency, sagas
from synthledger.schemas import CLAIMS, WRITE_REQUEST_SCHEMA
from tests import models
from tests.support import (
    claim,
    entry,
    create_df,
    read_input_records,
    collect_dicts,
    request,
    collect_multiset,
)

STAGED_SCHEMA = "id string, batch_id bigint, registrar_id string, amount int, "
STAGED_SCHEMA += "registrar_type_id string, row int"


def test_lost_writes_are_committed_but_neither_in_ledger_nor_deliverable(spark):
    def make_outbox_item(key, amount):
        return 1, "INSERT", json.dumps({"values": request(0, key, amount)})

    saga_by_key = dict.fromkeys(["booked", "queued", "broken", "gone"], "done") | {
        "undone": "failed"
    }
    claims = [
        claim(models.write_hash(request(0, key)), id=key, saga_id=saga_id)
        for key, saga_id in saga_by_key.items()
    ]
    lost_df = consistency.find_lost_writes(
        create_df(spark, CLAIMS.schema, claims),
        create_df(
            spark,
            schemas.SAGA_LOG.schema,
            [("done", "committed"), ("failed", "rolled_back")],
        ),
        create_df(spark, schemas.ENTRY_SCHEMA, [entry(**request(0, "booked"))] * 2),
        create_df(
            spark,
            schemas.OUTBOX.schema,
            [
                make_outbox_item("queued", 1),
                make_outbox_item("broken", "many"),
                make_outbox_item("booked", "many"),
            ],
        ),
    )
    actual = sorted(
        collect_multiset(lost_df.select("claim_id", "undeliverable")).elements()
    )
    assert actual == [("broken", True), ("gone", False)]


def test_lost_writes_job(spark, data_dir):
    queued_entries = filter(
        None, map(models.decode_item, read_input_records(data_dir, "outbox_queue"))
    )
    known_hashes = {
        hash_fn(
            {
                **row,
                "registrar_type_id": registrar_type_id,
                "registrar_id": registrar_id,
            }
        )
        for row in [*read_input_records(data_dir, "bonus_ledger"), *queued_entries]
        for registrar_type_id in {
            row["registrar_type_id"],
            row["registrar_type_id"] or "",
        }
        for registrar_id in {row["registrar_id"], row["registrar_id"] or ""}
        for hash_fn in (models.write_hash, models.bulk_hash)
    }
    status_by_saga = dict(
        monitoring.saga_status(spark, data_dir).select("saga_id", "status").collect()
    )
    expected = [
        (row["id"],)
        for row in read_input_records(data_dir, "key_claims")
        if models.get_claimed_hashes([row]) - known_hashes
        and status_by_saga.get(row["saga_id"]) == "committed"
    ]
    assert expected
    assert collect_multiset(
        monitoring.lost_writes(spark, data_dir).select("claim_id")
    ) == Counter(expected)


@pytest.fixture
def inputs(any_dir):
    return read_input_records(any_dir, "write_requests"), read_input_records(
        any_dir, "key_claims"
    )


@pytest.fixture
def accepted(inputs):
    outcomes = models.get_row_level_outcomes(*inputs)
    fields = (*schemas.BUSINESS_KEY, "amount")
    return {
        row["request_id"]: {name: row[name] for name in fields}
        for row in inputs[0]
        if outcomes[row["request_id"]] == "accepted"
    }


def test_grouped_ingest_job(spark, any_dir, inputs):
    expected = models.get_batch_level_outcomes(*inputs)
    assert collect_multiset(jobs.checked_ingest_grouped(spark, any_dir)) == Counter(
        (row["request_id"], row["batch_id"], expected[row["request_id"]])
        for row in inputs[0]
    )


def test_publish_job(spark, any_dir, accepted):
    rows = collect_dicts(jobs.checked_publish(spark, any_dir))
    assert len(rows) == len(accepted)
    for row in rows:
        request_fields = accepted[row.pop("request_id")]
        assert (
            json.loads(row.pop("body"))
            == {**request_fields, "amount": request_fields["amount"] or 0}
            == row
        )


def test_enqueue_job(spark, any_dir, inputs, accepted):
    requested_at_by_id = {row["request_id"]: row["requested_at"] for row in inputs[0]}
    rows = collect_dicts(jobs.checked_enqueue(spark, any_dir).orderBy("queue_id"))
    assert [row["request_id"] for row in rows] == sorted(accepted)
    for row in rows:
        payload = json.loads(row["payload"])
        requested_at = requested_at_by_id[row["request_id"]]
        assert payload["table"] == "bonus_ledger"
        assert tuple(payload["values"]) == schemas.ENTRY_COLUMNS[:-1]
        assert (
            accepted[row["request_id"]].items()
            <= payload["values"].items() & row.items()
        )
        assert models.decode_item(row)["created_at"] == (
            requested_at and requested_at.replace(microsecond=0)
        )
