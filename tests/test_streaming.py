import datetime as dt
import json
import os
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, regexp_extract, rpad
from pyspark.sql.pandas.types import to_arrow_schema

from synthledger import schemas
from synthledger.jobs import streams as jobs
from synthledger.jobs.monitoring import saga_status
from synthledger.operators import consistency, sagas
from synthledger.schemas import CLAIMS, LEDGER, MESSAGES, OUTBOX, SAGA_LOG
from synthledger.session import get_shared_dir
from synthledger.sources import feeds
from synthledger.sources.feeds import ParquetStreamSource
from synthledger.sources.tables import TableDefinition
from synthledger.streaming import drain, views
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

IDS = TableDefinition("ids", schemas.record(id=schemas.LONG))
REQUESTS = TableDefinition("requests", schemas.WRITE_REQUEST_SCHEMA)
NOON = dt.datetime(2024, 6, 1, 12)


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def publish_rows(source, name, rows):
    source.publish(create_df(source.spark, source.schema, rows), name)


def items(ids):
    """Build outbox items. IDs divisible by 10 get an unsupported operation and are undeliverable."""
    return [
        (item_id, "INSERT" if item_id % 10 else "DELETE", '{"values": {}}')
        for item_id in ids
    ]


def write_ids(directory, name, ids, mtime):
    directory.mkdir(exist_ok=True)
    pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), directory / name)
    os.utime(directory / name, (mtime, mtime))


def write_wide_queue(spark, directory):
    """Write 1,500 outbox items to one small Parquet file and return a stream source for it.

    Payloads are padded to a total of 150 MB uncompressed.
    """
    ids = random.Random(0).sample(range(1500), 1500)
    path = directory / f"{OUTBOX.name}.parquet"
    padded_df = create_df(spark, OUTBOX.schema, items(ids)).withColumn(
        "payload", rpad("payload", 100_000, " ")
    )
    padded_df.coalesce(1).write.parquet(str(path))
    return ParquetStreamSource(spark, str(path), OUTBOX.schema)


def get_sorted_bytes_per_task(source):
    """Return the number of payload bytes each task sorted when publishing the source's files."""
    task_id = regexp_extract(feeds.FILE_COL, r"part-\d+", 0)
    sizes_df = source.read().groupBy(task_id).agg(F.sum(octet_length("payload")))
    return [size for _, size in sizes_df.collect()]


def await_query_progress(query):
    """Wait for the streaming query to terminate and return its per-trigger progress reports."""
    query.awaitTermination()
    return query.recentProgress


@pytest.mark.parametrize("name", ["consistency_check", "saga_status", "outbox_restart"])
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    for table in (CLAIMS, LEDGER, OUTBOX, SAGA_LOG):
        empty_table = to_arrow_schema(table.schema).empty_table()
        pq.write_table(empty_table, tmp_path / f"{table.name}.parquet")
    assert not getattr(jobs, f"stream_{name}")(spark, str(tmp_path)).collect()


def test_slot_aggregation_matches_brute_force_confirmations(spark):
    rng = random.Random(0)

    def generate_events(count):
        keys = (f"key {rng.choice([0, rng.randrange(150)])}" for _ in range(count))
        return [(key, rng.randrange(-400, 400) / 4) for key in keys]

    claim_events = generate_events(300)
    delivery_events = generate_events(500)
    claims = [
        claim(models.write_hash(request(0, key)), id=str(i), created_at=at(seconds))
        for i, (key, seconds) in enumerate(claim_events)
    ]
    entries = [
        entry(**request(0, key), ingested_at=at(seconds))
        for key, seconds in delivery_events
    ]
    expected = Counter()
    for i, (key, start) in enumerate(claim_events):
        if lags := [
            end - start
            for delivery_key, end in delivery_events
            if delivery_key == key and 0 <= end - start <= 30
        ]:
            expected[str(i), int(min(lags) * 1000)] += 1

    claims_df = create_df(spark, CLAIMS.schema, claims)
    events_df = consistency.build_write_events(
        claims_df, create_df(spark, LEDGER.schema, entries)
    )
    confirmations_df = consistency.with_claim_ids(
        consistency.aggregate_confirmations_by_slot(events_df), lambda: claims_df
    )
    assert collect_multiset(views.CONFIRMATIONS.newest(confirmations_df)) == expected


def test_key_hashes_are_shuffled_as_binary(spark):
    rows = [("0a" * 16, at(0), "claim"), ("0a" * 16, at(1), None)]
    events_df = create_df(
        spark, "key_hash string, time timestamp_ntz, claim_id string", rows
    )
    plan = (
        consistency.aggregate_confirmations_by_slot(events_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (exchange,) = (line for line in plan.splitlines() if "Exchange" in line)
    assert "digest" in exchange and "key_hash" not in exchange


def test_malformed_key_hashes_require_exact_match(spark):
    # Synthetic malformed variants of one hash, several of which would decode to the same bytes.
    valid_hash = "0a" * 16
    key_hashes = [
        valid_hash,
        valid_hash.upper(),
        valid_hash[1:],
        f"{valid_hash}\n",
        valid_hash * 2,
        "\n" * 16,
        "z" * 32,
        "",
        None,
    ]
    claims = [(key_hash, at(0), str(i)) for i, key_hash in enumerate(key_hashes)]
    deliveries = [(key_hash, at(i), None) for i, key_hash in enumerate(key_hashes)]
    rows = (claims + deliveries) * 2
    events_df = create_df(
        spark, "key_hash string, time timestamp_ntz, claim_id string", rows
    )
    expected = ((*claim_row, i * 1000) for i, claim_row in enumerate(claims))
    assert collect_multiset(
        consistency.aggregate_confirmations_by_slot(events_df)
    ) == Counter(expected)


def test_uncontended_claims_are_not_reread(spark):
    rows = [
        ("key", at(0), "first"),
        ("key", at(1), None),
        ("key", at(90), "much later"),
    ]
    events_df = create_df(
        spark, "key_hash string, time timestamp_ntz, claim_id string", rows
    )
    confirmations_df = consistency.with_claim_ids(
        consistency.aggregate_confirmations_by_slot(events_df), pytest.fail
    )
    assert collect_multiset(confirmations_df) == Counter([("first", 1000)])


@pytest.fixture
def queue(any_dir):
    """Return each outbox item paired with its expected ledger entry, or None if undeliverable."""
    return [
        (item, models.decode_item(item))
        for item in read_input_records(any_dir, "outbox_queue")
    ]


def test_drain_job(spark, any_dir, queue):
    rows = collect_dicts(jobs.stream_outbox_drain(spark, any_dir).orderBy("queue_id"))
    assert all(row.pop("ingested_at") for row in rows)
    expected = [{"queue_id": item["id"], **values} for item, values in queue if values]
    assert rows == sorted(expected, key=lambda row: row["queue_id"])


def test_restart_job(spark, any_dir, queue):
    def get_expected_outcome(item, values):
        if values:
            return item["id"], "delivered", 1, 0
        is_supported = item["operation_type"] == "INSERT"
        return (
            item["id"],
            "bad_payload" if is_supported else "unsupported_operation",
            0,
            1,
        )

    expected = Counter(get_expected_outcome(*pair) for pair in queue)
    assert collect_multiset(jobs.stream_outbox_restart(spark, any_dir)) == expected


def test_metrics_job(spark, any_dir, queue):
    (row,) = collect_dicts(jobs.stream_drain_metrics(spark, any_dir))
    num_delivered = sum(values is not None for _, values in queue)
    assert (row["items"], row["delivered"], row["errors"]) == (
        len(queue),
        num_delivered,
        0,
    )
    assert (
        row["batches"] > 1 and row["mean_batch_size"] == num_delivered / row["batches"]
    )
    assert row["rows_per_second"] == pytest.approx(
        1000 * num_delivered / row["total_ms"]
    )


def test_enrichment_job(spark, any_dir):
    bodies = {
        row["message_id"]: row["body"]
        for row in read_input_records(any_dir, "broker_messages")
    }
    valid_messages = {
        message_id: fields
        for message_id in bodies
        if (fields := models.decode_message(bodies[message_id]))
    }
    rows = collect_dicts(jobs.stream_broker_enrich(spark, any_dir))
    assert sorted(row["message_id"] for row in rows) == sorted(valid_messages)
    assert all(valid_messages[row["message_id"]].items() <= row.items() for row in rows)
    assert all(row[schemas.OWNER_COL] == row[schemas.PROFILE_COL] for row in rows)
    assert len(
        {row[column] for row in rows for column in ("id", schemas.OWNER_COL)}
    ) == 2 * len(rows)


def test_streaming_ingest_validates_requests_in_order(spark, data_dir):
    requests = read_input_records(data_dir, "write_requests")
    outcomes = models.get_row_level_outcomes(
        requests, read_input_records(data_dir, "key_claims")
    )
    accepted_ids = [
        request_id for request_id, outcome in outcomes.items() if outcome == "accepted"
    ]
    ledger_rows = collect_dicts(jobs.stream_checked_ingest(spark, data_dir))
    assert sorted(row["request_id"] for row in ledger_rows) == sorted(accepted_ids)


def test_streaming_saga_status_matches_batch_result(spark, data_dir):
    assert collect_multiset(
        jobs.stream_saga_status(spark, data_dir)
    ) == collect_multiset(saga_status(spark, data_dir))


def test_broker_cycle_job(spark, data_dir):
    requests = read_input_records(data_dir, "write_requests")
    outcomes = models.get_row_level_outcomes(
        requests, read_input_records(data_dir, "key_claims")
    )
    report = collect_dicts(jobs.write_broker_cycle(spark, data_dir))
    assert sum(row["requests"] for row in report) == len(requests)
    for row in report:
        requests_for_type = [
            r for r in requests if r["registrar_type_id"] == row["registrar_type_id"]
        ]
        accepted_amounts = [
            r["amount"]
            for r in requests_for_type
            if outcomes[r["request_id"]] == "accepted"
        ]
        assert row["duplicates"] + row["negatives"] == len(requests_for_type) - len(
            accepted_amounts
        )
        assert (row["delivered"], row["quarantined"]) == (len(accepted_amounts), 0)
        assert row["total_amount"] == sum(filter(None, accepted_amounts))
