"""Tests for outbox item and broker message payloads. All malformed JSON here is synthetic."""

import datetime as dt
import json

import pytest

from synthledger import schemas
from synthledger.operators import messages, outbox
from tests import models
from tests.support import create_df, collect_dicts, settings, collect_multiset

NUMBER_VALUES = [
    7,
    "7",
    "-007",
    5.0,
    2**31 - 1,
    -(2**31),
    2**31,
    10**30,
    1.5,
    "1.5",
    "",
    " 7",
    "7\n",
]
NUMBER_VALUES += ["7 km", "٧", True, [7], {"n": 7}, None]
NUMBER_VALUES += [
    12000000.0,
    2147483647.0,
    2147483648.0,
    12000000.5,
    "1.2E7",
    1e-40,
    1e300,
    -0.0,
    "7d",
]
BOOLEAN_VALUES = [True, False, "true", "false", "TRUE", "yes", 1, 0, "", [], None]
TIMESTAMP_VALUES = [
    "2024-06-30",
    "2024-06-30T18:00",
    "2024-06-30T18:00Z",
    "2024-06-30T23:30-05:00",
    "2024-06-30T18:00:01.999999999Z",
    "2024-07-01T01:00:01.438+03:00",
    "2024-07-01T01:00:01+0530",
    "2024-07-01T01:00:01-00:30",
    "2024-07-01T01:00:01+03",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59.5Z",
    "1500-01-01",
    "2024-02-30",
    "2024-06-30T25:00:00",
    "2024-06-30T18:00:00+99:00",
    "2024-06-30T18:00:00 Europe/Paris",
    "20240630",
    "20240630T180000Z",
    "20240630T2330-0500",
    "2024-06-30T18",
    "2024-06-30T18+03",
    "2024-06-30T18:00:01,5Z",
    "2024-06-30T18:61",
    "2024-0630",
    "2024-W26-7",
    "2024W267T18:00Z",
    "2025-W01",
    "2020-W53-5",
    "2024-W53-1",
    "2024-W00-1",
    "2024-W26-8",
    "2024-06",
    "today",
    "",
    2024,
    True,
    None,
]
STRING_VALUES = ["", " ", 'ё "q" \\ \n 𠮟', "null", 12, True, None]
JSON_WRAPPERS = [
    "%s",
    " %s\n",
    "%s x",
    "%s}",
    "%s]",
    "%s,{}",
    "%s{}",
    "[%s]",
    "{},%s",
    "/**/%s",
]
JSON_WRAPPERS += ['%s],"x":[1', '%s,"x":1', '1],"items":[%s']
JSON_WRAPPERS += ['%s],"complete":true}', '%s,"complete":true}']
NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "17",
    "[]",
    '"text"',
    "ping",
    "{",
    "{'amount': 1, 'values': {}}",
]
MALFORMED_PAYLOADS = [
    '{"x": NaN, "amount": 1, "values": {}}',
    '{"x": tru, "amount": 1, "values": {}}',
    '{"row": 1x, "amount": 1, "values": {"row": 1x, "amount": 1}}',
    '{"row": 01, "amount": 1, "values": {"row": 01}}',
    '{"registrar_id": "\\q", "amount": 1, "values": {"id": "\\q", "amount": 1}}',
    '{"amount": 1, "values": {},}',
]


def damaged(text):
    truncated = [text[:length] for length in range(1, len(text))]
    wrapped = [template % text for template in JSON_WRAPPERS]
    return [
        *truncated,
        *wrapped,
        json.dumps(text),
        *NON_OBJECT_PAYLOADS,
        *MALFORMED_PAYLOADS,
    ]


def item(item_id, payload, operation="INSERT"):
    return {"id": item_id, "operation_type": operation, "payload": payload}


def payload(**values):
    return json.dumps({"table": "bonus_ledger", "values": values})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_outbox_decoding_matches_strict_reference_parser(spark, ansi):
    cases = {
        "amount": NUMBER_VALUES,
        "row": NUMBER_VALUES,
        "cancelled": BOOLEAN_VALUES,
        "date": TIMESTAMP_VALUES,
    }
    cases |= {
        "active_date": TIMESTAMP_VALUES,
        "id": STRING_VALUES,
        "last_name": STRING_VALUES,
        "ROW": ["x"],
        "new": [[{}]],
    }
    payloads = [
        payload(**{name: value}) for name, values in cases.items() for value in values
    ]
    payloads += damaged(payload(id="a", row=1))
    payloads += [
        json.dumps({"values": values}) for values in ({}, None, "", "{}", [], [{}], 5)
    ]
    items = [item(item_id, text) for item_id, text in enumerate(payloads)]
    items += [item(-1, payload(), "insert"), item(-2, "junk", "")]

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        decoded = collect_dicts(
            outbox.decode(create_df(spark, schemas.OUTBOX.schema, items))
        )
    assert len(decoded) == len(items)
    for input_item, row in zip(items, decoded):
        expected = models.decode_item(input_item)
        if expected:
            assert expected.items() <= row.items() and row["reason"] is None, input_item
        else:
            reason = "bad_payload" if input_item["id"] >= 0 else "unsupported_operation"
            assert (row["reason"], row["payload"]) == (
                reason,
                input_item["payload"],
            ), input_item


def test_parses_ordinal_dates_and_fractional_hours_and_minutes(spark):
    expected = {
        "2024-182": dt.datetime(2024, 6, 30),
        "2024366T18.5": dt.datetime(2024, 12, 31, 18, 30),
        "2024-06-30T18:00,75+01": dt.datetime(2024, 6, 30, 17, 0, 45),
        "2024-06-30T24:00:00": dt.datetime(2024, 7, 1),
        "2024-06-30T24:00:01": None,
        "2023-366": None,
        "2024-000": None,
    }
    items = [item(item_id, payload(date=text)) for item_id, text in enumerate(expected)]
    decoded = collect_dicts(
        outbox.decode(create_df(spark, schemas.OUTBOX.schema, items))
    )
    assert [(row["date"], row["reason"]) for row in decoded] == [
        (timestamp, None if timestamp else "bad_payload")
        for timestamp in expected.values()
    ]


def test_message_decoding_matches_strict_reference_parser(spark):
    cases = {
        "amount": NUMBER_VALUES,
        "row": NUMBER_VALUES,
        "registrar_id": STRING_VALUES,
        "new": [{"amount": "x"}],
    }
    bodies = [
        json.dumps({"amount": -1, name: v})
        for name, values in cases.items()
        for v in values
    ]
    bodies += ["{}", *damaged('{"row":1,"amount":25,"registrar_id":"a"}')]
    decoded = collect_dicts(
        messages.decode(create_df(spark, schemas.MESSAGES.schema, enumerate(bodies)))
    )
    assert len(decoded) == len(bodies)
    for body, row in zip(bodies, decoded):
        expected = models.decode_message(body)
        if expected:
            assert expected.items() <= row.items() and row["reason"] is None, body
        else:
            assert row["reason"] and row["payload"] == body, body


def test_ledger_entries_round_trip_through_outbox(spark, data_dir):
    ledger_df = spark.read.parquet(f"{data_dir}/bonus_ledger.parquet")
    encoded_df = outbox.encode(
        ledger_df, ledger_df.amount.cast("bigint"), ledger_df.created_at
    )

    def normalize_value(name, value):
        if isinstance(value, dt.datetime):
            return value.replace(microsecond=0)
        if value in ("", None):
            return "" if name in schemas.REQUIRED_STRING_COLUMNS else None
        return value

    expected = [
        {name: normalize_value(name, row[name]) for name in outbox.PAYLOAD_COLUMNS}
        for row in collect_dicts(ledger_df)
    ]
    assert (
        collect_dicts(outbox.decode(encoded_df).select(*outbox.PAYLOAD_COLUMNS))
        == expected
    )
