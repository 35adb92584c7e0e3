"""Row-by-row Python reference implementations of the business rules, used to verify the Spark jobs."""

import datetime as dt
import hashlib
import json
import re
from collections import defaultdict
from fractions import Fraction

from synthledger import schemas


def write_hash(row):
    pairs = (
        f"{name}:{'null' if row[name] is None else row[name]}"
        for name in ("registrar_id", "registrar_type_id", "row")
    )
    return hashlib.sha256("|".join(pairs).encode()).hexdigest()


def bulk_hash(row):
    values = (
        "" if row[name] is None else str(row[name]) for name in schemas.BUSINESS_KEY
    )
    return hashlib.md5("|".join(values).encode()).hexdigest()


def get_claimed_hashes(claims):
    return {
        c["key_fields_hash"]
        for c in claims
        if c["name_of_uniqueness"] == "registrar_unique"
    }


def is_negative(row):
    return (row["amount"] or 0) < 0


def group_by_batch(rows):
    batches = defaultdict(list)
    for row in rows:
        batches[row["batch_id"]].append(row)
    return sorted(batches.items())


def get_row_level_outcomes(requests, claims):
    claimed_hashes = get_claimed_hashes(claims)
    outcomes = {}
    for request in sorted(requests, key=lambda request: request["request_id"]):
        if write_hash(request) in claimed_hashes:
            outcome = "duplicate"
        elif is_negative(request):
            outcome = "negative_amount"
        else:
            outcome = "accepted"
            claimed_hashes.add(write_hash(request))
        outcomes[request["request_id"]] = outcome
    return outcomes


def get_batch_level_outcomes(requests, claims):
    claimed_hashes = get_claimed_hashes(claims)
    outcomes = {}
    for _, batch in group_by_batch(requests):
        batch_hashes = {write_hash(request) for request in batch}
        has_duplicates = len(batch_hashes) < len(batch) or batch_hashes & claimed_hashes
        for request in batch:
            outcome = "negative_amount" if is_negative(request) else "accepted"
            outcomes[request["request_id"]] = (
                "batch_failed" if has_duplicates else outcome
            )
            if outcomes[request["request_id"]] == "accepted":
                claimed_hashes.add(write_hash(request))
    return outcomes


def find_first_invalid_batch(staged_rows, claims):
    claimed_hashes = get_claimed_hashes(claims)
    for batch_id, batch in group_by_batch(staged_rows):
        for row in batch:
            if is_negative(row) or bulk_hash(row) in claimed_hashes:
                return batch_id
            claimed_hashes.add(bulk_hash(row))
    return None


def _parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    value = json.loads(text, parse_constant=reject_constant)
    if not isinstance(value, dict):
        raise ValueError(text)
    return value


def _coerce_field(value, data_type):
    """Cast a JSON value to the given column type, raising ValueError if the cast is invalid."""
    if value is None or (
        value == "" and data_type not in (schemas.INT, schemas.BOOLEAN)
    ):
        return None
    text = value if isinstance(value, str) else json.dumps(value)
    if data_type == schemas.STRING:
        return text
    if data_type == schemas.BOOLEAN:
        return bool(["false", "true"].index(text))
    if data_type == schemas.INT:
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
            raise ValueError(text)
        if Fraction(text).denominator > 1 or not -(2**31) <= Fraction(text) < 2**31:
            raise ValueError(text)
        return int(Fraction(text))
    timestamp = dt.datetime.fromisoformat(text)
    timestamp = (timestamp - (timestamp.utcoffset() or dt.timedelta())).replace(
        tzinfo=None, microsecond=0
    )
    return timestamp.date() if data_type == schemas.DATE else timestamp


def decode_item(item):
    """Parse a queue item into an entry without `ingested_at`; return None unless it is a valid INSERT."""
    try:
        values = _parse_json_object(item["payload"]).get("values")
        if item["operation_type"] != "INSERT" or not isinstance(values, dict):
            return None
        entry = {
            f.name: _coerce_field(values.get(f.name), f.dataType)
            for f in schemas.ENTRY_SCHEMA.fields[:-1]
        }
    except ValueError:
        return None
    defaults = {**dict.fromkeys(schemas.REQUIRED_STRING_COLUMNS, ""), "amount": 0}
    return {
        name: defaults.get(name) if value is None else value
        for name, value in entry.items()
    }


def decode_message(body):
    """Return the business key and amount of a message, or None if it is invalid."""
    try:
        values = _parse_json_object(body)
        fields = {
            name: _coerce_field(values.get(name), schemas.ENTRY_SCHEMA[name].dataType)
            for name in (*schemas.BUSINESS_KEY, "amount")
        }
    except ValueError:
        return None
    return None if fields["amount"] is None else fields


def enumerate_typos(text, edit_type):
    """Return every possible result of a single edit of the given type, ordered by position."""
    if text is None or edit_type == "none":
        return [text]
    if not text:
        return ["" if edit_type == "delete" else "X"]
    replacement = {"replace": "X", "delete": "", "insert": "{}X"}[edit_type]
    return [
        text[:i] + replacement.format(text[i]) + text[i + 1 :] for i in range(len(text))
    ]


def nulls_last_sort_key(values):
    return [(value is None, value) for value in values]
