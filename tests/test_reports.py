"""Test reports against hand-computed expected results."""

import datetime as dt

import pytest

from synthledger import schemas
from synthledger.operators import administration, analytics, consistency, latency
from synthledger.schemas import PROFILE_COL
from tests.support import entry, create_df, collect_dicts, request, collect_multiset


def june_timestamp(day, hour=0, second=0):
    return dt.datetime(2024, 6, day, hour) + dt.timedelta(seconds=second)


def listed(rows, order_by="position"):
    return [tuple(row.values()) for row in collect_dicts(rows.orderBy(order_by))]


@pytest.fixture
def ledger_of(spark):
    return lambda *entries: create_df(spark, schemas.ENTRY_SCHEMA, entries)


@pytest.fixture
def five_entries(ledger_of):
    return ledger_of(
        entry(id="a", registrar_type_id="sale", date=june_timestamp(24), amount=1000),
        entry(
            id="b",
            registrar_type_id="sale",
            date=june_timestamp(24, 23),
            amount=-300,
            cancelled=True,
        ),
        entry(
            id="c",
            registrar_type_id="gift",
            date=june_timestamp(24, second=-1),
            amount=5000,
        ),
        entry(id=None, registrar_type_id="fee", date=None, amount=5000),
        entry(
            id="e", registrar_type_id=None, date=dt.datetime(2030, 1, 1), amount=5001
        ),
    )


def test_registrar_types_are_sorted_by_count_then_name(five_entries):
    assert listed(analytics.by_registrar_type(five_entries)) == [
        ("sale", 2, 700, 1),
        ("fee", 1, 5000, 2),
        ("gift", 1, 5000, 3),
    ]


def test_dates_are_sorted_descending(five_entries):
    assert listed(analytics.by_date(five_entries, limit=2)) == [
        (dt.date(2030, 1, 1), 1, 5001, 1),
        (dt.date(2024, 6, 24), 2, 700, 2),
    ]


def test_top_amounts_break_ties_by_id_with_nulls_last(five_entries):
    top_amounts_df = analytics.top_amounts(five_entries, limit=3).select(
        "position", "id", "amount"
    )
    assert listed(top_amounts_df) == [(1, "e", 5001), (2, "c", 5000), (3, None, 5000)]


def test_filter_bounds_are_inclusive(five_entries):
    def collect_ids(rows):
        return {row["id"] for row in collect_dicts(rows)}

    assert collect_ids(analytics.filter_by_amount_range(five_entries, 1000, 5000)) == {
        "a",
        "c",
        None,
    }
    assert collect_ids(
        analytics.filter_recent_entries(five_entries, "2024-07-01T15:00")
    ) == {"a", "b", "e"}


def test_balances_include_only_active_entries(ledger_of):
    today = dt.date(2024, 7, 1)
    ledger_df = ledger_of(
        entry(amount=100, cancelled=False),
        entry(amount=-30, cancelled=False, date_of_expire=today),
        entry(amount=7, cancelled=False, date_of_expire=dt.date(2024, 6, 30)),
        entry(amount=7, cancelled=True),
        entry(amount=7, cancelled=None),
    )
    assert collect_multiset(analytics.compute_balances(ledger_df, today)) == {
        ("x", "x", 2, 100, -30, 70): 1
    }


def test_finds_overdrafts_from_intraday_and_undated_entries(ledger_of, as_if_large):
    def make_entry(profile, amount, **timestamps):
        return entry(
            **{PROFILE_COL: profile}, amount=amount, cancelled=False, **timestamps
        )

    ledger_df = ledger_of(
        make_entry("within a day", -5, date=june_timestamp(3, 9)),
        make_entry("within a day", 8, date=june_timestamp(3, 10)),
        make_entry(
            "written early",
            -2,
            created_at=june_timestamp(1),
            ingested_at=june_timestamp(9),
        ),
        make_entry("written early", 9, date=june_timestamp(2)),
        make_entry("no time", 4, date=june_timestamp(1)),
        make_entry("no time", -6),
        make_entry("same instant", -5, date=june_timestamp(1)),
        make_entry("same instant", 5, date=june_timestamp(1)),
        make_entry("covered", 5, date=june_timestamp(30)),
        make_entry("covered", -5),
    )
    assert listed(analytics.find_overdrafts(ledger_df), PROFILE_COL) == [
        ("no time", "x", None, -2, -2),
        ("within a day", "x", dt.date(2024, 6, 3), -5, 3),
        ("written early", "x", dt.date(2024, 6, 1), -2, 7),
    ]


def test_queue_status_computes_id_and_timestamp_ranges_independently(spark):
    items = [
        (1, "INSERT", "{}", june_timestamp(5)),
        (9, "INSERT", "{}", june_timestamp(2)),
        (4, "", "{}", None),
    ]
    assert set(
        collect_multiset(
            administration.get_queue_status(
                create_df(spark, schemas.OUTBOX.schema, items)
            )
        )
    ) == {
        ("INSERT", 2, 1, 9, june_timestamp(2), june_timestamp(5)),
        ("UNKNOWN", 1, 4, 4, None, None),
        (None, 3, 1, 9, june_timestamp(2), june_timestamp(5)),
    }


def test_duplicate_business_keys_require_distinct_ids(ledger_of):
    records = [
        ("shared", "a", 1),
        ("shared", "a", 1),
        ("shared", "b", -4),
        ("copied", "c", 1),
    ]
    records += [("copied", "c", 1), ("copied", None, 2), (None, "d", 1), (None, "e", 1)]
    ledger_df = ledger_of(
        *(
            entry(**request(0, key, amount), id=entry_id)
            for key, entry_id, amount in records
        )
    )
    assert collect_multiset(consistency.find_duplicate_keys(ledger_df)) == {
        ("type", "shared", 1, 2, 3, -4, 1): 1
    }


def test_deduplication_keeps_earliest_delivery(ledger_of):
    duplicates = [
        entry(id="a", ingested_at=timestamp)
        for timestamp in (june_timestamp(2), None, june_timestamp(1))
    ]
    deduplicated_df = consistency.deduplicate_redeliveries(
        ledger_of(*duplicates, entry(id="a", amount=2))
    )
    assert listed(
        deduplicated_df.select("amount", "ingested_at", "copies"), "amount"
    ) == [
        (1, june_timestamp(1), 3),
        (2, None, 1),
    ]


def test_lags_are_rounded_down(ledger_of):
    entries = (
        entry(created_at=june_timestamp(1), ingested_at=june_timestamp(1, second=s))
        for s in (-0.4, 0, 0.9, 7200)
    )
    distribution_df = latency.compute_lag_distribution(
        ledger_of(*entries, entry(ingested_at=june_timestamp(1)))
    )
    assert listed(distribution_df, "lag_seconds") == [(-1, 1), (0, 2), (7200, 1)]


def test_fits_lag_against_batch_size(ledger_of):
    # Entry lags in seconds, one batch per day. The last batch exceeds the lag cutoff and is excluded.
    lags_by_day = {1: [3], 2: [6, 1], 3: [6, 0, 2], 4: [31]}
    ledger_df = ledger_of(
        *(
            entry(
                created_at=june_timestamp(day, second=-lag),
                ingested_at=june_timestamp(day),
            )
            for day, lags in lags_by_day.items()
            for lag in lags
        )
    )
    assert tuple(latency.fit_lag_by_batch_size(ledger_df).first()) == pytest.approx(
        (3, 2, 1.5, 0.5**0.5)
    )
