import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from synthledger.jobs import layouts as jobs
from synthledger.operators import partitioning
from synthledger.schemas import PROFILE_COL, STRING, TIMESTAMP_NTZ, record
from tests import models
from tests.support import (
    assert_count_near,
    read_input_records,
    collect_dicts,
    collect_multiset,
)

SCHEMA = record(id=STRING, dt=TIMESTAMP_NTZ)
LAYOUTS = partitioning.build_candidate_layouts("id", "dt")
EDGE_CASE_IDS = [
    "01a",
    "01b",
    "1",
    "AB",
    "ab",
    "a/b",
    "..",
    "%2",
    "*}",
    "a b",
    "ё𠮟x",
    "",
    None,
]
EDGE_CASE_ROWS = [
    (key, dt.datetime(2024, 1 + i % 3, 1)) for i, key in enumerate(EDGE_CASE_IDS)
]


def count_files_read(rows):
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def assert_sorted_in_several_files(rows):
    rows = sorted(rows, key=lambda row: (row["file_no"], row["position"]))
    keys = models.nulls_last_sort_key(row["id"] for row in rows)
    assert keys == sorted(keys)
    rows_per_file = Counter(row["file_no"] for row in rows)
    assert len(rows_per_file) >= 2 and list(rows_per_file) == list(
        range(1, len(rows_per_file) + 1)
    )
    assert [row["position"] for row in rows] == [
        p for n in rows_per_file.values() for p in range(1, n + 1)
    ]
    assert len({(row["id"], row["file_no"]) for row in rows}) == len(set(keys))


def test_finds_hot_values_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 450 = 1 THEN 'warm' "
    key_expr += "WHEN id % 1200 = 2 THEN 'mild' ELSE string(id) END AS key"
    skewed_df = spark.range(0, 360_000, 1, 20).selectExpr(key_expr)
    hot_values = {
        row["key"]: row
        for row in collect_dicts(partitioning.find_hot_values(skewed_df, "key", 0.002))
    }
    assert set(hot_values) == {"hot", "warm"}
    assert hot_values["hot"]["estimated_rows"] == pytest.approx(120_000, abs=360)
    assert hot_values["warm"]["estimated_rows"] == pytest.approx(800, abs=360)


def test_hot_profiles_job(spark, any_dir):
    counts = Counter(
        row[PROFILE_COL] for row in read_input_records(any_dir, "bonus_ledger")
    )
    total = counts.total()
    estimates = {
        profile: estimate
        for profile, estimate, _ in collect_multiset(jobs.hot_profiles(spark, any_dir))
    }
    assert {
        profile for profile, count in counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for profile, estimate in estimates.items():
        assert counts[profile] >= 0.001 * total >= abs(estimate - counts[profile])


def test_sorted_layout_job(spark, any_dir):
    rows = collect_dicts(jobs.layout_sorted(spark, any_dir))
    assert Counter((row["id"], row["amount"]) for row in rows) == Counter(
        (row["id"], row["amount"])
        for row in read_input_records(any_dir, "bonus_ledger")
    )
    assert_sorted_in_several_files(rows)


def test_six_layouts_job(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ledger_rows = read_input_records(data_dir, "bonus_ledger")
    rows_by_layout = defaultdict(Counter)
    for row in collect_dicts(jobs.layout_six_ways(spark, data_dir)):
        rows_by_layout[row["layout"]][row["id"], row["dt"]] += 1
        assert row["month"] == (
            f"{row['dt']:%Y-%m}" if "month" in row["layout"] else None
        )
        assert row["prefix"] == (row["id"][:2] if "prefix" in row["layout"] else None)
        assert row["bucket"] in (range(32) if row["layout"] == "bucket32" else [None])
    expected = Counter(
        (row["id"], row["date"]) for row in ledger_rows if row["id"] and row["date"]
    )
    assert rows_by_layout == dict.fromkeys(LAYOUTS, expected)


def test_bucket_distribution_job(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    profile_counts = Counter(
        row[PROFILE_COL] for row in read_input_records(data_dir, "bonus_ledger")
    )
    report = collect_dicts(jobs.ledger_bucket_distribution(spark, data_dir))
    for num_buckets in (16, 32, 64, 128):
        buckets = [row for row in report if row["bucket_count"] == num_buckets]
        assert sorted(row["bucket"] for row in buckets) == list(range(num_buckets))
        assert sum(row["row_count"] for row in buckets) == profile_counts.total()
        assert sum(row["profiles"] for row in buckets) == len(profile_counts)
        for row in buckets:
            expected_pct = Decimal(100 * row["row_count"]) / profile_counts.total()
            assert row["pct"] == float(
                expected_pct.quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
            assert_count_near(row["profiles"], len(profile_counts) / num_buckets)


def test_compaction_job(spark, any_dir):
    amounts_by_month = defaultdict(list)
    for row in read_input_records(any_dir, "bonus_ledger"):
        amounts_by_month[row["date"] and f"{row['date']:%Y-%m}"].append(row["amount"])
    report = collect_dicts(jobs.compact_ledger(spark, any_dir))
    assert {
        row["month"]: (row["row_count"], row["total_amount"]) for row in report
    } == {
        month: (len(amounts), sum(amounts))
        for month, amounts in amounts_by_month.items()
    }
    assert max(row["files_before"] for row in report) >= 8
    assert {(row["files_after"], row["small_files_after"]) for row in report} == {
        (1, 1)
    }
