import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from synthledger import schemas
from synthledger.jobs import analytics as analytics_jobs
from synthledger.jobs import lookups as jobs
from synthledger.jobs.monitoring import latency_percentiles
from synthledger.operators import analytics, latency, paging, query_suite, sampling
from synthledger.schemas import OWNER_COL, PROFILE_COL
from tests import models
from tests.support import (
    LARGE_DATA_CONF,
    assert_count_near,
    entry,
    create_df,
    read_input_records,
    get_physical_plan,
    collect_dicts,
    settings,
    collect_multiset,
)

PAGES = [
    (0, 5),
    (3, 70),
    (63, 2),
    (64, 64),
    (390, 50),
    (None, None),
    (2**31 - 1, 10_000),
]
INVALID_PAGES = [(-1, 5), (0, 0), (0, 10_001)]


def sort_for_pagination(rows, sort_by, descending):
    presorted_rows = sorted(
        rows, key=lambda row: models.nulls_last_sort_key(row.values())
    )
    non_null_rows = [row for row in presorted_rows if row[sort_by] is not None]
    non_null_rows.sort(key=lambda row: row[sort_by], reverse=descending)
    return non_null_rows + [row for row in presorted_rows if row[sort_by] is None]


def expected_pages(sorted_rows, default_limit):
    pages = [(offset or 0, limit or default_limit) for offset, limit in PAGES]
    return Counter(
        (offset, limit, position, *row.values())
        for offset, limit in pages
        for position, row in enumerate(sorted_rows[offset : offset + limit], offset + 1)
    )


@pytest.fixture
def tied_rows(spark, monkeypatch):
    """Return entries with many sort ties, duplicates and null dates, skewed to one profile.

    MAX_WINDOW_ROWS is lowered so that some days exceed the row limit for a single task.
    """
    monkeypatch.setattr(paging, "MAX_WINDOW_ROWS", 20)
    rng = random.Random(1)
    timestamps = [None] * 9 + [
        dt.datetime(2024, 1, d, hour) for d in range(1, 15) for hour in (0, 9)
    ]
    rows = [
        (
            rng.choice([None, "", "a", "B"]),
            rng.choice(timestamps),
            rng.choice("ppppq"),
            rng.randrange(3),
        )
        for _ in range(400)
    ]
    return create_df(
        spark, f"id string, date timestamp_ntz, {PROFILE_COL} string, amount int", rows
    )


@pytest.mark.parametrize(
    ("sort_by", "descending"), [("date", True), ("date", False), ("id", True)]
)
def test_list_pages_match_full_sort(spark, tied_rows, as_if_large, sort_by, descending):
    requests_df = create_df(
        spark, "page_offset int, page_limit int", PAGES * 2 + INVALID_PAGES
    )
    sorted_rows = sort_for_pagination(collect_dicts(tied_rows), sort_by, descending)
    pages_df = paging.list_pages(tied_rows, requests_df, sort_by, descending)
    assert collect_multiset(pages_df) == expected_pages(sorted_rows, 100)


@pytest.mark.parametrize("descending", [True, False])
def test_small_offset_page_pushes_down_date_filter(spark, data_dir, descending):
    ledger_df = spark.read.parquet(f"{data_dir}/bonus_ledger.parquet")
    requests_df = create_df(spark, "page_offset int, page_limit int", [(40, 25)])
    page_df = paging.list_pages(ledger_df, requests_df, descending=descending)
    expected = sort_for_pagination(collect_dicts(ledger_df), "date", descending)[40:65]
    assert (
        collect_dicts(page_df.orderBy("position").select(*ledger_df.columns))
        == expected
    )
    assert "GreaterThanOrEqual(date" in get_physical_plan(page_df)


def test_profile_pages_match_full_sort(spark, tied_rows, as_if_large):
    requests = [
        (profile, *page)
        for profile in ("p", "q", "P", None)
        for page in PAGES + INVALID_PAGES
    ]
    requests_df = create_df(
        spark, "profile_id string, page_offset int, page_limit int", requests
    )
    sorted_rows = sort_for_pagination(collect_dicts(tied_rows), "date", descending=True)
    expected = [
        expected_pages([r for r in sorted_rows if r[PROFILE_COL] == p], 20)
        for p in "pq"
    ]
    assert (
        collect_multiset(paging.profile_pages(tied_rows, requests_df))
        == expected[0] + expected[1]
    )


def test_query_suite_job(spark, data_root):
    report = collect_dicts(
        jobs.operational_query_suite(spark, str(data_root / "sf0.001"))
    )
    assert len(report) == 10
    for row in report:
        assert row["calls"] == 5 and row["rows"] > 0
        assert 0 < row["min_ms"] <= row["median_ms"] <= row["max_ms"]


@pytest.fixture
def mostly_copies(spark):
    """Return 600,000 rows, two thirds of which are identical."""
    return spark.range(600_000).selectExpr("if(id % 3 = 0, id, -1) AS value")


def test_exact_sample_draws_duplicate_rows_independently(mostly_copies):
    sample_df = sampling.sample_exact(mostly_copies, 900)
    sampled_rows = collect_dicts(sample_df.orderBy("draw_no"))
    unique_values = [row["value"] for row in sampled_rows if row["value"] >= 0]
    assert [row["draw_no"] for row in sampled_rows] == list(range(1, 901))
    assert len(set(unique_values)) == len(unique_values)
    assert_count_near(len(unique_values), 300)
    assert_count_near(
        sum(value < 300_000 for value in unique_values), len(unique_values) / 2
    )
    assert collect_multiset(
        sampling.sample_exact(mostly_copies.repartition(3), 900)
    ) == collect_multiset(sample_df)
    assert collect_multiset(
        sampling.sample_exact(mostly_copies, 900, seed=1)
    ) != collect_multiset(sample_df)


def test_percentage_sample_downsamples_duplicates_proportionally(mostly_copies):
    sample_df = sampling.sample_by_percentage(mostly_copies, 900)
    sampled_rows = collect_dicts(sample_df)
    assert (len(sampled_rows), sampled_rows[0]["sample_pct"]) == (900, 0.5)
    assert_count_near(sampled_rows[0]["sampled_rows"], 3000)
    assert_count_near(sum(row["value"] >= 0 for row in sampled_rows), 300)
    assert collect_multiset(
        sampling.sample_by_percentage(mostly_copies.coalesce(1), 900)
    ) == collect_multiset(sample_df)


def test_sample_prefilters_before_shuffle_without_changing_result(spark, monkeypatch):
    values_df = spark.range(1_000_000).selectExpr(
        "if(id < 300000, id DIV 3000, id) AS value"
    )
    candidate_dfs = []
    original_prefilter = sampling._contenders

    def spy(*args):
        candidate_dfs.append(original_prefilter(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(sampling, "_contenders", spy)
    sample = collect_multiset(sampling.sample_exact(values_df))
    assert "hashpartitioning" not in get_physical_plan(candidate_dfs[0])
    assert candidate_dfs[0].distinct().count() < 100_000
    monkeypatch.setattr(sampling, "_contenders", lambda rows, *_: rows)
    assert sample == collect_multiset(sampling.sample_exact(values_df))


def test_sampling_small_table_returns_all_rows(spark):
    df = create_df(spark, "value string", [("a",), ("a",), (None,), ("b",)])
    assert collect_multiset(
        sampling.sample_exact(df).drop("draw_no")
    ) == collect_multiset(df)
    assert collect_multiset(
        sampling.sample_by_percentage(df).select("value")
    ) == collect_multiset(df)


def test_empty_percentage_sample_falls_back_to_full_table(spark):
    samples = (
        collect_dicts(sampling.sample_by_percentage(spark.range(300), 1, seed))
        for seed in range(99)
    )
    assert (
        len(next(sample for sample in samples if sample[0]["sampled_rows"] == 0)) == 1
    )


def test_sampling_jobs_return_subset_of_ledger(spark, any_dir):
    ledger_df = spark.read.parquet(f"{any_dir}/bonus_ledger.parquet")
    for job in (jobs.sample_exact, jobs.sample_fraction):
        sample = collect_multiset(job(spark, any_dir).select("id", PROFILE_COL))
        assert sample.total() == 100 and sample <= collect_multiset(
            ledger_df.select("id", PROFILE_COL)
        )


def test_period_end_date_includes_only_midnight(spark):
    timestamps = [dt.datetime(2024, 5, 31), dt.datetime(2024, 5, 31, 0, 0, 0, 1), None]
    ledger_df = create_df(
        spark,
        schemas.ENTRY_SCHEMA,
        [entry(date=ts, amount=2**31 - 1) for ts in timestamps],
    )

    def get_metric(report_type, **bounds):
        return analytics.run_report(
            ledger_df, report_type, period=analytics.Period(**bounds)
        ).first()[0]

    assert (
        get_metric("count", end="2024-05-31"),
        get_metric("count", start=dt.date(2024, 5, 31)),
    ) == (1, 2)
    assert get_metric("sum-amount") == 3 * (2**31 - 1)
    assert get_metric("max-amount", start="2030-01-01") is None
    with pytest.raises(ValueError, match="unknown report"):
        get_metric("forecast")


def test_reports_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(analytics_jobs.analytics_by_date(spark, data_dir))
    assert "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan
    assert "ReadSchema: struct<date:timestamp_ntz,amount:int>" in plan


def test_id_lookup_deduplicates_before_shuffle(spark, data_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        jobs.entry_by_id(spark, data_dir)
    )


def test_medians_are_exact_and_ignore_non_finite_durations(spark, as_if_large):
    invalid_durations = [None, float("nan"), float("inf"), float("-inf")]
    rows = [
        ("even", value) for value in [1.0, 2.0, 2.0, 3.0, 7.0, 9.0, *invalid_durations]
    ]
    rows += [(None, float(value % 101)) for value in range(303)] + [
        ("unmeasured", None)
    ]
    summary_df = latency.summarise_latency(
        create_df(spark, "name string, duration_ms double", rows), "name"
    )
    assert set(collect_multiset(summary_df)) == {
        ("even", 6, 1.0, 9.0, 4.0, 2.5, 3.0),
        (None, 303, 0.0, 100.0, 50.0, 50.0, 50.0),
    }


def test_percentiles_are_within_rank_error_bound(spark):
    calls_df = spark.range(0, 200_000, 1, 40).select(
        (col("id") / 5).alias("duration_ms")
    )
    (row,) = collect_dicts(latency.estimate_percentiles(calls_df))
    for percentile in (50, 90, 95, 99):
        assert row[f"p{percentile}_ms"] == pytest.approx(percentile * 400, abs=40)
    assert row["within_limits"] is False


def test_percentiles_job(spark, any_dir):
    calls = [
        row
        for row in read_input_records(any_dir, "api_calls")
        if row["duration_ms"] is not None
    ]
    report = collect_dicts(latency_percentiles(spark, any_dir))
    assert sum(row["calls"] for row in report) == len(calls)
    for row in report:
        durations = sorted(
            call["duration_ms"]
            for call in calls
            if call["operation"] == row["operation"]
        )
        for percentile in (50, 90, 95, 99):
            ranks = (
                rank
                for rank, value in enumerate(durations, 1)
                if value == row[f"p{percentile}_ms"]
            )
            rank_error = min(
                abs(rank - percentile / 100 * len(durations)) for rank in ranks
            )
            assert rank_error <= 0.001 * len(durations) + 1


@pytest.mark.parametrize("step", [1, 7001])
def test_ids_at_offsets_match_full_sort(spark, as_if_large, step):
    edge_case_ids = ["", "a", "a\0", "ab", "é", "éa", "\uffff", "𠮟", "𠮟a"] * 2 + [
        "hot"
    ] * 9000
    non_null_ids = sorted(
        edge_case_ids + [f"{number * 7919:x}" for number in range(12_000)]
    )
    sorted_ids = [*non_null_ids, *[None] * 500]
    ledger_df = create_df(
        spark, "id string", [(value,) for value in reversed(sorted_ids)]
    ).repartition(5)
    offsets = [-1, 0, *range(0, len(sorted_ids), step), len(sorted_ids)]
    offsets_df = create_df(
        spark, "row_offset bigint", [(offset,) for offset in offsets]
    )
    expected = Counter((offset, sorted_ids[offset]) for offset in offsets[1:-1])
    assert (
        collect_multiset(paging.get_ids_at_offsets(ledger_df, offsets_df)) == expected
    )


def test_deep_pagination_ranks_only_days_overlapping_requested_pages(
    spark, monkeypatch
):
    ranked_day_counts = []
    original_rank_days = paging._rank_days

    def spy(ledger_df, days_df, *args):
        ranked_day_counts.append(days_df.count())
        return original_rank_days(ledger_df, days_df, *args)

    monkeypatch.setattr(paging, "_rank_days", spy)
    date_expr = "date_sub(DATE '2024-06-30', int(id DIV 500)) AS date"
    ledger_df = spark.range(100_000).selectExpr(
        "id", date_expr, f"'busy' AS {PROFILE_COL}"
    )
    offsets = (0, 70_499, 99_999, 2**31 - 1)
    requests_df = create_df(
        spark,
        "profile_id string, page_offset int, page_limit int",
        [("busy", offset, 2) for offset in offsets],
    )
    expected = {
        (position, position - 1): 1 for position in (1, 2, 70_500, 70_501, 100_000)
    }
    for paginate in (paging.list_pages, paging.profile_pages):
        assert (
            collect_multiset(paginate(ledger_df, requests_df).select("position", "id"))
            == expected
        )
    assert ranked_day_counts == [4, 4]


def test_parameter_discovery_prefilters_large_ledger_before_deduplication(
    spark, data_dir, monkeypatch
):
    expected = collect_multiset(jobs.discover_parameters(spark, data_dir))
    monkeypatch.setattr(query_suite, "GLIMPSED_ROWS", 200)
    with settings(spark, LARGE_DATA_CONF):
        prefiltered_df = jobs.discover_parameters(spark, data_dir)
        assert f"LessThanOrEqual({PROFILE_COL}," in get_physical_plan(prefiltered_df)
        assert collect_multiset(prefiltered_df) == expected
