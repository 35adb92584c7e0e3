"""Test data skipping with Parquet Bloom filters and catalog statistics."""

import pytest

from synthledger import schemas
from synthledger.operators import joins, key_choice
from synthledger.operators.administration import SqlConsole
from synthledger.schemas import LEDGER
from synthledger.sources import catalog
from tests.support import (
    entry,
    create_df,
    walk_plan_nodes,
    collect_dicts,
    collect_multiset,
)

# These IDs fall within every file's range of random values, so min/max statistics prune nothing.
MISSING_IDS = [f"8000000{digit:x}-absent" for digit in range(12)]
NUM_ROWS = 6400


def count_rows_scanned(df):
    assert not df.collect()
    scans = (
        node
        for node, _ in walk_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("limit", [0, 200])
def test_lookup_returns_same_rows_with_and_without_pushdown(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", limit)
    df = create_df(spark, "a string, b string", ["xy", "xy", "xx", "yx", (None, "x")])
    keys_df = create_df(spark, "a string, b string", ["xy", "yx", "yx", (None, "x")])
    assert collect_multiset(joins.lookup_with_pushdown(df, keys_df)) == {
        ("x", "y"): 2,
        ("y", "x"): 1,
    }
    assert joins.lookup_with_pushdown(df, keys_df.select("a")).count() == 4
    assert joins.lookup_with_pushdown(df, keys_df.limit(0)).count() == 0


def test_partition_keys_are_ranked_by_rows_scanned(spark):
    ledger_df = create_df(
        spark,
        schemas.ENTRY_SCHEMA,
        [entry(id=entry_id) for entry_id in ("🙂a1", "🙂a2", "🙂", "", None)],
    )
    requested_ids = ["🙂a9", "🙂a9", "", None, "zz"]
    rows = [
        {"operation": "by_id", "entry_id": entry_id} for entry_id in requested_ids
    ] + [{"operation": "list_page"}]
    calls_df = create_df(spark, schemas.API_CALL_SCHEMA, rows)
    best, second, *others = collect_dicts(
        key_choice.rank_partition_keys(ledger_df, calls_df).orderBy("position")
    )
    assert list(best.values()) == ["id", 4, 2, 5, 2 + 2 + 1 + 5, 1]
    assert (
        list(second.values()) == [schemas.PROFILE_COL, 1, 5, 0, 30, 2]
        and len(others) == 6
    )
    empty_input_ranking_df = key_choice.rank_partition_keys(
        ledger_df.limit(0), calls_df.limit(0)
    )
    assert collect_multiset(empty_input_ranking_df.drop("column_name", "position")) == {
        (0, 0, 0, 0): 8
    }
