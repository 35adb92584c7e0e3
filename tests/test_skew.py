"""Test that the shared join and ranking operators stay correct and balanced under data skew."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from synthledger.operators import ranking
from synthledger.operators.joins import matching, skew_aware_join, prefilter_by_keys
from synthledger.session import materialize
from tests.support import (
    create_df,
    get_physical_plan,
    collect_dicts,
    settings,
    collect_multiset,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows are duplicates with key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id END AS key"
    return spark.range(0, 20_000, 1, 16).selectExpr(key_expr)


def max_partition_fraction(rows):
    sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = create_df(
        spark, "key bigint, label string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    joined_df = skew_aware_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(skewed, as_if_large):
    counts_df = skewed.groupBy("key").agg(count("*").alias("n"))
    unsalted_df = skewed.join(counts_df, "key")
    assert max_partition_fraction(unsalted_df) > 0.5
    assert (
        max_partition_fraction(skew_aware_join(skewed, counts_df, ["key"], "inner"))
        < 0.3
    )


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = get_physical_plan(
        skew_aware_join(skewed, create_df(spark, "key bigint", [(0,)]), ["key"], "left")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_with_underestimated_size_is_not_broadcast(spark):
    null_columns = {f"empty{i}": lit(None).cast("string") for i in range(60)}
    wide_df = materialize(
        spark.range(20_000).selectExpr("md5(string(id)) key").withColumns(null_columns)
    )
    lookup_df = wide_df.select("key")
    df = spark.range(200_000).selectExpr("string(id) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_physical_plan(df.join(lookup_df, "key", "left"))
        assert "Broadcast" not in get_physical_plan(
            skew_aware_join(df, lookup_df, ["key"], "left")
        )
        assert prefilter_by_keys(df, lookup_df) is df


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(ValueError, match="same type"):
        matching(skewed, create_df(spark, "key int", [(0,)]))


def test_prefilter_is_skipped_when_it_would_shuffle(spark, skewed, as_if_large):
    assert prefilter_by_keys(skewed, create_df(spark, "key bigint", [(3,)])) is skewed


def test_row_numbers_are_consecutive_across_partitions(skewed, as_if_large):
    rows = collect_dicts(
        ranking.numbered(skewed, [desc_nulls_last("key")]).orderBy("position")
    )
    assert [row["position"] for row in rows] == list(range(1, 20_001))
    keys = [-1 if row["key"] is None else row["key"] for row in rows]
    assert keys == sorted(keys, reverse=True)


def test_running_totals_accumulate_per_group_across_partitions(spark, as_if_large):
    group_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 50) END AS g"
    )
    df = spark.range(0, 6000, 1, 5).selectExpr("id", group_expr, "id % 7 - 2 AS w")
    totals_df = ranking.running_total(df, col("w"), [desc("id")], within=["g"])
    expected_totals = Counter()
    group_totals = defaultdict(set)
    for row in collect_dicts(totals_df.orderBy(desc("id"))):
        expected_totals[row["g"]] += row["w"]
        assert row["running_total"] == expected_totals[row["g"]]
        group_totals[row["g"]].add(row["group_total"])
    assert group_totals == {group: {total} for group, total in expected_totals.items()}
    assert totals_df.count() == 6000
