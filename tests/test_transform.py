import pytest
from pyspark.sql.functions import lit

from synthledger.jobs import transforms as jobs
from synthledger.operators.mapping import ColumnMapping, map_columns
from synthledger.operators.transform import apply_batches
from synthledger.plans.transformations import (
    TransformBatch,
    Lookup,
    Mutate,
    Swap,
    Template,
)
from tests import models
from tests.support import (
    assert_drawn_from,
    assert_count_near,
    create_df,
    read_input_records,
    collect_dicts,
    collect_multiset,
)

PREFIX_LOOKUP = Lookup("prefix", "codes", "text", "code", "id")


def apply_single_batch(rows, *transformations, **options):
    return apply_batches(rows, [TransformBatch.of(*transformations)], **options)


def values(rows, column):
    return [row[column] for row in collect_dicts(rows.orderBy("id"))]


def test_templates_insert_values_verbatim(spark):
    # Synthetic names containing characters that are special in format strings or regexes.
    names = ["{id}", "a\\$1", " O'Neil ", "", None, "İLKER ΟΔΟΣ ЁЖ𠮟"]
    df = create_df(spark, "id int, name string", enumerate(names))
    result_df = apply_single_batch(
        df,
        Template("lower", "{name}#{id}", lowercase=True),
        Template("copy", "{name}"),
        Template("fixed", "no {} placeholder"),
        Template("nothing", ""),
    )
    expected = [
        None if name is None else f"{name}#{i}".lower() for i, name in enumerate(names)
    ]
    assert values(result_df, "lower") == expected
    assert values(result_df, "copy") == names
    assert set(collect_multiset(result_df.select("fixed", "nothing"))) == {
        ("no {} placeholder", "")
    }
    assert dict(result_df.dtypes)["lower"] == "string"


@pytest.mark.parametrize("kind", ["replace", "delete", "insert"])
@pytest.mark.parametrize("text", ["ab𠮟d", "", None])
def test_typo_positions_are_uniformly_distributed(spark, kind, text):
    df = spark.range(2000).withColumn("text", lit(text).cast("string"))
    result_df = apply_single_batch(df, Mutate("text", 1, (kind,)))
    assert_drawn_from(values(result_df, "text"), models.enumerate_typos(text, kind))


def test_mixed_typos_are_recorded_and_independent_of_partitioning(spark):
    df = spark.range(6000).withColumn("t", lit("abc"))
    mutation = Mutate("t", 0.5, record_as="edit")
    result_df = apply_single_batch(df, mutation)
    assert_drawn_from(
        values(result_df, "edit"), ["none"] * 3 + ["replace", "delete", "insert"]
    )
    assert all(
        row["t"] in models.enumerate_typos("abc", row["edit"])
        for row in collect_dicts(result_df)
    )
    assert collect_multiset(
        apply_single_batch(df.repartition(5), mutation)
    ) == collect_multiset(result_df)
    assert collect_multiset(
        apply_single_batch(df, mutation, seed=7)
    ) != collect_multiset(result_df)


def test_swaps_are_atomic_independent_and_applied_in_order(spark):
    df = spark.range(4000).withColumns({column: lit(column) for column in "abc"})
    result_df = apply_single_batch(df, Swap("a", "b", 0.5), Swap("b", "c", 0.5))
    permutations = (row["a"] + row["b"] + row["c"] for row in collect_dicts(result_df))
    assert_drawn_from(permutations, ["abc", "bac", "acb", "bca"])


def test_assignments_are_visible_only_to_later_batches(spark):
    df = create_df(spark, "id int, code int, prefix string", [(1, 1, "old")])
    tables = {"codes": create_df(spark, "id bigint, text string", [(1, "new")])}
    copy_prefix = Template("result", "{prefix}")
    same_batch_df = apply_single_batch(df, PREFIX_LOOKUP, copy_prefix, tables=tables)
    separate_batches_df = apply_batches(
        df,
        [TransformBatch.of(PREFIX_LOOKUP), TransformBatch.of(copy_prefix)],
        tables=tables,
    )
    assert list(collect_multiset(same_batch_df)) == [(1, 1, "new", "old")]
    assert list(collect_multiset(separate_batches_df)) == [(1, 1, "new", "new")]


@pytest.mark.parametrize(
    ("keep", "expected"),
    [(False, ["new", None, None, None]), (True, ["new", None, "old", "old"])],
)
def test_lookup_misses(spark, keep, expected):
    rows = [(i, code, "old") for i, code in enumerate([1, 2, 3, None])]
    df = create_df(spark, "id int, code int, prefix string", rows)
    lookup_df = create_df(
        spark, "id int, text string", [(1, "new"), (2, None), (None, "a"), (None, "b")]
    )
    lookup = Lookup("prefix", "codes", "text", "code", "id", keep_on_miss=keep)
    assert (
        values(apply_single_batch(df, lookup, tables={"codes": lookup_df}), "prefix")
        == expected
    )


def test_rejects_invalid_transformations(spark):
    df = create_df(spark, "id int, code int, prefix string", [(1, 1, "old")])
    duplicate_keys_df = create_df(spark, "id int, text string", [(5, "a"), (5, "b")])
    with pytest.raises(ValueError, match="repeats the key 5"):
        apply_single_batch(df, PREFIX_LOOKUP, tables={"codes": duplicate_keys_df})
    with pytest.raises(ValueError, match="unknown table"):
        apply_single_batch(df, PREFIX_LOOKUP)
    with pytest.raises(ValueError, match="unknown columns: nickname"):
        apply_single_batch(df, Template("prefix", "{nickname}"))
    with pytest.raises(ValueError, match="assigns twice"):
        TransformBatch.of(PREFIX_LOOKUP, Mutate("prefix", 0.1))
    with pytest.raises(ValueError, match="probability"):
        Swap("a", "b", 1.5)
    with pytest.raises(ValueError, match="operations"):
        Mutate("prefix", 0.1, ("shuffle",))
    with pytest.raises(ValueError, match="unknown columns: nickname"):
        map_columns(df, [ColumnMapping("nickname", "name")])


def test_single_operation_job(spark, any_dir):
    rows = collect_dicts(jobs.mutate_single_operation(spark, any_dir))
    for column, kind in {
        "email": "replace",
        "first_name": "delete",
        "last_name": "insert",
    }.items():
        changed_rows = [row for row in rows if row[column] != row[f"old_{column}"]]
        assert all(
            row[column] in models.enumerate_typos(row[f"old_{column}"], kind)
            for row in changed_rows
        )
        old_values = [row[f"old_{column}"] for row in rows]
        assert_count_near(
            len(changed_rows),
            sum(
                value not in models.enumerate_typos(value, kind) for value in old_values
            )
            / 10,
        )


def test_mixed_job(spark, any_dir):
    last_names_by_id = {
        row["id"]: row["last_name"] for row in read_input_records(any_dir, "employees")
    }
    rows = collect_dicts(jobs.mutate_mixed(spark, any_dir))
    assert {row["id"]: row["old_last_name"] for row in rows} == last_names_by_id
    assert all(
        row["last_name"]
        in models.enumerate_typos(last_names_by_id[row["id"]], row["edit"])
        for row in rows
    )
    expected_edits = ["none"] * 27 + ["replace", "delete", "insert"]
    assert_drawn_from((row["edit"] for row in rows), expected_edits)


def test_swap_job(spark, any_dir):
    rows = collect_dicts(jobs.swap_names(spark, any_dir))
    for row in rows:
        old_names = [row["old_first_name"], row["old_last_name"]]
        assert [row["first_name"], row["last_name"]] == (
            old_names[::-1] if row["swapped"] else old_names
        )
    assert_count_near(sum(row["swapped"] for row in rows), len(rows) / 10)


def test_corrupted_copy_is_consistent_with_ground_truth_columns(spark, any_dir):
    employees_by_id = {
        row["id"]: row for row in read_input_records(any_dir, "employees")
    }
    rows = collect_dicts(jobs.corrupted_copy(spark, any_dir))
    assert len(rows) == len(employees_by_id)
    for row in rows:
        names = [
            employees_by_id[row["id"]]["first_name"],
            employees_by_id[row["id"]]["last_name"],
        ]
        clean_email = (
            None if None in names else "{}.{}@example.com".format(*names).lower()
        )
        first_name, last_name = names[::-1] if row["swapped"] else names
        assert (row["clean_email"], row["first_name"]) == (clean_email, first_name)
        assert row["last_name"] in models.enumerate_typos(last_name, row["name_edit"])
        assert row["email"] in models.enumerate_typos(
            clean_email, "replace" if row["email_edited"] else "none"
        )
    assert_count_near(sum(row["email_edited"] for row in rows), len(rows) / 10)
    assert_count_near(
        sum(row["email_edited"] and row["swapped"] for row in rows), len(rows) / 100
    )
