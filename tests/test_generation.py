from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from synthledger import schemas
from synthledger.operators.edits import delete_where
from synthledger.operators.generation import (
    measure_spec_drift,
    generate,
    generate_rows,
)
from synthledger.operators.mapping import ColumnMapping, map_columns
from synthledger.operators.value_lists import load_value_lists
from synthledger.plans import generators as g
from synthledger.plans import ledgers, presets
from synthledger.plans.specs import ColumnSpec, TableSpec
from synthledger.schemas import INT, LONG, STRING
from tests.support import (
    assert_count_near,
    get_physical_plan,
    collect_dicts,
    collect_multiset,
)

GENERATION_CONTEXT = g.GenerationContext(
    as_of="2024-07-01", lists=presets.DEFAULT_VALUE_LISTS
)
ITEMS = TableSpec(
    "items",
    (
        ColumnSpec("id", LONG, g.Sequence()),
        ColumnSpec("name", STRING, g.RandomString(12)),
    ),
)


def test_table_backed_list_join_matches_literal_list_results(spark, as_if_large):
    entries_df = spark.range(503).selectExpr(
        "if(id < 3, 'short', 'long') AS list_name",
        "-7 * id AS entry_no",
        "string(id) AS entry",
    )
    spec = ITEMS.with_columns(
        ColumnSpec("a", STRING, g.ListChoice("short")),
        ColumnSpec("b", INT, g.ListChoice("long"), nullable=True, null_probability=0.5),
        ColumnSpec("c", STRING, g.JsonObject({"inner": g.ListChoice("long")})),
    )
    mappings = [
        ColumnMapping("id", "id"),
        ColumnMapping("a", "d", generator=g.ListChoice("long")),
    ]

    def generate_and_collect(max_constant):
        value_lists = load_value_lists(entries_df, spec.list_names(), max_constant)
        assert isinstance(value_lists["long"], g.TableBackedList) == (
            max_constant < 500
        )
        context = replace(GENERATION_CONTEXT, lists=value_lists)
        generated_df = generate_rows(spark, spec, 5000, context)
        assert "NestedLoop" not in get_physical_plan(generated_df)
        drift_df = measure_spec_drift(
            generated_df.withColumn("b", col("b") + 250), spec, context
        )
        assert_count_near(
            drift_df.filter("column_name = 'b'").first().foreign_values, 1250
        )
        return [
            collect_multiset(df)
            for df in (
                generated_df,
                map_columns(generated_df, mappings, context),
                drift_df,
            )
        ]

    assert generate_and_collect(max_constant=10) == generate_and_collect(
        max_constant=1000
    )


def test_ledger_specs_match_schema_columns():
    assert (
        tuple(ledgers.build_sparse_ledger_spec().column_names) == schemas.ENTRY_COLUMNS
    )
    assert tuple(ledgers.dense_ledger().column_names) == schemas.ENTRY_COLUMNS[:51]
    assert (
        tuple(ledgers.build_realistic_ledger_spec().column_names)
        == schemas.ENTRY_COLUMNS[:50]
    )


@pytest.mark.parametrize(
    "spec", [ledgers.dense_ledger(), ledgers.build_realistic_ledger_spec()]
)
def test_generated_rows_have_no_spec_drift(spark, spec):
    generated_df = generate_rows(spark, spec, 5000, GENERATION_CONTEXT)
    for column_drift in collect_dicts(
        measure_spec_drift(generated_df, spec, GENERATION_CONTEXT)
    ):
        assert column_drift["foreign_values"] == 0
        assert_count_near(
            5000 * column_drift["null_share"],
            5000 * column_drift["declared_null_share"],
        )
