"""Tests that batched fills neither lose nor duplicate rows when interrupted or rerun."""

from dataclasses import replace

import pytest

from synthledger.jobs import generation as jobs
from synthledger.operators import ledger_fill
from synthledger.operators.batched_fill import (
    FillOptions,
    dual_write,
)
from synthledger.plans import generators as g
from synthledger.plans.specs import ColumnSpec, TableSpec
from synthledger.schemas import BUSINESS_KEY, INT, LONG, STRING
from synthledger.sources.layouts import PartitionLayout
from tests.support import read_input_records, collect_multiset

ITEMS = TableSpec(
    "items",
    (
        ColumnSpec("id", LONG, g.Sequence()),
        ColumnSpec("name", STRING, g.RandomString(12)),
    ),
)
CHECKED_TABLE = replace(
    ledger_fill.CHECKED_LEDGER.select(["id", *BUSINESS_KEY, "amount"]),
    layout=PartitionLayout(),
)
TEN_ROW_BATCH_OPTIONS = FillOptions(batch_rows=10)


def test_refill_job(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    row_numbers = [
        row["row_number"] for row in read_input_records(data_dir, "staged_rows")
    ]
    first_size = len(row_numbers)
    second_size = 2 * len(row_numbers)
    sizes_by_stage = dict.fromkeys(("first", "truncate", "drop"), [first_size])
    sizes_by_stage |= dict.fromkeys(("second", "replay"), [first_size, second_size])
    expected = []
    for stage, sizes in sizes_by_stage.items():
        generated = sum(sizes)
        in_range = sum(1 <= number <= size for size in sizes for number in row_numbers)
        expected += [
            ("dual_write", stage, generated, generated, generated, None, None),
            ("with_checks", stage, generated, generated, None, generated, generated),
            ("positional", stage, in_range, in_range, None, None, None),
        ]
    assert collect_multiset(jobs.batched_refill(spark, data_dir)) == dict.fromkeys(
        expected, 1
    )
