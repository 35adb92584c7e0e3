"""Generate a deliberately corrupted copy of the input tables as synthetic test data.

Nullable values are randomly set to null, about a third of each table's rows become duplicates of one
row (except for any unique ID), and key values are copied between rows to create key collisions.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from synthledger import schemas
from synthledger.sources.inputs import INPUT_SCHEMAS

CLEAN_TABLES = ("departments", "value_lists")
TABLES_WITHOUT_UNIQUE_ID = ("bonus_ledger", "saga_log")
KEYS = (
    schemas.BUSINESS_KEY,
    ("saga_id",),
    ("key_fields_hash",),
    ("entry_id",),
    ("date",),
)


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name, schema in INPUT_SCHEMAS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name not in CLEAN_TABLES:
            duplicated_columns = (
                schema.names if name in TABLES_WITHOUT_UNIQUE_ID else schema.names[1:]
            )
            nullable_columns = [
                f.name for f in schema if f.nullable and f.name != "batch_id"
            ]
            _corrupt_rows(rows, nullable_columns, duplicated_columns, rng)
        dirty_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(dirty_table, target_dir / f"{name}.parquet")


def _corrupt_rows(
    rows: list[dict],
    nullable_columns: list[str],
    duplicated_columns: list[str],
    rng: random.Random,
) -> None:
    template_row = dict(rng.choice(rows))
    for row in rows:
        for key in KEYS:
            if key[0] in row and rng.random() < 0.1:
                source_row = rng.choice(rows)
                row.update((name, source_row[name]) for name in key)
        row.update((name, None) for name in nullable_columns if rng.random() < 0.05)
        if rng.random() < 1 / 3:
            row.update((name, template_row[name]) for name in duplicated_columns)
    rng.shuffle(rows)
