"""Business key hashes used for uniqueness claims."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    sha2,
    when,
)

from synthledger.functions.columns import column
from synthledger.schemas import BUSINESS_KEY


def _coalesce_string(col_name: str, default: str) -> Column:
    return coalesce(column(col_name).cast("string"), lit(default))


def single_write_hash(
    key: Sequence[str] = BUSINESS_KEY, null_as_empty: Collection[str] = ()
) -> Column:
    """Return the key hash for single writes: SHA-256 of `name:value` pairs sorted by name."""
    pairs = [
        concat(
            lit(f"{name}:"),
            _coalesce_string(name, "" if name in null_as_empty else "null"),
        )
        for name in sorted(key)
    ]
    return sha2(concat_ws("|", *pairs), 256)


def bulk_load_hash(key: Sequence[str] = BUSINESS_KEY) -> Column:
    """Return the key hash for bulk loads: MD5 of the values in key order, with nulls as ""."""
    return md5(concat_ws("|", *(_coalesce_string(name, "") for name in key)))


def explode_key_hashes() -> Column:
    """Explode to one row per hash that the business key may have been claimed under."""
    return explode(array(single_write_hash(), bulk_load_hash()))


def explode_stored_key_hashes() -> Column:
    """Like `explode_key_hashes`, for stored entries whose null key strings may have been empty."""
    type_col, document_col = BUSINESS_KEY[:2]
    hash_variants = (
        when(coalesce(*null_cols).isNull(), single_write_hash(null_as_empty=null_cols))
        for null_cols in ([type_col], [document_col], [type_col, document_col])
    )
    return explode(
        array_compact(array(single_write_hash(), bulk_load_hash(), *hash_variants))
    )
