"""Deterministic random values derived from a seed, a substream label and a row key.

`rand(seed)` depends on partitioning and row order, so a task retry or a different batch size would
change the data. Hashing the row key makes each value reproducible regardless of execution.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    expr,
    from_json,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from synthledger.functions.columns import quoted

DEFAULT_SEED = 42

_HEX_DIGITS_PER_DRAW = 16
_UUID_VERSION = 0x4000
_UUID_VARIANT = 0x8000
_JSON_ELEMENT_TYPES = {str: "string", bool: "boolean", int: "bigint", float: "double"}


def literal_array(values: Sequence[object]) -> Column:
    """Build an array literal.

    Where possible, the values are sent as a single JSON string that the optimizer constant-folds,
    which keeps long lists cheap.
    """
    value_types = {type(value) for value in values}
    element_type = (
        _JSON_ELEMENT_TYPES.get(value_types.pop()) if len(value_types) == 1 else None
    )
    if element_type is None:
        return array(*map(lit, values))
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


class RandomStream:
    """A deterministic random stream that yields one value per row, keyed on the given columns.

    `rng / "label"` derives a substream that is independent of its parent and siblings. To draw
    several values per row from the same stream, pass a distinct `index` for each.
    """

    def __init__(self, seed: int | str, *key: str) -> None:
        self._seed = seed
        self._key = key

    def __truediv__(self, label: int | str) -> RandomStream:
        return RandomStream(f"{self._seed}/{label!r}", *self._key)

    def bits(self, index: Column | None = None) -> Column:
        """Return 64 uniformly distributed random bits."""
        row_hash = expr(self._bits_sql())
        return row_hash if index is None else xxhash64(row_hash, index.cast("bigint"))

    def uniform(self, index: Column | None = None) -> Column:
        """Return a random double in [0, 1)."""
        return shiftrightunsigned(self.bits(index), 11) * 2.0**-53

    def below(self, bound: Column | int, index: Column | None = None) -> Column:
        """Return a random integer in [0, bound)."""
        return pmod(self.bits(index), lit(bound))

    def chance(self, probability: float, index: Column | None = None) -> Column:
        """Return a boolean that is true with the given probability."""
        if not 0 < probability < 1:
            return lit(probability >= 1)
        return self.bits(index) < int(probability * 2**64) - 2**63

    def choice(self, values: Sequence[object], index: Column | None = None) -> Column:
        """Sample one of `values` in constant time. A value listed twice is twice as likely."""
        return get(literal_array(values), self.below(len(values), index).cast("int"))

    def text(self, alphabet: str, length: Column) -> Column:
        """Return a random string of `length` characters sampled from `alphabet`."""
        slots = array_repeat(lit(0), length)
        return array_join(transform(slots, lambda _, i: self.choice(alphabet, i)), "")

    def hex(self, length: int) -> Column:
        """Return a random lowercase hex string of exactly `length` characters."""
        chunks = (
            (self / start)._hex_sql(min(_HEX_DIGITS_PER_DRAW, length - start))
            for start in range(0, length, _HEX_DIGITS_PER_DRAW)
        )
        return expr(f"lower(concat({', '.join(chunks)}))")

    def uuid(self) -> Column:
        """Return a lowercase version 4 UUID with 122 random bits."""
        groups = (
            (self / 1)._hex_sql(8),
            (self / 2)._hex_sql(4),
            f"hex({(self / 3)._bits_sql(12)} | {_UUID_VERSION})",
            f"hex({(self / 4)._bits_sql(14)} | {_UUID_VARIANT})",
            (self / 5)._hex_sql(12),
        )
        return expr(f"lower(concat_ws('-', {', '.join(groups)}))")

    # Build these as SQL strings: a wide table needs hundreds, and a string takes only one JVM call.

    def _bits_sql(self, num_bits: int = 64) -> str:
        digest = hashlib.blake2b(str(self._seed).encode(), digest_size=8).digest()
        stream_id = int.from_bytes(digest, "big", signed=True)
        hash_sql = f"xxhash64({stream_id}L, {', '.join(map(quoted, self._key))})"
        return (
            hash_sql
            if num_bits == 64
            else f"shiftrightunsigned({hash_sql}, {64 - num_bits})"
        )

    def _hex_sql(self, num_digits: int) -> str:
        return f"lpad(hex({self._bits_sql(4 * num_digits)}), {num_digits}, '0')"
