"""Column value generators. Settings are validated on construction."""

from __future__ import annotations

import datetime as dt
import math
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    col,
    count_if,
    current_timestamp,
    left,
    lit,
    rint,
    zeroifnull,
)

from synthledger.functions.draws import DEFAULT_SEED, RandomStream, literal_array
from synthledger.functions.json_text import to_json_object
from synthledger.functions.times import (
    TimeLike,
    as_utc,
    add_seconds,
    timestamp_literal,
    utc_now,
    to_utc_second,
)
from synthledger.plans.declarations import Declaration, build_by_kind

ORDINAL_COL = "_ordinal"
HEX_DIGITS = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits

_UUID_V4_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


@dataclass(frozen=True)
class TableBackedList:
    """A value list backed by a DataFrame with `size` rows of 1-based `position` and `entry`."""

    entries: DataFrame
    size: int

    def entry_at(self, position: Column) -> Column:
        """Look up the entry at each row's `position`. Spark plans this subquery as an equi-join."""
        entries_df = self.entries.select("position", "entry").toDF("_at", "_entry")
        return (
            entries_df.filter(col("_at") == position.outer())
            .select(F.max("_entry"))
            .scalar()
        )

    def count_unlisted(self, rows: DataFrame, value: Column) -> Column:
        """Count the rows whose value is non-null and not in the list."""
        value_counts_df = (
            rows.filter(value.isNotNull()).groupBy(value.alias("entry")).count()
        )
        return (
            value_counts_df.join(self.entries, "entry", "anti")
            .agg(zeroifnull(F.sum("count")))
            .scalar()
        )


ValueList = tuple[str, ...] | TableBackedList


@dataclass(frozen=True)
class GenerationContext:
    """The inputs, other than the row key, that determine generated values.

    `as_of` is the reference time used as "now"; it defaults to midnight UTC today. `lists` holds
    the value lists that `ListChoice` samples from.
    """

    seed: int = DEFAULT_SEED
    as_of: TimeLike = field(default_factory=lambda: utc_now().date())
    lists: Mapping[str, ValueList] = field(default_factory=dict, repr=False)

    def long_list(self, name: str) -> TableBackedList | None:
        """Return the named list if it is table-backed, otherwise None."""
        value_list = self.lists.get(name)
        return value_list if isinstance(value_list, TableBackedList) else None

    def require_lists(self, names: Iterable[str]) -> None:
        """Raise a ValueError if one of the named lists is missing or empty."""
        missing = sorted(name for name in names if not self.lists.get(name))
        if missing:
            raise ValueError(f"value lists are missing or empty: {', '.join(missing)}")


class Generator(ABC):
    """Base class for column value generators."""

    @abstractmethod
    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        """Return the expression that computes a row's value from its random stream."""

    def admits(self, value: Column, context: GenerationContext) -> Column:
        """Return whether this generator could have produced the given non-null value."""
        return lit(True)

    def count_foreign(
        self, rows: DataFrame, value: Column, context: GenerationContext
    ) -> Column:
        """Return an aggregate over all `rows` that counts values this generator cannot produce."""
        return count_if(~self.admits(value, context))

    def list_names(self) -> set[str]:
        """Return the names of the value lists this generator requires."""
        return set()


@dataclass(frozen=True)
class Sequence(Generator):
    """An arithmetic sequence (`start`, `start + step`, ...) indexed by the row ordinal."""

    start: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.step == 0:
            raise ValueError("a sequence's step must not be 0")

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        return (col(ORDINAL_COL) - 1) * self.step + self.start


@dataclass(frozen=True)
class RandomInt(Generator):
    """A uniformly distributed integer between `min` and `max`, inclusive."""

    min: int
    max: int

    def __post_init__(self) -> None:
        _validate_bounds(self.min, self.max)
        if self.max - self.min >= 2**63 - 1:
            raise ValueError("an integer range must span fewer than 2**63 values")

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        return rng.below(self.max - self.min + 1) + self.min

    def admits(self, value: Column, context: GenerationContext) -> Column:
        return value.between(self.min, self.max)


@dataclass(frozen=True)
class RandomFloat(Generator):
    """A uniformly distributed float rounded to `precision` decimals, so `max` can occur."""

    min: float
    max: float
    precision: int = 2

    def __post_init__(self) -> None:
        _validate_bounds(self.min, self.max)

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        scale = 10.0**self.precision
        scaled = rng.uniform() * ((self.max - self.min) * scale) + self.min * scale
        return rint(scaled) / scale

    def admits(self, value: Column, context: GenerationContext) -> Column:
        return value.between(self.min, self.max)


@dataclass(frozen=True)
class RandomString(Generator):
    """A random string of `length` characters, or of a uniform length in [length, max_length]."""

    length: int
    max_length: int | None = None
    alphabet: str = HEX_DIGITS

    def __post_init__(self) -> None:
        _validate_bounds(0, self.length)
        _validate_bounds(self.length, self._longest)
        if not self.alphabet:
            raise ValueError("an alphabet must not be empty")

    @property
    def _longest(self) -> int:
        return self.length if self.max_length is None else self.max_length

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        if self.alphabet == HEX_DIGITS and self._longest == self.length:
            return rng.hex(self.length)
        length_generator = RandomInt(self.length, self._longest)
        length = length_generator.values_for(rng / "length", context).cast("int")
        if self.alphabet == HEX_DIGITS:
            return left(rng.hex(self._longest), length)
        return rng.text(self.alphabet, length)

    def admits(self, value: Column, context: GenerationContext) -> Column:
        in_alphabet = btrim(value, lit(self.alphabet)) == ""
        return in_alphabet & F.length(value).between(self.length, self._longest)


@dataclass(frozen=True)
class Choice(Generator):
    """A uniform random choice from `values`; repeat a value to increase its weight."""

    values: tuple[Any, ...]

    def __post_init__(self) -> None:
        if not self.values:
            raise ValueError("a choice needs at least one value")

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        return rng.choice(self.values)

    def admits(self, value: Column, context: GenerationContext) -> Column:
        return array_contains(literal_array(self.values), value)


@dataclass(frozen=True)
class ListChoice(Generator):
    """A random entry from a named value list supplied at generation time."""

    list_name: str

    def list_names(self) -> set[str]:
        return {self.list_name}

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        if table := context.long_list(self.list_name):
            return table.entry_at(rng.below(table.size) + 1)
        return self._choice(context).values_for(rng, context)

    def count_foreign(
        self, rows: DataFrame, value: Column, context: GenerationContext
    ) -> Column:
        if table := context.long_list(self.list_name):
            return table.count_unlisted(rows, value.cast("string"))
        return self._choice(context).count_foreign(rows, value.cast("string"), context)

    def _choice(self, context: GenerationContext) -> Choice:
        context.require_lists(self.list_names())
        return Choice(context.lists[self.list_name])


@dataclass(frozen=True)
class Constant(Generator):
    """The same value in every row."""

    value: Any

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        is_datetime = isinstance(self.value, dt.datetime)
        return timestamp_literal(self.value) if is_datetime else lit(self.value)


@dataclass(frozen=True)
class Datetime(Generator):
    """A uniform whole-second timestamp in [start, end). `timedelta` bounds are relative to `as_of`."""

    start: TimeLike | dt.timedelta = "2020-01-01"
    end: TimeLike | dt.timedelta = dt.timedelta(0)

    def __post_init__(self) -> None:
        if isinstance(self.start, dt.timedelta) == isinstance(self.end, dt.timedelta):
            self._span(utc_now())

    def _span(self, now: dt.datetime) -> tuple[dt.datetime, int]:
        start, end = (
            now + bound if isinstance(bound, dt.timedelta) else as_utc(bound)
            for bound in (self.start, self.end)
        )
        _validate_bounds(start, end)
        start += dt.timedelta(microseconds=-start.microsecond % 1_000_000)
        return start, max(1, math.ceil((end - start).total_seconds()))

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        start, seconds = self._span(as_utc(context.as_of))
        return add_seconds(timestamp_literal(start), rng.below(seconds))

    def admits(self, value: Column, context: GenerationContext) -> Column:
        start, seconds = self._span(as_utc(context.as_of))
        timestamp = value.cast("timestamp_ntz")
        end = start + dt.timedelta(seconds=seconds)
        return (timestamp >= timestamp_literal(start)) & (
            timestamp < timestamp_literal(end)
        )


@dataclass(frozen=True)
class WriteTime(Generator):
    """The wall-clock time when rows are computed. This is the only non-deterministic generator."""

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        return to_utc_second(current_timestamp())


@dataclass(frozen=True)
class Uuid(Generator):
    """A version 4 UUID as a lowercase string."""

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        return rng.uuid()

    def admits(self, value: Column, context: GenerationContext) -> Column:
        return value.rlike(_UUID_V4_PATTERN)


@dataclass(frozen=True)
class JsonObject(Generator):
    """A JSON object string with a separate generator for each field."""

    fields: Mapping[str, Generator]

    def list_names(self) -> set[str]:
        return {
            name
            for generator in self.fields.values()
            for name in generator.list_names()
        }

    def values_for(self, rng: RandomStream, context: GenerationContext) -> Column:
        return to_json_object(
            *(
                generator.values_for(rng / name, context).alias(name)
                for name, generator in self.fields.items()
            )
        )


def generator_from_data(data: Declaration) -> Generator:
    """Build a generator from a declaration such as `{"kind": "randomInt", "min": 1, "max": 6}`."""
    return build_by_kind(_GENERATOR_FACTORIES, data)


def _validate_bounds(low: Any, high: Any) -> None:
    if low > high:
        raise ValueError(f"the minimum {low} lies above the maximum {high}")


def _build_datetime(**bounds: Any) -> Datetime:
    aliases = {"from": "start", "to": "end"}
    return Datetime(
        **{aliases.get(name, name): bound for name, bound in bounds.items()}
    )


def _build_choice(
    values: tuple[str, ...] = (), list_name: str | None = None
) -> Generator:
    return ListChoice(list_name) if list_name else Choice(tuple(values))


def _build_json_object(fields: Mapping[str, Declaration]) -> JsonObject:
    return JsonObject(
        {name: generator_from_data(data) for name, data in fields.items()}
    )


_GENERATOR_FACTORIES = {
    "sequence": Sequence,
    "random_int": RandomInt,
    "random_float": RandomFloat,
    "random_string": RandomString,
    "choice": lambda values: Choice(tuple(values)),
    "choice_by_lookup": _build_choice,
    "constant": Constant,
    "datetime": _build_datetime,
    "write_time": WriteTime,
    "uuid": lambda as_varchar=True: Uuid(),
    "json": _build_json_object,
}
