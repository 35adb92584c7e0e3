"""JSON object serialization and strict parsing.

Fields are parsed as strings and then cast, so that an invalid value (null only after the cast) can
be distinguished from a missing one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    floor,
    from_json,
    get,
    greatest,
    lit,
    make_date,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    weekofyear,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from synthledger.functions.columns import evaluate_once, quoted
from synthledger.functions.times import add_seconds

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_NUMBER = r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d{1,3})?\z"
# An ISO 8601 date (2024-06-30, 2024-W26-7 or 2024-182), optionally followed by a time of any
# precision and a UTC offset. Each of the three parts may omit its separators.
_ISO_TIME = (
    r"\A(?<year>\d{4})(?<dash>-?)"
    r"(?:(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"|W(?<week>\d\d)(?:\k<dash>(?<weekday>[1-7]))?"
    r"|(?<ordinal>\d{3}))"
    r"(?:[T ](?<hour>[01]\d|2[0-3]|24(?=[0:.,]*(?:[Z+-]|\z)))"
    r"(?:(?<colon>:?)(?<minute>[0-5]\d)(?:\k<colon>(?<second>[0-5]\d))?)?"
    r"(?:[.,](?<fraction>\d{1,18})\d*)?"
    r"(?:Z|(?<sign>[+-])(?<zoneHour>[01]\d|2[0-3])(?::?(?<zoneMinute>[0-5]\d))?)?)?\z"
)
_ISO_PARTS = re.findall(r"\(\?<(\w+)>", _ISO_TIME)


def to_json_object(*fields: Column | str) -> Column:
    """Serialize fields as a JSON object with explicit nulls and ISO 8601 UTC timestamps."""
    return to_json(struct(*fields), _WRITE_OPTIONS)


def string_struct_type(field_names: Iterable[str]) -> str:
    """Return the DDL type of a struct with one string field per JSON field name."""
    return (
        "struct<" + ", ".join(f"{quoted(name)}: string" for name in field_names) + ">"
    )


def parse_json_document(text: Column, struct_type: str) -> Column:
    """Parse `text` for `extract_single_object`. Select the result first to avoid reparsing.

    Spark stops parsing after the first JSON value. Wrapping the input in a larger document forces
    it to continue, which exposes trailing content. Malformed input could close an enclosing array
    or object on its own, so both wrappers are used: no trailing content is valid in both.
    """

    def parse_wrapped(prefix: str, suffix: str, fields_ddl: str) -> Column:
        document = concat(lit(prefix), text, lit(suffix + ',"complete":true}'))
        return from_json(
            document, fields_ddl + "complete boolean, corrupt string", _READ_OPTIONS
        )

    return struct(
        parse_wrapped('{"items":[', "]", f"items array<{struct_type}>, ").alias(
            "in_array"
        ),
        parse_wrapped('{"item":', "", "").alias("in_object"),
    )


def extract_single_object(document: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one JSON object."""

    def is_well_formed(wrapper: Column) -> Column:
        return wrapper["complete"] & wrapper["corrupt"].isNull()

    def get_single_item(wrappers: Column) -> Column:
        items = wrappers["in_array"]["items"]
        is_valid = is_well_formed(wrappers["in_array"]) & is_well_formed(
            wrappers["in_object"]
        )
        return when(is_valid & (size(items) == 1), get(items, 0))

    return evaluate_once(document, get_single_item)


def cast_json_field(text: Column, data_type: DataType) -> Column:
    """Cast a JSON field's string value to `data_type`, returning null if it is invalid."""
    match data_type:
        case StringType():
            return text
        case IntegerType():
            return evaluate_once(text, _parse_int)
        case BooleanType():
            return when(text.isin("true", "false"), text == "true")
        case TimestampNTZType():
            return evaluate_once(text, _parse_iso_timestamp)
        case DateType():
            return evaluate_once(text, _parse_iso_timestamp).cast("date")
    raise ValueError(f"JSON fields cannot be read as {data_type.simpleString()}")


def _parse_int(text: Column) -> Column:
    """Parse a 32-bit integer in any numeric notation, such as 7, 7.0 or 1.2E7."""
    as_decimal = text.try_cast("decimal(38,28)")
    # Comparing as a double catches fractions too small for the decimal's scale.
    is_integer = (as_decimal == floor(as_decimal)) & (
        text.try_cast("double") == floor(as_decimal)
    )
    as_int = when(is_integer, as_decimal.try_cast("int"))
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int")).when(
        text.rlike(_NUMBER), as_int
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to UTC, truncated to the second. A missing offset means UTC."""

    def build_timestamp(groups: Column) -> Column:
        parts = {name: groups[i] for i, name in enumerate(_ISO_PARTS)}
        return add_seconds(
            _parse_iso_date(parts).cast("timestamp_ntz"), _parse_iso_seconds(parts)
        )

    delimited = regexp_replace(
        text, _ISO_TIME, ";".join(f"${{{name}}}" for name in _ISO_PARTS)
    )
    return when(
        text.rlike(_ISO_TIME), evaluate_once(split(delimited, ";"), build_timestamp)
    )


def _digits_to_number(digits: Column) -> Column:
    """Cast a digit string to an integer, treating an empty string as 0."""
    return concat(lit("0"), digits).cast("int")


def _parse_iso_date(parts: dict[str, Column]) -> Column:
    """Parse a calendar, week or ordinal date, returning null if it does not exist in that year."""
    year = _digits_to_number(parts["year"])
    week = _digits_to_number(parts["week"])
    week_one_anchor = make_date(year, lit(1), lit(4))
    weekday = greatest(_digits_to_number(parts["weekday"]), lit(1))
    week_date = date_add(
        week_one_anchor, 7 * (week - 1) + weekday - 1 - F.weekday(week_one_anchor)
    )
    ordinal_date = date_add(week_one_anchor, _digits_to_number(parts["ordinal"]) - 4)
    calendar_date = concat_ws(
        "-", parts["year"], parts["month"], parts["day"]
    ).try_cast("date")
    return (
        when(parts["month"] != "", calendar_date)
        .when(parts["week"] != "", when(weekofyear(week_date) == week, week_date))
        .when(F.year(ordinal_date) == year, ordinal_date)
    )


def _parse_iso_seconds(parts: dict[str, Column]) -> Column:
    """Return whole seconds since midnight UTC. A fraction applies to the smallest unit present."""
    local_seconds = (
        _digits_to_number(parts["hour"]) * 3600
        + _digits_to_number(parts["minute"]) * 60
        + _digits_to_number(parts["second"])
    )
    unit_seconds = (
        when(parts["minute"] == "", 3600).when(parts["second"] == "", 60).otherwise(1)
    )
    fraction = concat(lit("0."), parts["fraction"], lit("0")).cast("decimal(20,19)")
    offset_seconds = (
        _digits_to_number(parts["zoneHour"]) * 3600
        + _digits_to_number(parts["zoneMinute"]) * 60
    )
    utc_adjustment = when(parts["sign"] == "-", offset_seconds).otherwise(
        -offset_seconds
    )
    return local_seconds + floor(fraction * unit_seconds).cast("int") + utc_adjustment
