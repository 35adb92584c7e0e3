import datetime as dt
import json
import re
import uuid

import pytest

from synthledger.operators.generation import RowGenerator, generate_rows, ordinals
from synthledger.plans import generators as g
from synthledger.plans.specs import ColumnSpec, TableSpec
from synthledger.schemas import DATE, DOUBLE, BOOLEAN, INT, LONG, STRING, TIMESTAMP_NTZ
from tests.support import (
    assert_drawn_from,
    assert_count_near,
    assert_uniform_in_range,
    create_df,
    get_physical_plan,
    collect_dicts,
    collect_multiset,
)

GENERATION_CONTEXT = g.GenerationContext(
    as_of="2024-07-01", lists={"colours": ("red", "red", "blue")}
)
NUM_ROWS = 20_000


@pytest.fixture
def draw(spark):
    def generate_values(data_type, generator, num_rows=NUM_ROWS, **options):
        spec = TableSpec("t", (ColumnSpec("v", data_type, generator, **options),))
        return [
            row["v"]
            for row in collect_dicts(
                generate_rows(spark, spec, num_rows, GENERATION_CONTEXT)
            )
        ]

    return generate_values


def test_sequence_respects_start_and_step_without_int32_overflow(draw):
    assert draw(LONG, g.Sequence(), 5) == [1, 2, 3, 4, 5]
    assert draw(LONG, g.Sequence(2**31, 5), 3) == [2**31, 2**31 + 5, 2**31 + 10]
    assert draw(INT, g.Sequence(step=-2), 3) == [1, -1, -3]


def test_random_int_bounds_are_inclusive(draw):
    assert_drawn_from(draw(INT, g.RandomInt(-5, 5)), range(-5, 6))
    assert_uniform_in_range(draw(LONG, g.RandomInt(-(2**40), 2**40)), -(2**40), 2**40)


def test_floats_are_uniform_and_rounded(draw):
    values = draw(DOUBLE, g.RandomFloat(-10, 10, precision=3))
    assert_uniform_in_range(values, -10, 10)
    assert all(value == round(value, 3) for value in values)


@pytest.mark.parametrize("length", [0, 1, 15, 16, 40])
def test_hex_string_has_exact_length(draw, length):
    values = draw(STRING, g.RandomString(length), 2000)
    assert {len(value) for value in values} == {length}
    for position in range(length):
        assert_drawn_from((value[position] for value in values), g.HEX_DIGITS)


@pytest.mark.parametrize("alphabet", [g.HEX_DIGITS, g.ALPHANUMERIC, "жё𠮟'\\"])
def test_variable_length_string_uses_full_alphabet(draw, alphabet):
    values = draw(STRING, g.RandomString(5, 10, alphabet), 5000)
    assert_drawn_from(map(len, values), range(5, 11))
    assert_drawn_from("".join(values), alphabet)


@pytest.mark.parametrize(
    ("kind", "choices"),
    [
        (STRING, ("A", "A", "it's", 'back\\slash "quoted"')),
        (INT, (1, 2, 3)),
        (DOUBLE, (1, 2.5)),
        (BOOLEAN, (True, False)),
        (STRING, ("only",)),
    ],
)
def test_choice_distribution_matches_weights(draw, kind, choices):
    assert_drawn_from(draw(kind, g.Choice(choices)), choices)


def test_list_choice_requires_existing_value_list(draw):
    assert_drawn_from(draw(STRING, g.ListChoice("colours")), ("red", "red", "blue"))
    with pytest.raises(ValueError, match="missing or empty"):
        draw(STRING, g.ListChoice("shapes"))


def test_timestamps_have_second_precision_in_dst_gap(draw):
    start = dt.datetime(2024, 3, 10, 2, 30)
    values = draw(TIMESTAMP_NTZ, g.Datetime(start, start + dt.timedelta(seconds=4)))
    assert_drawn_from(
        values, [start + dt.timedelta(seconds=second) for second in range(4)]
    )


def test_relative_dates_are_offset_from_as_of_date(draw):
    values = draw(DATE, g.Datetime(dt.timedelta(days=-30)))
    assert_drawn_from(values, [dt.date(2024, 6, day) for day in range(1, 31)])


def test_uuids_are_unique_and_version_4(draw):
    values = draw(STRING, g.Uuid())
    assert len(set(values)) == NUM_ROWS
    assert all(str(uuid.UUID(value, version=4)) == value for value in values)
    assert_drawn_from((value[19] for value in values), "89ab")
    for position in set(range(36)) - {8, 13, 14, 18, 19, 23}:
        assert_drawn_from((value[position] for value in values), g.HEX_DIGITS)


def test_json_fields_are_independent(draw):
    generator = g.JsonObject({"a": g.RandomInt(1, 2), "b": g.RandomInt(1, 2)})
    pairs = (tuple(json.loads(text).values()) for text in draw(STRING, generator))
    assert_drawn_from(pairs, [(1, 1), (1, 2), (2, 1), (2, 2)])


@pytest.mark.parametrize(
    ("nullable", "probability", "share"),
    [(True, 0.3, 0.3), (True, 0, 0), (True, 1, 1), (True, 7, 1), (False, 0.5, 0)],
)
def test_null_probability_applies_to_nullable_columns_only(
    draw, nullable, probability, share
):
    null_count = draw(
        INT, g.Constant(1), nullable=nullable, null_probability=probability
    ).count(None)
    assert_count_near(null_count, share * NUM_ROWS)
    assert share not in (0, 1) or null_count == share * NUM_ROWS


def test_values_are_independent_across_columns_rows_and_seeds(spark):
    spec = TableSpec(
        "t", tuple(ColumnSpec(name, INT, g.RandomInt(0, 3)) for name in "ab")
    )
    rows = collect_dicts(generate_rows(spark, spec, NUM_ROWS, GENERATION_CONTEXT))
    reseeded_rows = collect_dicts(
        generate_rows(spark, spec, NUM_ROWS, g.GenerationContext(seed=43))
    )
    all_pairs = [(left, right) for left in range(4) for right in range(4)]
    assert_drawn_from(((row["a"], row["b"]) for row in rows), all_pairs)
    assert_drawn_from(
        ((row["a"], next_row["a"]) for row, next_row in zip(rows, rows[1:])), all_pairs
    )
    assert_drawn_from(
        ((row["a"], other["a"]) for row, other in zip(rows, reseeded_rows)), all_pairs
    )


def test_generation_is_partition_independent_and_shuffle_free(spark):
    spec = TableSpec(
        "t", (ColumnSpec("id", LONG, g.Sequence()), ColumnSpec("v", STRING, g.Uuid()))
    )
    baseline_df = generate_rows(spark, spec, 500, GENERATION_CONTEXT)
    repartitioned_df = RowGenerator(spec, GENERATION_CONTEXT).complete(
        ordinals(spark, 1, 500).repartition(7)
    )
    assert collect_multiset(baseline_df) == collect_multiset(repartitioned_df)
    assert not re.search("Exchange|Python", get_physical_plan(baseline_df))


def test_preserves_input_columns_and_special_characters_in_names(spark):
    names = ("given", 'dot.and `tick` "quote"')
    spec = TableSpec(
        "t", tuple(ColumnSpec(name, STRING, g.Constant("made")) for name in names)
    )
    input_df = create_df(spark, "key int, given string", [(1, "kept"), (2, None)])
    result_df = RowGenerator(spec, GENERATION_CONTEXT, key="key").complete(input_df)
    assert result_df.columns == list(names)
    assert set(collect_multiset(result_df)) == {("kept", "made"), (None, "made")}


@pytest.mark.parametrize(
    "column",
    [
        {"type": "string", "generator": {"kind": "choice", "values": []}},
        {"type": "string", "generator": {"kind": "choiceByLookup", "values": []}},
        {"type": "integer", "generator": {"kind": "randomInt", "min": 2, "max": 1}},
        {"type": "integer", "generator": {"kind": "randomInt", "min": 2}},
        {"type": "float", "generator": {"kind": "randomFloat", "min": 2, "max": 1}},
        {"type": "string", "generator": {"kind": "randomString", "length": -1}},
        {"type": "date", "generator": {"kind": "datetime", "to": "2019-01-01"}},
        {"type": "integer", "generator": {"kind": "sequence", "step": 0}},
        {"type": "string", "generator": {"kind": "horoscope"}},
        {"type": "blob", "generator": {"kind": "uuid"}},
        {"type": "string", "generator": {"kind": "uuid"}, "colour": "red"},
    ],
)
def test_invalid_specs_are_rejected(column):
    with pytest.raises(ValueError):
        TableSpec.from_data({"name": "t", "columns": [{"name": "v", **column}]})
