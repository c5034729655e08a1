"""Tests for JSON, datetime, numeric and signal column expressions."""

import json
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spotwatt.functions import times
from spotwatt.functions.numbers import round_half_even, stable_mean
from spotwatt.functions.signals import decision
from spotwatt.operators.parsing import PAYLOAD, parse_json_document
from tests.builders import INF, NAN, at, frame
from tests.comparing import assert_same_rows, rows

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**18), 10**18)
    | st.text()
    | st.floats(-1e15, 1e15),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=6,
)


def parse_payloads(spark, payloads):
    return parse_json_document(
        frame(spark, "payload string", [(text,) for text in payloads])
    )


def test_is_object_accepts_only_well_formed_json_objects(spark):
    # Synthetic malformed payloads.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
    ]
    disallowed = ['{"a": NaN}', '{"a": 1, "a": 2}', '{"a": 1,}']
    non_objects = [None, "", " ", "null", "[{}]", '"{}"', "7"]
    objects = ["{}", ' {"a": [1]}\n']
    valid_df = parse_payloads(
        spark, malformed + disallowed + non_objects + objects
    ).where(PAYLOAD.is_object())
    assert_same_rows(valid_df.select("payload"), [(text,) for text in objects])


def test_accessors_respect_json_types(spark):
    cases = [
        # JSON value, text, printed, number, number(booleans=True), is_empty_at
        ('"12.5"', "12.5", "12.5", 12.5, 12.5, False),
        ('"-.5e1"', "-.5e1", "-.5e1", -5.0, -5.0, False),
        ('"nan"', "nan", "nan", NAN, NAN, False),
        ('"12,5"', "12,5", "12,5", None, None, False),
        ('"1d"', "1d", "1d", None, None, False),
        ('"1\\n"', "1\n", "1\n", None, None, False),
        ('"Infinity"', "Infinity", "Infinity", None, None, False),
        ('"[]"', "[]", "[]", None, None, False),
        ('""', "", "", None, None, True),
        ("7.0", None, "7.0", 7.0, 7.0, False),
        ("0", None, "0", 0.0, 0.0, False),
        ("true", None, "true", None, 1.0, False),
        ("null", None, None, None, None, True),
        ("[ ]", None, "[]", None, None, True),
        ('{"z": 1, "b": 2}', None, '{"z":1,"b":2}', None, None, False),
    ]
    expected = [(f'{{"k": {value}}}', *rest) for value, *rest in cases]
    result_df = parse_payloads(spark, [case[0] for case in expected]).select(
        "payload",
        PAYLOAD.text("k"),
        PAYLOAD.printed("k"),
        PAYLOAD.number("k"),
        PAYLOAD.number("k", booleans=True),
        PAYLOAD.is_empty_at("k"),
    )
    assert_same_rows(result_df, expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.sampled_from("ab") | st.text(), json_values), min_size=5
    )
)
def test_setting_a_key_preserves_other_fields(spark, objects):
    updated = PAYLOAD.to_json_with(
        {"a": F.lit('new "text"'), "b": F.lit(None).cast("double")}
    )
    for before, after in rows(
        parse_payloads(spark, map(json.dumps, objects)).select("payload", updated)
    ):
        assert json.loads(after) == json.loads(before) | {"a": 'new "text"'}


def test_hours_are_parsed_strictly_and_as_utc(spark):
    valid = ["2022-05-01T23:00:00", "2024-02-29 00:30:00", "1500-03-01T00:00:59"]
    timestamps = {text: at(text) for text in valid}
    invalid = [
        "2022-02-30T07:00:00",
        "2022-05-01T24:00:00",
        "2022-05-01",
        "2022-5-1T1:00:00",
        "",
        None,
    ]
    invalid += [
        "2022-05-01T23:00:00Z",
        " 2022-05-01T23:00:00",
        "2022-05-01T23:00:00\n",
        "to be set",
    ]
    df = frame(spark, "text string", [(text,) for text in [*timestamps, *invalid]])
    expected = timestamps | dict.fromkeys(invalid)
    assert_same_rows(df.select("text", times.parse_hour("text")), expected.items())


def test_nonexistent_and_ambiguous_dst_hours_parse_to_null(spark):
    expected = {
        "2022-03-27T01:00:00": at("2022-03-27 00:00"),
        "2022-03-27T02:00:00": None,
        "2022-03-27T03:00:00": at("2022-03-27 01:00"),
        "2022-10-30T01:00:00": at("2022-10-29 23:00"),
        "2022-10-30T02:00:00": None,
        "2022-10-30T03:00:00": at("2022-10-30 02:00"),
        "soon": None,
    }
    df = frame(spark, "text string", [(text,) for text in expected])
    parsed_hour = times.parse_local_hour("text", "Europe/Copenhagen")
    assert_same_rows(df.select("text", parsed_hour), expected.items())


def test_date_functions_use_utc_before_and_after_epoch(spark):
    df = frame(
        spark, "t timestamp", [(at("2022-05-01"),), (at("1969-12-31 23:59:59.5"),)]
    )
    date_funcs = [times.utc_date, times.week_start, times.month_start]
    date_funcs += [times.whole_hour, times.hour_of_day]
    assert rows(df.select(*(func("t") for func in date_funcs))) == [
        (date(2022, 5, 1), date(2022, 4, 25), date(2022, 5, 1), at("2022-05-01"), 0),
        (
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
            at("1969-12-31 23:00"),
            23,
        ),
    ]


def test_hours_in_local_day_accounts_for_dst(spark):
    expected = {date(2022, 3, 26): 24, date(2022, 3, 27): 23, date(2022, 10, 30): 25}
    df = frame(spark, "day date", [(day,) for day in expected])
    hours = times.hours_in_local_day("day", "Europe/Copenhagen")
    assert_same_rows(df.select("day", hours), expected.items())


@pytest.mark.parametrize(
    ("day", "earlier"),
    [
        ("2022-04-30", "2022-02-28"),
        ("2024-04-30", "2024-02-29"),
        ("2022-01-31", "2021-11-30"),
    ],
)
def test_months_before_clamps_to_month_end(day, earlier):
    assert times.months_before(date.fromisoformat(day), 2).isoformat() == earlier


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-2000, 2000) * 0.005 + 1000
    rounded_df = frame(spark, "x double", [(x,) for x in values]).select(
        round_half_even("x", 2)
    )
    assert [x for (x,) in rows(rounded_df)] == list(values.round(2))


def test_stable_mean_is_exact_for_identical_values(spark):
    assert rows(frame(spark, "x double", [(0.1,)] * 3).agg(stable_mean("x"))) == [
        (0.1,)
    ]


def test_signal_requires_both_price_and_production_conditions(spark):
    cases = [
        (1.0, 9.0, 5.0, 5.0, "BUY"),
        (9.0, 1.0, 5.0, 5.0, "AVOID"),
        (1.0, 1.0, 5.0, 5.0, "MONITOR"),
        (5.0, 9.0, 5.0, 5.0, "MONITOR"),
        (0.3, 9.0, 0.1 + 0.2, 5.0, "MONITOR"),
        (None, 9.0, 5.0, 5.0, "MONITOR"),
        (NAN, 1.0, 5.0, 5.0, "MONITOR"),
        (1.0, 9.0, INF, 5.0, "BUY"),
        (INF, 1.0, INF, 5.0, "MONITOR"),
    ]
    df = frame(
        spark, "p double, q double, mp double, mq double", [case[:4] for case in cases]
    )
    assert_same_rows(df.select("*", decision(*df.columns)), cases)
