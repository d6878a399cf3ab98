"""Tests for column expressions on literal values. The malformed strings are synthetic."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from candleworks.functions import documents, numbers, text, times
from tests.helpers import at, create_df


def assert_evaluates_to(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    df = create_df(spark, f"place int, value {data_type}", enumerate(cases))
    results = dict(df.select("place", expression("value")).collect())
    assert {value: results[index] for index, value in enumerate(cases)} == cases


def test_broker_number_ignores_direction_sign_before_plain_digits(spark):
    cases = {
        "+1,234": 1234,
        "-1234": 1234,
        "\u3000 12\t": 12,
        "-.5": 0.5,
        "-5.": 5,
        "-1e5": -100_000,
        "2E-1": 0.2,
    }
    assert_evaluates_to(
        spark, numbers.broker_number, cases | {"INF": math.inf, f"-1{'0' * 25}": 1e25}
    )


def test_broker_number_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "+",
        "-",
        ".",
        "--5",
        "+-5",
        "abc",
        "1d",
        "1.5f",
        "1_000",
        "1 2",
        "1.2.3",
        "0x1F",
        "１２",
    ]
    assert_evaluates_to(spark, numbers.broker_number, dict.fromkeys(invalid))


def test_broker_integer_parses_only_exact_integers(spark):
    cases = {
        "-1,234": 1234,
        "+007": 7,
        "1.5": None,
        "-2e2": None,
        " 1": None,
        "1\n": None,
        "9" * 19: None,
    }
    assert_evaluates_to(spark, numbers.broker_integer, cases)


def test_nan_and_infinity_parse_but_are_not_finite(spark):
    cases = {"nan": False, "-Infinity": False, "1e999": False, "0": True, "x": None}
    assert_evaluates_to(
        spark, lambda value: numbers.is_finite(numbers.broker_number(value)), cases
    )


def test_compact_time_is_parsed_from_first_fourteen_digits(spark):
    valid = {"20260619093059": at("09:30:59"), " 20260619093059123": at("09:30:59")}
    dst_gap = {"20260308023000": datetime(2026, 3, 8, 2, 30)}
    invalid = [
        None,
        "2026061909305",
        "2026-06-19 09:30",
        "20261399093000",
        "20260619240000",
        "20260619093060",
    ]
    cases = valid | dst_gap | dict.fromkeys(invalid)
    assert_evaluates_to(
        spark,
        lambda value: times.parse_compact_time(
            times.extract_compact_time_digits(value)
        ),
        cases,
    )


def test_iso_times_convert_to_market_time(spark):
    cases = {
        "2026-06-19": at("00:00"),
        "2026-06-19 09:30:00.25": at("09:30:00.25"),
        "2026-06-18T23:30:00Z": at("08:30"),
        "2026-06-19T01:00:00-03:30": at("13:30"),
    }
    invalid = ["2026-02-30", "2026-06-19T09:30", " 2026-06-19", "2026-06-19Z", "", None]
    assert_evaluates_to(spark, times.iso_time, cases | dict.fromkeys(invalid))


def test_bar_label_is_last_minute_of_window(spark):
    cases = {
        "09:00:59": "09:00",
        "09:01": "09:05",
        "09:05:59.999999": "09:05",
        "09:06": "09:10",
        "23:58": "20 00:00",
    }
    assert_evaluates_to(
        spark,
        times.bar_label,
        {at(time): at(label) for time, label in cases.items()},
        "timestamp_ntz",
    )


def test_ceil_time_preserves_exact_multiples(spark):
    cases = {
        at("09:00"): at("09:00"),
        at("09:00:00.000001"): at("09:30"),
        at("23:31"): at("20 00:00"),
    }
    assert_evaluates_to(
        spark, lambda value: times.ceil_time(value, 30), cases, "timestamp_ntz"
    )


def test_run_slot_is_interval_end_in_market_time(spark):
    cases = {at("03:27:41"): at("12:32"), at("18 23:55"): at("09:00"), None: None}
    assert_evaluates_to(spark, times.run_slot, cases, "timestamp_ntz")


def test_wall_clock_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        times.wall_clock(datetime(2026, 6, 19, tzinfo=timezone.utc))


def test_leading_date_parses_date_prefix(spark):
    cases = {
        "2026-06-19 10:00:00": date(2026, 6, 19),
        "2026-06-31": None,
        "19.6.2026": None,
        None: None,
    }
    assert_evaluates_to(spark, times.leading_date, cases)


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.strip,
        {"\t a b\u00a0\u3000\n": "a b", "\u200b": "\u200b", " ": "", None: None},
    )


def test_composite_id_strips_separators_and_requires_all_parts(spark):
    cases = {" a|b ": "ab_cd", "A /B": "A B_cd", "/_|": None, " ": None, None: None}
    assert_evaluates_to(
        spark, lambda value: text.composite_id(value, F.lit("c_d")), cases
    )


def test_file_and_partition_name_formatting(spark):
    assert_evaluates_to(spark, text.safe_file_name, {"a/b\\c:d|e": "a_b_c_d_e"})
    assert_evaluates_to(
        spark, text.partition_name, {date(2026, 6, 1): "p_2026_06_01"}, "date"
    )


NONSTANDARD_JSON = ["{'a':1}", '{"a":NaN}', '{"a":1,}']
INVALID_JSON = [
    None,
    "",
    " ",
    '{"a":1',
    '{"a":1} x',
    '{"a":1},{"a":2}',
    '{"a":1}]}',
    *NONSTANDARD_JSON,
]


def test_parse_document_requires_exactly_one_json_value(spark):
    cases = {
        ' {"a": "é"}\n': '{"a":"é"}',
        "[1]": "[1]",
        "null": "null",
    } | dict.fromkeys(INVALID_JSON)
    assert_evaluates_to(
        spark, lambda value: F.to_json(documents.parse_document(value)), cases
    )


def test_parse_object_requires_exactly_one_json_object(spark):
    invalid = [*INVALID_JSON, '[{"a":1}]', "null", "7", '""', '"{}"']
    cases = {' {"a": 1, "b": [{}]} ': True, "{}": True} | dict.fromkeys(invalid, False)
    assert_evaluates_to(
        spark,
        lambda value: F.isnotnull(documents.parse_object(value, "a variant")),
        cases,
    )


def test_nested_json_is_decoded_only_one_level(spark):
    cases = {
        r'"{\"a\":1}"': '{"a":1}',
        '"[1"': '"[1"',
        '" [1]"': '" [1]"',
        r'"\"[1]\""': r'"\"[1]\""',
        "3": "3",
    }
    assert_evaluates_to(
        spark,
        lambda value: F.to_json(
            documents.decode_nested_json(documents.parse_document(value))
        ),
        cases,
    )
