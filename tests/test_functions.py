"""Tests for column expressions. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit

from tallyhouse.functions import strict_json
from tallyhouse.functions.coercion import to_date, to_instant, to_integer
from tallyhouse.functions.strict_json import (
    allow_duplicate_keys,
    json_type,
    parse_strict,
    value_of,
)
from tallyhouse.functions.text import pad_to_width, fold_ascii, remap, exceeds_width
from tallyhouse.functions.times import seconds_between, utc_date
from tests.comparing import to_sorted_tuples
from tests.made_up import INT_MAX, INT_MIN, make_timestamp, day, make_df


def assert_expression_results(spark, build_expr, cases, data_type="string"):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(to_sorted_tuples(input_df.select("x", build_expr(col("x"))))) == cases


def test_pad_to_width_pads_without_truncating(spark):
    cases = {
        "A": "A  ",
        "A     ": "A  ",
        " A": " A ",
        "": "   ",
        "ABCD ": "ABCD",
        "\U0001f600": "\U0001f600  ",
    }
    assert_expression_results(
        spark, lambda _: pad_to_width("x", 3), cases | {None: None}
    )


def test_exceeds_width_ignores_only_trailing_spaces(spark):
    assert_expression_results(
        spark,
        lambda _: exceeds_width("x", 1),
        {"Y  ": False, "": False, " Y": True, "Y\t": True, "ก": False},
    )


def test_fold_ascii_lowercases_only_ascii(spark):
    assert_expression_results(
        spark, fold_ascii, {" AnN ": "ann", "ÄN": "Än", "  ": None, "\tA": "\ta"}
    )


def test_remap_does_not_chain_mappings(spark):
    assert_expression_results(
        spark,
        lambda x: remap(x, {"Z": "S", "S": "C"}),
        {"Z": "S", "S": "C", "C": "C", "Z ": "Z ", None: None},
    )


def test_to_integer_rounds_valid_numbers_and_nulls_invalid_input(spark):
    valid = {
        "12": 12,
        "-0": 0,
        "2.5": 3,
        "-2.5": -3,
        "3.49": 3,
        "1.2e2": 120,
        "0e99": 0,
        "1e-999999999": 0,
    }
    boundary_cases = {
        "2147483647.4": INT_MAX,
        "-2147483648": INT_MIN,
        "0.49999999999999999999": 0,
    }
    invalid = [
        "2147483647.5",
        "1e999999999",
        "007",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1,204",
        "",
        "true",
        "NaN",
        "๑",
    ]
    assert_expression_results(
        spark, to_integer, valid | boundary_cases | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark, lambda x: to_integer(x, "smallint"), {"32767": 32767, "32768": None}
    )


def test_to_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-3-1",
        "2024-03-01 ",
        "2024-03-01T00:00:00",
        "0000-01-01",
        "03/01/2024",
    ]
    assert_expression_results(
        spark, to_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_to_instant_accepts_only_supported_formats(spark):
    valid = {
        "2024-03-01": make_timestamp(1),
        "2024-03-10 02:30:00": make_timestamp(10, 2.5),
        "2024-03-01T07:30:00Z": make_timestamp(1, 7.5),
        "2024-03-01T07:30:00+07:00": make_timestamp(1, 0.5),
        "2024-03-01 23:00:00-01:30": make_timestamp(2, 0.5),
        "1500-01-01 00:00:01": datetime(1500, 1, 1, 0, 0, 1, tzinfo=UTC),
    }
    invalid_suffixes = [
        "Z",
        " 24:00:00",
        " 07:30",
        " 07:30:60",
        " 07:30:00.5",
        "T07:30:00+0700",
        "T07:30:00 Z",
    ]
    invalid = [
        "07:30:00",
        "2024-02-30 07:30:00",
        *(f"2024-03-01{suffix}" for suffix in invalid_suffixes),
    ]
    assert_expression_results(spark, to_instant, valid | dict.fromkeys(invalid))


def test_source_timezone_applies_only_without_explicit_offset(spark):
    cases = {
        "2024-03-01 07:30:00": make_timestamp(1, 0.5),
        "2024-03-02": make_timestamp(1, 17),
        "2024-03-01T07:30:00Z": make_timestamp(1, 7.5),
    }
    assert_expression_results(spark, lambda x: to_instant(x, "Asia/Bangkok"), cases)


def test_parse_strict_requires_single_valid_json_value(spark):
    allow_duplicate_keys(spark)
    valid = {
        " [1]\r\n": "array",
        '{"a":1,"a":2}': "object",
        "null": "null",
        "-1e400": "number",
        '"1"': "string",
    }
    trailing_content = ["[1] [2]", "[1]]", "[1],2", "[1],2]", "[1] x", "[1]\x0b", "1 2"]
    malformed = [
        "",
        " ",
        "]",
        "[1",
        "[1,]",
        "['a']",
        "{a:1}",
        "[NaN]",
        "[01]",
        "/**/[]",
        '["\t"]',
        "\ufeff[]",
    ]
    cases = (
        valid
        | {"true": "boolean"}
        | dict.fromkeys([*trailing_content, *malformed, None])
    )
    assert_expression_results(
        spark, lambda x: json_type(value_of(parse_strict(x), "variant")), cases
    )


def test_may_be_too_large_flags_only_long_well_formed_json(spark, monkeypatch):
    monkeypatch.setattr(strict_json, "_SAFE_BYTES", 5)
    assert_expression_results(
        spark,
        strict_json.may_be_too_large,
        {"[1]": False, "[1, 2, 3]": True, "[1, 2, 3": False},
    )


def test_utc_date_extracts_date_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    assert_expression_results(
        spark,
        utc_date,
        {
            make_timestamp(1): day(1),
            make_timestamp(1, 23.9999): day(1),
            before_epoch: before_epoch.date(),
        },
        "timestamp",
    )


def test_seconds_between_floors_fractional_seconds(spark):
    cases = {
        make_timestamp(1, 1.5 / 3600): 1,
        make_timestamp(1): 0,
        make_timestamp(1, -0.5 / 3600): -1,
    }
    assert_expression_results(
        spark, lambda x: seconds_between(lit(make_timestamp(1)), x), cases, "timestamp"
    )
