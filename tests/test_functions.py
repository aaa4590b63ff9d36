"""Unit tests for column expressions. The malformed inputs are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.functions.comparisons import ceil_div
from taplake.functions.coordinates import parse_coordinate, zero_if_out_of_range
from taplake.functions.json_values import (
    array_length,
    document_type,
    element_ids,
    slice_json_array,
    parse_object_array,
)
from taplake.functions.text import (
    clean_country,
    clean_text,
    fold_accents,
    phone_number,
    website_host,
)
from taplake.functions.times import parse_clock_time, seconds_between, start_of_hour
from taplake.schemas import SOURCE_SCHEMA
from taplake.sources.json_files import UNTYPED_RECORD
from tests.support import make_df

INVALID_JSON_INPUTS = [
    *[
        "",
        " ",
        "[1",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "1],[2",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        None,
    ],
    *[
        '[{}],"more":1',
        "[{}]]}",
        "[{}],",
        '[{"id": "cut',
        '[{"a": "\\q"}]',
        '[{"a": "\n"}]',
    ],
    *["[{a: 1}]", '[{"a": tru}]'],
]


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, data_type: str = "string"):
        input_df = make_df(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_outputs


def test_cleaning_keeps_only_ascii_letters_digits_and_inner_spaces(check):
    check(
        clean_text,
        {
            "  São  Paulo! ": "so  paulo",
            "a\tb": "ab",
            "화이트": "",
            "O'Neil-12": "oneil12",
            None: None,
        },
    )
    check(clean_country, {"화이트": None, " 042": "042"})
    check(lambda text: clean_text(text, r"[^\p{L} ]"), {"São 1!": "são"})


def test_fold_accents_strips_accents_and_preserves_non_latin_scripts(check):
    accent_cases = {
        "São  Teluvia!": "sao teluvia",
        "São": "sao",
        "Straße łąka": "straße łaka",
    }
    check(
        fold_accents,
        {
            **accent_cases,
            "화이트": "화이트",
            "Ａ\xa0ﬁ²": "a fi2",
            "a\tb": "ab",
            " - ": None,
            None: None,
        },
    )


def test_coordinates_parse_as_32_bit_floats(check):
    unparsable_cases = dict.fromkeys(["abc", "", "1.234,5", "0x10", "12°", None])
    check(
        parse_coordinate,
        {
            "12,5": 12.5,
            " 7 ": 7.0,
            "1e3": 1000.0,
            "13.503958": 13.503957748413086,
            **unparsable_cases,
        },
    )


def test_coordinates_out_of_range_become_zero(check):
    out_of_range_cases = dict.fromkeys(
        ["90.0001", "-90.5", "NaN", "Infinity", "-Infinity"], 0.0
    )
    check(
        lambda text: zero_if_out_of_range(parse_coordinate(text), 90),
        {"-90": -90, "90.000001": 90, None: None, **out_of_range_cases},
    )


def test_negative_zero_is_normalized_to_zero(check):
    check(lambda text: parse_coordinate(text).cast("string"), {"-0.0": "0.0"})


def test_website_host(check):
    url_cases = {
        " Http://WWW.Oak.example/x": "oak.example",
        "www.www.a:80": "www.a",
        "ftp://a": "ftp",
        "a\nb#c": "a\nb",
    }
    check(website_host, {**url_cases, "https://www.": None, "": None, None: None})


def test_phone_number_returns_null_for_placeholders(check):
    check(
        phone_number,
        {
            "(555) 010-0111": "5550100111",
            "1111112": "1111112",
            "000 0000": None,
            "123456": None,
        },
    )


def test_document_type_requires_exactly_one_json_value(check):
    scalar_cases = {"null": "null", "1e3": "number", '"x"': "string", "true": "boolean"}
    check(
        document_type,
        {
            "[]": "array",
            ' {"a": 1}\n': "object",
            **scalar_cases,
            **dict.fromkeys(INVALID_JSON_INPUTS),
        },
    )


def test_array_length_returns_null_for_non_arrays(check):
    check(
        array_length,
        {
            "[]": 0,
            ' [null, "]", [1, 2], {}] ': 4,
            **dict.fromkeys(["{}", "null", '"[]"', *INVALID_JSON_INPUTS]),
        },
    )


@pytest.mark.parametrize("record_type", [StructType(), SOURCE_SCHEMA, UNTYPED_RECORD])
def test_parse_object_array_accepts_only_arrays_of_objects(check, record_type):
    invalid_inputs = [
        "{}",
        "null",
        '""',
        "[null]",
        '[{}, ""]',
        "[1, {}]",
        "[[{}]]",
        "[[]]",
        '["{}"]',
        *INVALID_JSON_INPUTS,
    ]
    expected_sizes = {
        "[]": 0,
        '[{}, {"id": [1, {"id": 2}], "other": null}]': 2,
        **dict.fromkeys(invalid_inputs),
    }
    check(
        lambda text: F.array_size(parse_object_array(text, record_type)), expected_sizes
    )


def test_element_ids_extracts_only_string_ids_from_objects(check):
    mixed_array = '[{"id": "a"}, "{\\"id\\": \\"b\\"}", [{"id": "c"}], 4]'
    check(
        element_ids,
        {
            '[{"id": 1}, {"ID": "x"}, null, {"id": ""}]': [None] * 3 + [""],
            mixed_array: ["a"] + [None] * 3,
        },
    )
    check(element_ids, dict.fromkeys(['{"id": "a"}', *INVALID_JSON_INPUTS]))


@pytest.mark.parametrize(
    "start, stop, expected",
    [
        (0, 3, ' 1.50 , {"a": "],\\u00e9"},\n[ [] ]'),
        (0, 1, "1.50"),
        (1, 3, '{"a": "],\\u00e9"},\n[ [] ]'),
    ],
)
def test_slice_json_array_preserves_raw_text(check, start, stop, expected):
    json_array = ' [ 1.50 , {"a": "],\\u00e9"},\n[ [] ]]\n'
    check(
        lambda text: slice_json_array(text, F.lit(3), F.lit(start), F.lit(stop)),
        {json_array: expected},
    )


def test_ceil_div_is_exact_for_max_bigint(check):
    check(
        lambda count: ceil_div(count, 100),
        {0: 0, 100: 1, 101: 2, 2**63 - 1: 92233720368547759},
        "bigint",
    )


def test_parse_clock_time_requires_exact_format(check):
    invalid_inputs = [
        "2025-02-29 00:00:00",
        "2025-3-9 02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:00\n",
        "2025-03-09",
    ]
    check(
        parse_clock_time,
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_time_arithmetic_ignores_session_time_zone(check, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 1, 500_000)
    check(start_of_hour, {dst_gap_time: datetime(2025, 3, 9, 2)}, "timestamp_ntz")
    check(
        lambda ts: seconds_between(ts, start_of_hour(ts)),
        {dst_gap_time: -1802},
        "timestamp_ntz",
    )
