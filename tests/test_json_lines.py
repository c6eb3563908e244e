"""Tests for decoding exported JSON Lines. Malformed and unusually formatted lines are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_type

from fleetgauge.functions.json_text import decode_datapoints
from fleetgauge.operators.json_lines import (
    DECODED_LINE_SCHEMA,
    decode_lines,
    profile_fields,
)
from fleetgauge.sources.text import read_lines
from tests.comparing import assert_rows_equal

CORRUPT_LINES = [
    *[
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[{}]",
        "(1,{})",
        "{} {}",
        "{},",
        "\ufeff{}",
        "{'value':1}",
        "{value:1}",
    ],
    *[
        '{"_id":1,"deviceId":"a"',
        '{"_id":1,"date":{"epoch":5}',
        '{"value":1} x',
        '{"value":1,}',
        '{"value":NaN}',
    ],
    *[
        '{"value":-Infinity}',
        '{"value":01}',
        '{"value":1.}',
        '{"value":"\t"}',
        r'{"value":"\x"}',
        '{"other":[1,]}',
    ],
]
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


def decode_column(spark, lines, column):
    decoded = decode_lines(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    return dict(decoded.select("line", column).collect())


def test_line_is_corrupt_unless_it_is_exactly_one_json_object(spark):
    valid = ["{}", ' \t{"a":[{},[null]]}\r', '{"a":' * 500 + "1" + "}" * 500]
    assert decode_column(spark, CORRUPT_LINES + valid, "corrupt") == dict.fromkeys(
        CORRUPT_LINES, True
    ) | dict.fromkeys(valid, False)


def test_deeply_nested_valid_json_is_not_marked_corrupt(spark):
    def nest(innermost):
        return '[ {"a" : 1, "b":' * 15_000 + innermost + "}, [] ]" * 15_000

    valid = f'{{"value":{nest("{ }")} ,"other":7}}'
    malformed = [
        f'{{"value":{nest(text)}}}'
        for text in ("", "[1,]", "[1 2]", "[}", '{"a"}', "{1:2}", "NaN", "1}")
    ]
    assert decode_column(spark, [valid, *malformed], "value") == {
        valid: nest("{ }")
    } | dict.fromkeys(malformed)
    profile = profile_fields(
        spark.createDataFrame([(line,) for line in [valid, *malformed]], "line string")
    )
    assert_rows_equal(
        profile, [("value", "array", 1, 1.0), ("other", "number", 1, 1.0)]
    )


def test_truncated_line_is_not_partially_decoded(spark):
    truncated = spark.createDataFrame(
        [('{"_id":1,"deviceId":"a","value":"x"',)], "line string"
    )
    assert decode_lines(truncated).drop("line").first() == (True, *[None] * 7)


def test_values_preserve_original_formatting(spark):
    raw_values = [
        "-71.50",
        "1E+3",
        "-0",
        "true",
        "[1, 2.0]",
        '{ "a" : "},\\"" }',
        "9" * 5000,
    ]
    expected = {
        f'{{ "x":"value" , "value" : {text} , "y":[]}}': text for text in raw_values
    }
    expected |= {
        r'{"value":"a\"\\\né📶"}': 'a"\\\né📶',
        r'{"value":"\u00e9\ud83d\udcf6"}': "é📶",
        r'{"v\u0061lue":{ }}': "{ }",
        r'{"value":"half \ud83d"}': "half \N{REPLACEMENT CHARACTER}",
        '{"value":[ ]}': "[ ]",
        '{"value":[1],"value":[2 ]}': "[2 ]",
        '{"value":""}': "",
        '{"value":"null"}': "null",
        '{"value":1,"value":null}': None,
        '{"Value":1,"date":{"value":2}}': None,
    }
    assert decode_column(spark, expected, "value") == expected


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(JSON_VALUES, min_size=5, max_size=5),
    st.sampled_from([None, 0, "\t"]),
    st.booleans(),
)
def test_arbitrary_json_members_round_trip(values, indent, escaped):
    encoded = dict(
        zip(
            "abcde",
            (json.dumps(v, indent=indent, ensure_ascii=escaped) for v in values),
            strict=True,
        )
    )
    line = "{" + " ,".join(f'"{name}" : {text}' for name, text in encoded.items()) + "}"
    (row,) = decode_datapoints(
        pa.array([line.encode()]), "abcde", to_arrow_type(DECODED_LINE_SCHEMA)
    ).to_pylist()
    expected = [
        v if isinstance(v, str | None) else text
        for v, text in zip(values, encoded.values(), strict=True)
    ]
    assert list(row.values()) == [False, None, None, *expected]


@pytest.mark.parametrize(
    ("column", "line"),
    [("point_id", '{"_id":%s}'), ("date_epoch", '{"date":{"epoch":%s}}')],
)
def test_parses_integers_in_all_supported_formats(spark, column, line):
    cases = {
        "123": 123,
        '"123"': 123,
        '{ "$numberLong" : "-123" }': -123,
        "1.296102494244E12": 1296102494244,
        '"-1.9e0"': -1,
        "0.99999999999999999999": 0,
        "9007199254740993.5": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "1e-99999999999999999999": 0,
    }
    invalid = [
        "9223372036854775808",
        "1e99999999999999999999",
        '"soon"',
        '" 1"',
        '"١"',
        "true",
        "[1]",
        "null",
        "{}",
    ]
    cases |= dict.fromkeys([*invalid, '{"$numberLong":1}', '{"$numberLong":"1.0"}'])
    expected = {line % text: number for text, number in cases.items()}
    assert decode_column(spark, expected, column) == expected


def test_invalid_utf8_marks_line_corrupt(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b'{"value":"\xff"}\n{"value":"ok"}\n')
    decoded = decode_lines(read_lines(spark, str(tmp_path)))
    assert_rows_equal(decoded.select("corrupt", "value"), [(True, None), (False, "ok")])


def test_profile_recurses_into_objects_and_counts_each_line_once(spark):
    lines = [
        '{"a":{"b":1},"a.b":2,"list":[{"c":1}]}',
        '{"a":{"b":1},"a":null}',
        '{"":{"":true}}',
        "{}",
        *CORRUPT_LINES,
    ]
    profile = profile_fields(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    fields = [
        ("a", "object"),
        ("a.b", "number"),
        ("list", "array"),
        ("a", "null"),
        ("", "object"),
        (".", "boolean"),
    ]
    assert_rows_equal(profile, [(*field, 1, 0.25) for field in fields])
