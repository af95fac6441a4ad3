"""Tests for type conversions, calendar functions and strict JSON validation. Malformed inputs are synthetic."""

import itertools
import json
import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from quarterlake.functions import calendar, strict_json, text
from quarterlake.operators.rows import create_literal_dataframe
from tests.deliveries import at

INTEGER = re.compile(r" *[+-]?[0-9]+ *")
DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
SHORT_TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in itertools.product("07+-.eEdx, \t", repeat=length)
]
TEXTS = [
    *SHORT_TEXTS,
    "NaN",
    "Infinity",
    "-inf",
    "0x1p3",
    "1e999",
    "1\n",
    "\x001",
    "1\x7f",
    "٣",
    "1٣1",
    "−1",
    "1\u00a0",
]
TEXTS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "00000000000002013",
    "1_0",
    "1f",
    "1L",
    "1.2E+01",
]
TEXTS += ["\x7f1", "\x851", "9" * 400, "0." + "1" * 400, "-1E999", " " * 400 + "1"]


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_literal_dataframe(
        spark, [(value,) for value in values], f"given {data_type}"
    )
    return df.select(column_fn("given").alias("result")).toArrow()["result"].to_pylist()


def test_to_int_accepts_only_ascii_integers_in_int32_range(spark):
    expected = [
        int(t) if INTEGER.fullmatch(t) and -(2**31) <= int(t) < 2**31 else None
        for t in TEXTS
    ]
    assert evaluate(spark, text.to_int, TEXTS) == expected


def test_to_double_accepts_only_finite_ascii_decimals(spark):
    expected = [
        float(t) if DECIMAL.fullmatch(t) and math.isfinite(float(t)) else None
        for t in TEXTS
    ]
    assert evaluate(spark, text.to_double, TEXTS) == expected


def test_to_whole_number_truncates_towards_zero_with_64_bit_precision(spark):
    cases = {
        "10.9": 10,
        "-10.9": -10,
        " 1e3 ": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "n/a": None,
    }
    assert evaluate(spark, text.to_whole_number, cases) == list(cases.values())


def test_label_skips_nulls_and_keeps_empty_strings(spark):
    assert evaluate(
        spark, lambda part: text.label(part, F.lit("b")), ["a", "", None]
    ) == ["a - b", " - b", "b"]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash'", "${env:HOME}", "x' OR '1'='1"]
)
def test_sql_string_escapes_special_characters(spark, value):
    assert spark.sql(f"SELECT {text.sql_string(value)}").first()[0] == value


def test_quarter_index_converts_to_year_and_period_including_negative_years(spark):
    quarters = [-5, -1, 0, 2020 * 4 + 3]
    assert evaluate(spark, calendar.year_of, quarters, "bigint") == [-2, -1, 0, 2020]
    assert evaluate(spark, calendar.period_of, quarters, "bigint") == [
        "Q04",
        "Q04",
        "Q01",
        "Q04",
    ]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        at("2026-03-31 23:59:59.999999"),
        at("2026-04-01"),
        at("1969-12-31 23:59:59.5"),
    ]
    expected = [date(2026, 3, 31), date(2026, 4, 1), date(1969, 12, 31)]
    assert evaluate(spark, calendar.utc_day, timestamps, "timestamp") == expected


def is_standard_json(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_is_json_accepts_only_complete_standard_json(spark):
    valid_json = '{"a": [1.5e3, "x\\"y", null, {"b": true}],\n "data": [-0]}'
    documents = [valid_json[:end] for end in range(len(valid_json) + 1)]
    documents += [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    documents += [
        valid_json[:i] + char + valid_json[i:]
        for i in range(len(valid_json) + 1)
        for char in ',]}"\n0'
    ]
    documents += ["NaN", "{'a': 1}", "1, 2", "{} {}", "null", '""', "[01]", "/* */ {}"]
    documents += ['{}],"closed":true}', '{}],"more":[1']
    assert dict(zip(documents, evaluate(spark, strict_json.is_json, documents))) == {
        document: is_standard_json(document) for document in documents
    }
