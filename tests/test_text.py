"""Tests for date, number, JSON and CSV parsing. The malformed inputs are synthetic."""

import csv
import io
import json
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from serieslake.functions import names, parsing
from serieslake.session import session_settings
from tests.rows import create_df

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(
    spark, column_fn, values, data_type: str = "string"
) -> list:
    df = create_df(spark, f"at int, given {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("at", column_fn(F.col("given"))).collect())
    ]


def assert_parses_to(spark, parser, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_column_function(spark, parser, expected)))
        == expected
    )


@pytest.fixture(
    params=[("true", "CORRECTED"), ("false", "EXCEPTION"), ("false", "LEGACY")]
)
def any_settings(spark, request):
    config_keys = ("spark.sql.ansi.enabled", "spark.sql.legacy.timeParserPolicy")
    with session_settings(spark, dict(zip(config_keys, request.param))):
        yield spark


def test_parse_date_accepts_only_strict_day_first_format(any_settings):
    invalid_inputs = [
        None,
        "",
        "abc",
        "29/02/2021",
        "31/04/2020",
        "01/13/2020",
        "01/01/0000",
    ]
    invalid_inputs += [
        "2020-02-01",
        "1/2/2020",
        "01/02/20",
        " 01/02/2020",
        "01/02/2020 10:00",
    ]
    valid_cases = {"27/05/2016": date(2016, 5, 27), "29/02/2020": date(2020, 2, 29)}
    assert_parses_to(
        any_settings, parsing.parse_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_number_accepts_only_dot_decimal_format(any_settings):
    invalid_inputs = [
        None,
        "",
        ".",
        "e3",
        "0,05",
        "abc",
        "1_000",
        "0x1p3",
        "+NaN",
        "1 2",
        "\x001",
    ]
    valid_cases = {
        "0.052531": 0.052531,
        " 1e-3\t": 0.001,
        "-.5": -0.5,
        "5.": 5.0,
        "1.5d": 1.5,
    }
    valid_cases |= {"Infinity": math.inf, "-inf": -math.inf}
    assert_parses_to(
        any_settings, parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert all(
        map(
            math.isnan,
            evaluate_column_function(
                any_settings, parsing.parse_number, ["NaN", " nan "]
            ),
        )
    )


def test_lenient_parsers_accept_alternative_formats(spark):
    date_strings = [
        "2020-02-01",
        "1/2/2020",
        "01/02/20",
        " 01/02/2020 ",
        "2020-02-01 10:00",
    ]
    date_cases = dict.fromkeys(date_strings, date(2020, 2, 1)) | dict.fromkeys(
        ["30/2/20", "1/2/202"]
    )
    assert_parses_to(spark, parsing.parse_date_leniently, date_cases)
    number_cases = {
        "1.234,5": 1234.5,
        " -0,05 ": -0.05,
        "1.234": 1.234,
        "12.34,5": None,
        "NaN": None,
    }
    assert_parses_to(spark, parsing.parse_number_leniently, number_cases)


@few_large_examples
@given(st.lists(st.dates(), min_size=50))
def test_format_and_parse_date_round_trip(spark, dates):
    date_strings = evaluate_column_function(spark, parsing.format_date, dates, "date")
    assert evaluate_column_function(spark, parsing.parse_date, date_strings) == dates


def test_snake_case(spark):
    expected = {
        " Data de Referência ": "data_de_referencia",
        "dataFim": "data_fim",
        "Valor (% a.m.)": "valor_a_m",
        "caféÚnico": "cafe_unico",
        "XMLFile": "xmlfile",
        "%": "",
    }
    assert_parses_to(spark, names.snake_case, expected)
