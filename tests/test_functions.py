"""Test column expressions against their Python and NumPy equivalents."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from navloom.functions import dates, finance, numbers, parsing, text
from tests.building import make_df, january
from tests.comparing import collect_rows

FEW_EXAMPLES = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, data_type, values):
    input_df = make_df(spark, {"x": data_type}, [(value,) for value in values])
    return [result for (result,) in collect_rows(input_df.select(function(col("x"))))]


def assert_maps(spark, function, data_type, cases):
    assert evaluate(spark, function, data_type, cases) == list(cases.values())


@FEW_EXAMPLES
@given(st.lists(st.text("aBzÉé1-'_ \t\n\xa0\N{EM SPACE}", max_size=12), min_size=40))
def test_strip_and_title_case_match_python(spark, values):
    assert evaluate(spark, text.strip, "string", values) == [
        value.strip() for value in values
    ]
    assert evaluate(spark, text.title_case, "string", values) == [
        value.title() for value in values
    ]


@FEW_EXAMPLES
@given(st.lists(st.integers(-(10**6), 10**6).map(lambda n: n / 200), min_size=40))
def test_rounding_matches_numpy(spark, values):
    rounded = evaluate(spark, lambda x: numbers.round_half_even(x, 2), "double", values)
    assert rounded == list(np.round(values, 2))


def test_rounding_does_not_return_negative_zero(spark):
    (zero,) = evaluate(
        spark, lambda x: numbers.round_half_even(x, 2), "double", [-0.001]
    )
    assert math.copysign(1, zero) == 1


def test_ratio_rounds_half_to_even(spark):
    cases = {603: 30.2, 601: 30.0, 605: 30.2, 607: 30.4}
    assert_maps(
        spark, lambda x: numbers.round_ratio_half_even(x, lit(20), 1), "int", cases
    )


def test_only_finite_values_above_zero_are_positive(spark):
    invalid = dict.fromkeys([None, math.nan, math.inf, -math.inf, 0.0, -1.0], False)
    assert_maps(spark, numbers.is_positive, "double", {1e-300: True, **invalid})


def test_bins_include_upper_bound(spark):
    cases = {
        0.0: None,
        0.1: "low",
        1.0: "low",
        1.1: "high",
        2.0: "high",
        2.1: None,
        None: None,
    }
    assert_maps(
        spark,
        lambda x: numbers.label_bins(x, [0, 1, 2], ["low", "high"]),
        "double",
        cases,
    )


def test_numbers_are_parsed_strictly(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "2.5E3": 2500.0}
    invalid = [
        "",
        ".",
        "1,05",
        "12%",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    assert_maps(spark, parsing.parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_float_notation(spark):
    cases = {"4": 4, "4.0": 4, "4.5": None, "1e12": None}
    assert_maps(spark, parsing.parse_integer, "string", cases)


def test_dates_are_parsed_strictly(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-29",
        "2024-02-29T00",
        "0000-01-01",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_maps(spark, parsing.parse_date, "string", cases)


def test_weekends_map_to_preceding_business_week(spark):
    days = [january(day) for day in (5, 6, 7, 8)]
    assert evaluate(spark, dates.latest_weekday, "date", days) == [january(5)] * 3 + [
        january(8)
    ]
    assert evaluate(spark, dates.week_start, "date", days) == [january(1)] * 3 + [
        january(8)
    ]


def test_tail_probability_is_exact_and_validates_confidence():
    assert finance.tail_probability(0.95) == 0.05
    with pytest.raises(ValueError, match="confidence"):
        finance.tail_probability(95)
