"""Test the cleaning rules against hand-computed results."""

from __future__ import annotations

import json
import logging

from navloom.analytics import cleaning
from navloom.sources.datasets import FUNDS, NAV, PERFORMANCE
from tests.building import make_df, january, transactions
from tests.comparing import assert_rows_equal


def known_funds(spark):
    return make_df(spark, "amfi_code string", [("F",), ("F",), ("",), (None,)])


def make_raw_nav(spark, prices):
    rows = [
        (line_no, "F", january(day), nav) for line_no, (day, nav) in enumerate(prices)
    ]
    return make_df(spark, NAV.raw_columns, rows[::-1])


def test_fund_deduplication_keeps_first_row_even_with_invalid_fields(spark):
    rows = [
        {
            "line_no": 7,
            "amfi_code": "F",
            "fund_house": "Later",
            "launch_date": "2020-01-01",
        },
        {
            "line_no": 2,
            "amfi_code": "F",
            "fund_house": "\xa0First\t",
            "launch_date": "soon",
        },
        {"line_no": 1, "amfi_code": ""},
    ]
    funds_df = cleaning.clean_funds(make_df(spark, FUNDS.raw_columns, rows))
    assert_rows_equal(
        funds_df.select("amfi_code", "fund_house", "launch_date"),
        [("F", "First", None)],
    )


def test_prices_are_deduplicated_then_validated_then_forward_filled(spark):
    first_week = [(4, 100.0), (4, 999.0), (5, 110.0), (6, 500.0)]
    raw_df = make_raw_nav(
        spark, [*first_week, (9, 99.0), (10, -1.0), (10, 105.0), (11, 108.9)]
    )
    assert_rows_equal(
        cleaning.clean_nav(raw_df, known_funds(spark)),
        [
            ("F", january(4), 100.0, None),
            ("F", january(5), 110.0, 10.0),
            ("F", january(8), 110.0, 0.0),
            ("F", january(9), 99.0, -10.0),
            ("F", january(10), 99.0, 0.0),
            ("F", january(11), 108.9, 10.0),
        ],
    )


def test_transactions_are_deduplicated_after_normalisation(spark):
    rows = [
        ("A", january(1), "F", " sip\t", 10.0, ""),
        ("A", january(1), "F", "SIP", 10.0, None),
        (None, None, "F", "switch-in", 10.0),
        ("A", january(1), "F", "SIP", 0.0),
        ("A", january(1), "F", "SIP", float("nan")),
        ("A", january(1), "G", "SIP", 10.0),
        ("A", january(1), "", "SIP", 10.0),
    ]
    cleaned_df = cleaning.clean_transactions(
        transactions(spark, rows), known_funds(spark)
    )
    result_df = cleaned_df.select("investor_id", "transaction_type")
    assert_rows_equal(result_df, [("A", "SIP"), (None, "Switch-In")])
