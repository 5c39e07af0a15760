"""Small raw tables covering the edge cases that the cleaning and analytics code must handle.

All names, figures and corrupted values here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from navloom.analytics.benchmarks import BENCHMARK_SERIES, INDEX_NAMES
from navloom.sources import datasets

HEADER = ",".join(datasets.TRANSACTIONS.columns)

SATURDAY = date(2022, 9, 3)
DAYS = [SATURDAY + timedelta(offset) for offset in range(1216)]
CODES = [str(code) for code in range(92, 112)]
BAD_CODES = [None, "", " 100", "0100", "777"]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf]
NOT_POSITIVE = [*BAD_NUMBERS, 0.0, -0.0, -3.5]
BAD_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'a, "b"\\',
    "two\nlines",
    "ends\r\n",
    "#1 Ünï 😀",
    "～",
]
NUMBER_TEXTS = [
    "n.a.",
    "2.4%",
    "1,05",
    " 0.5 ",
    "\t1",
    "1e0",
    "+.5",
    "2.",
    "1d",
    "1e999",
    "",
    None,
]
DATE_TEXTS = [
    "2019-02-30",
    "2019-2-3",
    "2020-02-29",
    " 2020-01-01",
    "2020-01-01\n",
    "",
    None,
]
RISK_LEVELS = ["Low", "Moderate", "Moderately High", "High", "low", None]
FUND_HOUSES = [
    "Alder",
    "Alder",
    "Alder\xa0",
    "\tAlder",
    "alder",
    "Birch, Ltd",
    "Birch, Ltd",
    " ",
    None,
]


def _maybe_edge_case(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_row(rng: random.Random, dataset: datasets.Dataset) -> dict:
    generators = {
        "string": lambda: _maybe_edge_case(rng, rng.choice("xyz"), BAD_TEXTS, 0.3),
        "double": lambda: _maybe_edge_case(
            rng, rng.randint(-4, 12) / 4, BAD_NUMBERS, 0.15
        ),
        "int": lambda: _maybe_edge_case(rng, rng.randint(1, 5), [None]),
        "date": lambda: _maybe_edge_case(rng, rng.choice(DAYS), [None]),
    }
    return {
        name: generators[data_type]()
        for name, data_type in dataset.delivered_columns.items()
    }


def _generate_funds(rng: random.Random) -> list[dict]:
    return [
        _random_row(rng, datasets.FUNDS)
        | {
            "amfi_code": code,
            "fund_house": "Alder" if code in CODES[:7] else rng.choice(FUND_HOUSES),
            "scheme_name": _maybe_edge_case(
                rng, f'\u3000Fund "{code}", {"😀 long " * 6}', BAD_TEXTS, 0.2
            ),
            "category": _maybe_edge_case(
                rng, "Equity", ["Debt", "equity", "", None], 0.4
            ),
            "launch_date": rng.choice(DATE_TEXTS),
            "benchmark": rng.choice(
                [*BENCHMARK_SERIES, "nifty 50 tri", "NIFTY 50 TRI ", None]
            ),
            "risk_category": rng.choice(RISK_LEVELS),
        }
        for code in [*CODES, *CODES[::3], None, ""]
    ]


def _walk(rng: random.Random, days: list[date], volatility: float) -> list[tuple]:
    """Generate a random walk of (date, level) rows.

    Includes missing days, invalid values, 10x outliers, null dates and revised duplicates.
    """
    level, rows = rng.uniform(10, 90), []
    for day in days:
        level *= 1 + rng.gauss(volatility / 20, volatility)
        if rng.random() < (0.95 if day.weekday() < 5 else 0.05):
            bad_values = [
                *NOT_POSITIVE,
                *([round(level * 10, 4)] if volatility else []),
            ]
            rows.append(
                (
                    _maybe_edge_case(rng, day, [None], 0.01),
                    _maybe_edge_case(rng, round(level, 4), bad_values, 0.02),
                )
            )
    duplicates = rng.sample(rows, len(rows) // 10)
    return rows + [(day, rng.choice([level, value, None])) for day, value in duplicates]


def _generate_prices(rng: random.Random) -> list[dict]:
    series = {
        CODES[0]: _walk(rng, DAYS, 0.01),
        CODES[1]: _walk(rng, DAYS[:300] + DAYS[520:], 0.0001),
        CODES[2]: _walk(rng, DAYS[400:1000], 0.0),
        CODES[3]: [(SATURDAY, 5.0), *_walk(rng, DAYS[9:500], 0.01), (DAYS[511], 6.0)],
        CODES[4]: [(SATURDAY, 5.0), (DAYS[70], 6.0)],
        CODES[5]: [(SATURDAY, 5.0)],
        CODES[6]: [(DAYS[2], 5.0)] * 3000,
        CODES[7]: [(DAYS[2], 5.0), (DAYS[20], 4.0), (DAYS[41], 6.0)],
        **{
            code: _walk(rng, DAYS[rng.randrange(600, 900) :], 0.01)
            for code in CODES[9:]
        },
        **{code: _walk(rng, DAYS[:20], 0.01) for code in BAD_CODES},
    }
    return [
        {"amfi_code": code, "date": day, "nav": nav}
        for code in series
        for day, nav in series[code]
    ]


def _generate_benchmarks(rng: random.Random) -> list[dict]:
    date_ranges = dict.fromkeys(INDEX_NAMES, DAYS)
    date_ranges |= dict.fromkeys(["OTHER", "nifty50", "", None], DAYS[:40])
    date_ranges |= {
        "NIFTY500": DAYS[-25:],
        "CRISIL_GILT": DAYS[:850],
        "BSE_SMALLCAP": DAYS[60:],
    }
    return [
        {"index_name": name, "date": day, "close_value": close}
        for name, days in date_ranges.items()
        for day, close in _walk(rng, days, 0.0 if name == "CRISIL_LIQUID" else 0.008)
    ]


def _generate_feed(rng: random.Random, orders: list[dict]) -> list[dict]:
    def to_csv_line(order: dict) -> str:
        fields = [
            _maybe_edge_case(rng, value, NUMBER_TEXTS + DATE_TEXTS, 0.01)
            for value in order.values()
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        malformed_lines = [
            line[: rng.randrange(60)],
            line + ",",
            line + '"',
            "",
            HEADER,
        ]
        return _maybe_edge_case(rng, line, malformed_lines)

    return [
        {"file_name": f"delivery {index // 90}.csv", "line_text": to_csv_line(order)}
        for index, order in enumerate(orders)
    ]


def _generate_performance(rng: random.Random) -> list[dict]:
    rows = [
        _random_row(rng, datasets.PERFORMANCE)
        | {
            name: _maybe_edge_case(rng, f"{rng.randint(0, 30) / 10}", NUMBER_TEXTS, 0.3)
            for name in datasets.PERFORMANCE.raw_text
        }
        | {"amfi_code": code, "benchmark_3yr_pct": "0.1", "sortino_ratio": "--"}
        for code in CODES[2:] + CODES[::2] + BAD_CODES
    ]
    return rows + rows[::4]


def _generate_holdings(rng: random.Random) -> list[dict]:
    latest_date, older_date = DAYS[-1], DAYS[-32]
    # The first funds form a chain of overlaps at, above and just below the threshold,
    # and include two pairs of identical portfolios.
    portfolios = [
        {"A": 60.0, "B": 39.9, "C": 0.1},
        {"B": 39.9, "C": 0.1, "D": 60.0},
        {"D": 45.0, "E": 39.99},
        {"E": 50.0, "F": 50.0},
        {"E": 50.0, "F": 50.0},
        {"G": 30.0},
        {"G": 30.0},
    ]
    holdings = [
        (code, symbol, weight, latest_date)
        for code, portfolio in zip(CODES, portfolios)
        for symbol, weight in portfolio.items()
    ]
    holdings += [
        (
            code,
            rng.choice(["A", " a\xa0", "B", "c", "D", "E", "é", "", None]),
            _maybe_edge_case(rng, rng.randint(1, 2500) / 100, NOT_POSITIVE),
            _maybe_edge_case(
                rng, older_date if code == CODES[8] else latest_date, [older_date, None]
            ),
        )
        for code in CODES[7:-1] + BAD_CODES
        for _ in range(rng.randint(2, 14))
    ]
    columns = ("amfi_code", "stock_symbol", "weight_pct", "portfolio_date")
    rows = [
        _random_row(rng, datasets.HOLDINGS) | dict(zip(columns, row, strict=True))
        for row in holdings
    ]
    return rows + rows[20::9]


def _generate_aum(rng: random.Random) -> list[dict]:
    dates = [*DAYS[::200], None]
    return [
        _random_row(rng, datasets.AUM)
        | {"date": rng.choice(dates), "fund_house": rng.choice(houses)}
        for houses in [FUND_HOUSES, ["Cedar", "Dogwood", "Elm"]] * 40
    ]


def _generate_industry_rows(
    rng: random.Random, dataset: datasets.Dataset
) -> list[dict]:
    months = [
        _maybe_edge_case(rng, f"{rng.choice(DAYS):%Y-%m}", ["", None, "2024-1"])
        for _ in range(50)
    ]
    rows = [_random_row(rng, dataset) | {"month": month} for month in months]
    return rows + rows[:5]
