"""Test the batch jobs end to end, from raw CSV files to stored results."""

from __future__ import annotations

import csv
import logging
import re
import shutil
from pathlib import Path

import pytest

from navloom import cli
from navloom.errors import MissingInputError
from navloom.jobs import (
    convert,
    dashboard,
    ledger,
    load,
    report,
)
from navloom.plans.inputs import cleaned
from navloom.plans.statements import has_statement, statement
from navloom.sources.datasets import DATASETS, FUNDS, NAV, SIP_INDUSTRY, TRANSACTIONS
from navloom.sources.parquet import read_raw_tables
from tests.comparing import (
    assert_rows_equal,
)

# Maps dashboard extracts to their reference SQL statements where the names differ.
REFERENCE_SQL_NAMES = {
    "headline_figures": "universe_summary",
    "folio_counts": "clean_folios",
    "sip_growth": "sip_growth_vs_industry",
    "category_flows": "category_flows_vs_industry",
}


def write_raw_csv(
    raw_dir: Path, tables: dict[str, list[dict]], datasets=DATASETS
) -> str:
    raw_dir.mkdir(exist_ok=True)
    for index, dataset in enumerate(datasets, 1):
        path = raw_dir / f"{index}_{dataset.name}.csv"
        with open(path, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, dataset.delivered_columns, extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(
                sorted(tables.get(dataset.name, []), key=lambda row: row["line_no"])
            )
    return str(raw_dir)


def test_convert_assigns_consecutive_line_numbers_across_files(spark, tmp_path):
    raw_dir = write_raw_csv(
        tmp_path / "raw", {}, [dataset for dataset in DATASETS if dataset is not NAV]
    )
    (nav_dir := tmp_path / "raw" / NAV.name).mkdir()
    (nav_dir / "a.csv").write_text('amfi_code,date,nav\nF,,1\n\n\n"F\nG",,2\nF,,3')
    (nav_dir / "b.csv").write_text("nav,date,amfi_code\n4,,F\n\n5,,F")
    convert.run(spark, raw_dir, str(tmp_path))
    nav_df = read_raw_tables(spark, str(tmp_path)).nav.select("line_no", "nav")
    assert_rows_equal(nav_df, [(line_no, float(line_no)) for line_no in range(1, 6)])


@pytest.mark.parametrize("job", [report, dashboard, ledger])
def test_missing_warehouse_error_includes_path(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere is missing"):
        job.run(spark, str(tmp_path / "nowhere"), str(tmp_path / "output"))


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert cli.main(["clean", str(tmp_path), str(tmp_path / "cleaned")]) == 1
    assert "There is no dataset fund_master" in capsys.readouterr().err
