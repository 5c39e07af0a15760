"""Test that incremental and streaming jobs match a single batch run, however the rows arrive."""

from __future__ import annotations

import os
import random
import re
import time
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from navloom.analytics.cleaning import clean_nav
from navloom.jobs import investor_dimension, refresh_nav
from navloom.plans.statements import statement
from navloom.sources.datasets import FUNDS, LINE_NO, NAV, TRANSACTIONS
from navloom.sources.store import Store
from tests import odd_tables
from tests.building import make_df, january, transactions
from tests.comparing import assert_rows_equal

FUND_CODE = odd_tables.CODES[0]


@contextmanager
def stopping_after(n_writes):
    """Simulate a job failure by raising InterruptedError after `n_writes` partition overwrites."""
    original_overwrite = Store.overwrite
    completed_writes = []

    def failing_overwrite(*args):
        if len(completed_writes) < n_writes:
            completed_writes.append(original_overwrite(*args))
        if len(completed_writes) == n_writes:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "overwrite", failing_overwrite)
        yield


@contextmanager
def sparing_all_but(table_dir, *labels):
    """Temporarily corrupt all partitions except `labels` and assert they are not overwritten."""
    other_partitions = [
        path
        for path in table_dir.iterdir()
        if path.name.removeprefix("part=") not in labels
    ]
    contents = {
        file: file.read_bytes()
        for path in other_partitions
        for file in path.rglob("*.parquet")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)


def test_nav_refresh_handles_sparse_out_of_order_prices_around_weekends(
    spark, tmp_path
):
    rng = random.Random(8)
    days = [january(day) for day in (4, 5, 6, 7, 8, 9, 12, 13, 14, 15, 27, 28, 40)]
    funds_df = make_df(
        spark, "amfi_code string", [(str(code),) for code in range(1500)]
    )
    store, all_rows = Store(spark, str(tmp_path)), []
    for batch_id, dates in enumerate([days[:8], days, days[-3:], days[4:], days]):
        rows = [
            (line_no, str(rng.randrange(1500)), rng.choice(dates), rng.randrange(8))
            for line_no in range(len(all_rows), len(all_rows) + 1500)
        ]
        refresh_nav.apply_delivery(
            store, str(batch_id), make_df(spark, NAV.raw_columns, rows), funds_df
        )
        all_rows += rows
        expected_df = clean_nav(make_df(spark, NAV.raw_columns, all_rows), funds_df)
        assert_rows_equal(store.read(refresh_nav.SERIES_TABLE), expected_df)


def test_nav_refresh_recovers_from_failure_after_any_write(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    funds_df = make_df(spark, "amfi_code string", [("F",)])
    days = [1, 45, 10, 80, 31, 45, 6, 33]
    rows = [
        (line_no, "F", january(day), line_no + 1) for line_no, day in enumerate(days)
    ]
    prices_df = make_df(spark, NAV.raw_columns, rows)
    for batch_id, retry_name in enumerate(["0", "1", "resent under another name", "3"]):
        batch_df = prices_df.filter(f"{LINE_NO} div 2 = {batch_id}")
        with stopping_after(batch_id), pytest.raises(InterruptedError):
            refresh_nav.apply_delivery(store, str(batch_id), batch_df, funds_df)
        assert refresh_nav.apply_delivery(store, retry_name, batch_df, funds_df)
        cumulative_df = prices_df.filter(f"{LINE_NO} div 2 <= {batch_id}")
        assert_rows_equal(
            store.read(refresh_nav.SERIES_TABLE), clean_nav(cumulative_df, funds_df)
        )


def test_late_arriving_transactions_split_and_backdate_dimension_versions(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))

    def apply_batch(name, *events):
        rows = [
            {"investor_id": "A", "transaction_date": day and january(day), "city": city}
            for day, city in events
        ]
        investor_dimension.apply_delivery(store, name, transactions(spark, rows))
        columns = (F.day("valid_from"), F.day("valid_to"), "city", "n_transactions")
        return investor_dimension.dimension(store).select(*columns)

    events = [
        (1, None),
        (2, "Pune"),
        (6, "Pune"),
        (9, "Goa"),
        (9, "Surat"),
        (None, "Delhi"),
    ]
    initial_df = apply_batch("first", *events)
    assert_rows_equal(
        initial_df, [(1, 2, None, 1), (2, 9, "Pune", 2), (9, None, "Goa", 2)]
    )
    updated_df = apply_batch("late", (4, "Agra"), (5, None), (8, "Goa"), (6, "Pune"))
    split_versions = [(2, 4, "Pune", 1), (4, 6, "Agra", 2), (6, 8, "Pune", 1)]
    assert_rows_equal(
        updated_df, [(1, 2, None, 1), *split_versions, (8, None, "Goa", 3)]
    )


def test_on_time_batch_skips_historical_transaction_partitions(spark, tmp_path):
    def apply_batch(name, days, city):
        rows = [
            {"investor_id": "A", "transaction_date": january(n), "city": city}
            for n in days
        ]
        investor_dimension.apply_delivery(store, name, transactions(spark, rows))

    store = Store(spark, str(tmp_path))
    apply_batch("history", range(1, 366, 10), "Pune")
    with sparing_all_but(tmp_path / "transactions", "2024-12"):
        apply_batch("today", [355], "Goa")
    versions_df = investor_dimension.dimension(store).select(
        "valid_from", "city", "n_transactions"
    )
    new_versions = [(january(355), "Goa", 1), (january(361), "Pune", 1)]
    assert_rows_equal(versions_df, [(january(1), "Pune", 36), *new_versions])


def test_batch_reads_only_affected_dimension_buckets(spark, tmp_path):
    def make_batch(investor_ids, day, city):
        base_row = {"transaction_date": january(day), "city": city}
        return transactions(
            spark, [base_row | {"investor_id": str(i)} for i in investor_ids]
        )

    store = Store(spark, str(tmp_path))
    update_df = make_batch([7], 40, "Goa")
    investor_dimension.apply_delivery(
        store, "history", make_batch(range(60), 1, "Pune")
    )
    (bucket,) = investor_dimension.VERSIONS_TABLE.partitioning.labels_of(update_df)
    with sparing_all_but(tmp_path / "dim_investor", bucket):
        investor_dimension.apply_delivery(store, "move", update_df)
    city_counts_df = (
        investor_dimension.dimension(store).groupBy("city", "valid_to").count()
    )
    assert_rows_equal(
        city_counts_df, [("Pune", None, 59), ("Pune", january(40), 1), ("Goa", None, 1)]
    )


def test_dimension_handles_failures_and_overlapping_batches(spark, tmp_path):
    rng = random.Random(27)

    def generate_rows(first_day):
        return [
            {
                "investor_id": str(rng.randrange(150)),
                "transaction_date": january(rng.randint(first_day, 130)),
                "city": rng.choice([None, None, "Goa", "Pune"]),
                "kyc_status": rng.choice([None] * 8 + ["Pending", "Verified"]),
            }
            for _ in range(400)
        ]

    store, full_load_store = (
        Store(spark, str(tmp_path / name)) for name in ("parts", "whole")
    )
    all_rows = []
    for n_writes, first_day in ((2, 1), (1, 70), (2, 35), (0, 1)):
        rows = generate_rows(first_day) + all_rows[::9]
        batch_df = transactions(spark, rows).distinct()
        all_rows = all_rows + rows
        with stopping_after(n_writes), pytest.raises(InterruptedError):
            investor_dimension.apply_delivery(store, str(len(all_rows)), batch_df)
        assert investor_dimension.apply_delivery(store, str(len(all_rows)), batch_df)
    investor_dimension.apply_delivery(
        full_load_store, "all", transactions(spark, all_rows).distinct()
    )
    assert_rows_equal(
        investor_dimension.dimension(store),
        investor_dimension.dimension(full_load_store),
    )
