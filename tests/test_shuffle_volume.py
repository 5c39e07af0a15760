"""Test that steps on large tables shuffle only the rows and columns they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from navloom.analytics import flows
from navloom.analytics.investors import at_risk_by_segment
from navloom.jobs import investor_dimension
from navloom.jobs.refresh_nav import _compute_changed_days
from navloom.models import lapse
from navloom.operators.joins import lookup
from navloom.sources.store import Store
from tests.building import make_df, january, transactions
from tests.comparing import assert_rows_equal, explain_plan, shuffle_metrics

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def instalments(spark):
    """Return 24 daily SIP instalments for each of 100 investors, with one partition per day."""
    return spark.range(2400, numPartitions=24).selectExpr(
        "string(id % 100) AS investor_id",
        "date'2024-01-01' + int(id div 100) AS transaction_date",
        "if(id < 0, 'G', 'F') AS amfi_code",
        "'SIP' AS transaction_type",
        *(f"5D AS {name}" for name in ("amount_inr", "annual_income_lakh")),
        *(f"string(id % 2) AS {name}" for name in ("state", *lapse.PROFILE_FIELDS)),
    )


def test_at_risk_by_segment_avoids_shuffling_per_row_partial_aggregates(spark):
    assert (
        sum(shuffle_metrics(at_risk_by_segment(instalments(spark)), "dataSize"))
        < 2400 * 200
    )


def test_changed_days_shuffles_prices_once(spark):
    prices = [("F", january(1), 1.0, False), ("F", january(3), 2.0, True)]
    schema = "amfi_code string, date date, nav double, is_new boolean"
    changed_days = _compute_changed_days(make_df(spark, schema, prices)).select(
        "date", "nav"
    )
    assert shuffle_metrics(changed_days) == [2]
    assert_rows_equal(changed_days, [(january(2), 1.0), (january(3), 2.0)])


def test_cube_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(flows, "CUBE_CELLS_PER_TASK", 10)
    cube = flows.transaction_cube(instalments(spark))
    assert ", 11), REPARTITION_BY_NUM" in explain_plan(cube)
    assert_rows_equal(
        cube.filter("rolled_up = 15").select("num_transactions", "investors"),
        [(2400, 100)],
    )


def test_lapse_features_avoid_shuffling_per_row_partial_aggregates(spark):
    snapshots = lapse._build_snapshots(
        instalments(spark), [january(25), january(30)], 184, 35
    )
    assert sum(shuffle_metrics(snapshots, "dataSize")) < 2400 * 200


def test_joins_history_only_for_affected_investors(spark, tmp_path, monkeypatch):
    def lookup_spy(facts, *args):
        row_counts.append(facts.count())
        return lookup(facts, *args)

    row_counts = []
    store = Store(spark, str(tmp_path))
    monkeypatch.setattr(investor_dimension, "lookup", lookup_spy)
    deliveries = {
        "first": [(str(n), january(9)) for n in range(5)],
        "late": [("3", january(2))],
    }
    for name, rows in deliveries.items():
        investor_dimension.apply_delivery(store, name, transactions(spark, rows))
    updated = investor_dimension.dimension(store).filter("n_transactions > 1")
    assert_rows_equal(updated.select("investor_id", "valid_from"), [("3", january(2))])
    assert row_counts == [2]
