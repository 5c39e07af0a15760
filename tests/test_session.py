"""Test that Spark settings are scoped to the step that needs them."""

from __future__ import annotations

import pytest

from navloom.session import with_default_settings, with_defaults
from tests.comparing import collect_rows

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_defaults_are_unset_on_exit_and_do_not_override_session_settings(spark):
    with pytest.raises(InterruptedError), with_defaults(
        spark, {BATCH_ROWS_KEY: "3", TIME_ZONE_KEY: "CET"}
    ):
        assert (spark.conf.get(BATCH_ROWS_KEY), spark.conf.get(TIME_ZONE_KEY)) == (
            "3",
            "UTC",
        )
        raise InterruptedError
    assert spark.conf.get(BATCH_ROWS_KEY, None) is None


def test_lazy_dataframe_retains_its_settings(spark, configure):
    configure({TIME_ZONE_KEY: "Asia/Kolkata"})
    df = spark.range(7, numPartitions=1)
    first_rows = df.mapInArrow(
        lambda batches: (batch[:1] for batch in batches), df.schema
    )
    configured = with_default_settings(first_rows, {BATCH_ROWS_KEY: "3"})
    assert collect_rows(configured) == [(0,), (3,), (6,)] and collect_rows(
        first_rows
    ) == [(0,)]
    assert configured.sparkSession.conf.get(TIME_ZONE_KEY) == "Asia/Kolkata"
    assert with_default_settings(first_rows, {TIME_ZONE_KEY: "CET"}) is first_rows
