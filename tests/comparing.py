"""Test helpers for comparing DataFrames, checking them against SQL and inspecting query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from navloom.plans.statements import statement

SPARK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def run_sql(data_dir: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """Run SQL in DuckDB on the Parquet tables in ``data_dir`` and return the schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(sql)
        types = [SPARK_TYPES[str(dtype)] for dtype in result.types]
        return dict(zip(result.columns, types, strict=True)), result.fetchall()


def run_reference_sql(data_dir: str, name: str) -> list[tuple]:
    """Run the named SQL statement on the tables in ``data_dir`` and return its rows."""
    return run_sql(data_dir, statement(name))[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a list of tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows in any order, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = all(
            _is_close(*values) for values in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the result of the SQL on the tables in ``data_dir``."""
    schema, rows = run_sql(data_dir, sql)
    assert df.dtypes == list(schema.items())
    assert_rows_equal(df, rows)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output, excluding the initial plan of an adaptive query."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode).split(
        "== Initial Plan =="
    )[0]


def rows_scanned(df: DataFrame) -> list[int]:
    """Execute a non-adaptive query and return the number of rows read by each Parquet scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return [scan.metrics().apply("numOutputRows").value() for scan in scans]


def shuffle_metrics(df: DataFrame, metric: str = "shuffleRecordsWritten") -> list[int]:
    """Execute the query and return each shuffle's row count, or its bytes with ``dataSize``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, values = [execution.executedPlan()], []
    for node in nodes:
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            values.append(node.metrics().apply(metric).value())
    return values


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-wise Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain_plan(df)
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by floats last, so rounding errors cannot reorder rows that differ in other columns."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]
