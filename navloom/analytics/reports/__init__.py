"""The ten standard reports, each defined by a Spark SQL file that queries the warehouse tables.

Amounts and weights are summed as decimals, so rounded totals are independent of row order and ties
round away from zero. A group containing a value that could overflow a decimal sum, such as an
account number in an amount column, falls back to double precision.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from navloom.sources import datasets
from navloom.sources.datasets import Dataset, Tables


@dataclass(frozen=True)
class Report:
    """A SQL report definition: name, source dataset and default parameter values."""

    name: str
    dataset: Dataset
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def sql(self) -> str:
        """The report's SQL text, loaded from package resources."""
        return (
            resources.files(__name__)
            .joinpath(f"{self.name}.sql")
            .read_text(encoding="utf-8")
        )

    def run(self, spark: SparkSession, **parameters: object) -> DataFrame:
        """Run the report against the warehouse tables registered in the session catalog."""
        return spark.sql(self.sql, self._arguments(parameters))

    def run_on(self, tables: Tables, **parameters: object) -> DataFrame:
        """Run the report on the given cleaned datasets without replacing any session views."""
        ((table_name, df),) = tables.star_schema(self.dataset).items()
        statement = f"WITH {table_name} AS (SELECT * FROM {{rows}}) (\n{self.sql}\n)"
        return df.sparkSession.sql(statement, self._arguments(parameters), rows=df)

    def _arguments(self, parameters: Mapping[str, object]) -> dict[str, object]:
        if unknown := sorted(parameters.keys() - self.defaults.keys()):
            raise ValueError(
                f"The report {self.name} has no parameter {', '.join(unknown)}."
            )
        return {**self.defaults, **parameters}


REPORTS = {
    report.name: report
    for report in (
        Report("top_funds_by_aum", datasets.PERFORMANCE, {"top_n": 5}),
        Report("monthly_avg_nav", datasets.NAV, {"amfi_code": None}),
        Report("sip_yoy_trend", datasets.SIP_INDUSTRY, {"top_n": 12}),
        Report("transactions_by_state", datasets.TRANSACTIONS),
        Report("low_expense_funds", datasets.FUNDS, {"below_pct": 1.0}),
        Report("top_funds_by_sharpe", datasets.PERFORMANCE, {"top_n": 5}),
        Report("transaction_type_split", datasets.TRANSACTIONS),
        Report("avg_sip_by_age", datasets.TRANSACTIONS),
        Report("top_houses_latest_aum", datasets.AUM, {"top_n": 3}),
        Report("sector_exposure", datasets.HOLDINGS),
    )
}
