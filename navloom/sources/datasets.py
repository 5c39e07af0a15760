"""Schemas and names of the ten datasets in the raw, cleaned and warehouse layers."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Column holding a raw row's position in the source, for ordered datasets. Lower is earlier.
LINE_NO = "line_no"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Dataset:
    """The definition of a dataset across all storage layers.

    Attributes:
        name: Dataset name in the raw and cleaned layers.
        table: Warehouse table name.
        columns: Cleaned schema, as a mapping of column names to types.
        raw_text: Columns that arrive as strings and are cast during cleaning.
        derived: Columns added during cleaning.
        ordered: Whether deduplication keeps the first row per key, so that row order matters.
        renamed: Mapping of cleaned column names to warehouse names, where they differ.
        sort_by: Sort columns for warehouse files, which let filters skip Parquet pages.
        monthly_by: Date column used to partition the warehouse table by month, if any.
        aliases: Alternative names for the raw file.
    """

    name: str
    table: str
    columns: Mapping[str, str]
    raw_text: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()
    ordered: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    monthly_by: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def delivered_columns(self) -> dict[str, str]:
        """The schema of the raw source file."""
        return {
            name: "string" if name in self.raw_text else data_type
            for name, data_type in self.columns.items()
            if name not in self.derived
        }

    @property
    def raw_columns(self) -> dict[str, str]:
        """The schema of the raw table, including the line number for ordered datasets."""
        return ({LINE_NO: "bigint"} if self.ordered else {}) | self.delivered_columns

    @property
    def table_columns(self) -> dict[str, str]:
        """The schema of the warehouse table."""
        return {
            self.renamed.get(name, name): dtype for name, dtype in self.columns.items()
        }


FUNDS = Dataset(
    name="fund_master",
    table="dim_fund",
    columns={
        "amfi_code": "string",
        "fund_house": "string",
        "scheme_name": "string",
        "category": "string",
        "sub_category": "string",
        "plan": "string",
        "launch_date": "date",
        "benchmark": "string",
        "expense_ratio_pct": "double",
        "exit_load_pct": "double",
        "min_sip_amount": "double",
        "min_lumpsum_amount": "double",
        "fund_manager": "string",
        "risk_category": "string",
        "sebi_category_code": "string",
    },
    raw_text=("launch_date",),
    ordered=True,
    sort_by=("amfi_code",),
)

NAV = Dataset(
    name="nav_history",
    table="fact_nav",
    columns={
        "amfi_code": "string",
        "date": "date",
        "nav": "double",
        "daily_return_pct": "double",
    },
    derived=("daily_return_pct",),
    ordered=True,
    renamed={"date": "nav_date"},
    sort_by=("amfi_code", "nav_date"),
)

TRANSACTIONS = Dataset(
    name="investor_transactions",
    table="fact_transactions",
    columns={
        "investor_id": "string",
        "transaction_date": "date",
        "amfi_code": "string",
        "transaction_type": "string",
        "amount_inr": "double",
        "state": "string",
        "city": "string",
        "city_tier": "string",
        "age_group": "string",
        "gender": "string",
        "annual_income_lakh": "double",
        "payment_mode": "string",
        "kyc_status": "string",
    },
    sort_by=("amfi_code", "transaction_date"),
    monthly_by="transaction_date",
)

# Vendor-supplied metrics that arrive as strings.
SUPPLIED_METRICS = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "benchmark_3yr_pct",
    "alpha",
    "beta",
    "sharpe_ratio",
    "sortino_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
)

PERFORMANCE = Dataset(
    name="scheme_performance",
    table="fact_performance",
    columns={
        "amfi_code": "string",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan": "string",
        **dict.fromkeys(SUPPLIED_METRICS, "double"),
        "aum_crore": "double",
        "expense_ratio_pct": "double",
        "morningstar_rating": "int",
        "risk_grade": "string",
    },
    raw_text=(*SUPPLIED_METRICS, "expense_ratio_pct"),
    sort_by=("amfi_code",),
)

HOLDINGS = Dataset(
    name="portfolio_holdings",
    table="fact_portfolio",
    columns={
        "amfi_code": "string",
        "stock_symbol": "string",
        "stock_name": "string",
        "sector": "string",
        "weight_pct": "double",
        "market_value_cr": "double",
        "current_price_inr": "double",
        "portfolio_date": "date",
    },
    sort_by=("amfi_code",),
)

AUM = Dataset(
    name="house_aum",
    table="fact_aum",
    columns={
        "date": "date",
        "fund_house": "string",
        "aum_lakh_crore": "double",
        "aum_crore": "double",
        "num_schemes": "int",
    },
    ordered=True,
    renamed={"date": "aum_date"},
    sort_by=("fund_house", "aum_date"),
    aliases=("aum_by_fund_house",),
)

BENCHMARKS = Dataset(
    name="benchmark_indices",
    table="fact_benchmark",
    columns={"date": "date", "index_name": "string", "close_value": "double"},
    ordered=True,
    renamed={"date": "bench_date"},
    sort_by=("index_name", "bench_date"),
)

SIP_INDUSTRY = Dataset(
    name="monthly_sip_inflows",
    table="fact_sip_industry",
    columns={
        "month": "string",
        "sip_inflow_crore": "double",
        "active_sip_accounts_crore": "double",
        "new_sip_accounts_lakh": "double",
        "sip_aum_lakh_crore": "double",
        "yoy_growth_pct": "double",
    },
    sort_by=("month",),
)

CATEGORY_FLOWS = Dataset(
    name="category_inflows",
    table="fact_category_inflows",
    columns={"month": "string", "category": "string", "net_inflow_crore": "double"},
    sort_by=("month",),
)

FOLIOS = Dataset(
    name="industry_folio_count",
    table="fact_folio_count",
    columns={
        "month": "string",
        "total_folios_crore": "double",
        "equity_folios_crore": "double",
        "debt_folios_crore": "double",
        "hybrid_folios_crore": "double",
        "others_folios_crore": "double",
    },
    sort_by=("month",),
)

DATASETS = (
    FUNDS,
    NAV,
    TRANSACTIONS,
    PERFORMANCE,
    HOLDINGS,
    AUM,
    BENCHMARKS,
    SIP_INDUSTRY,
    CATEGORY_FLOWS,
    FOLIOS,
)


def _dataset_property(dataset: Dataset) -> property:
    return property(lambda tables: tables[dataset], doc=f"The rows of {dataset.name}.")


class Tables:
    """The ten datasets of one storage layer, each loaded lazily on first access."""

    def __init__(self, load_dataset: Callable[[Dataset], DataFrame]) -> None:
        self.open = functools.cache(load_dataset)

    def __getitem__(self, dataset: Dataset) -> DataFrame:
        return self.open(dataset)

    funds = _dataset_property(FUNDS)
    nav = _dataset_property(NAV)
    transactions = _dataset_property(TRANSACTIONS)
    performance = _dataset_property(PERFORMANCE)
    holdings = _dataset_property(HOLDINGS)
    aum = _dataset_property(AUM)
    benchmarks = _dataset_property(BENCHMARKS)
    sip_industry = _dataset_property(SIP_INDUSTRY)
    category_flows = _dataset_property(CATEGORY_FLOWS)
    folios = _dataset_property(FOLIOS)

    def star_schema(self, *datasets: Dataset) -> dict[str, DataFrame]:
        """Return the given datasets (default: all) with their warehouse table and column names."""
        return {
            dataset.table: self[dataset].withColumnsRenamed(dict(dataset.renamed))
            for dataset in datasets or DATASETS
        }
