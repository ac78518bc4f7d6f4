"""Build and persist the elasticity model, reports and recommendations from raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricewright.distributed.concurrent import run_concurrently
from pricewright.operators.cleaning import CleanTables, clean_tables
from pricewright.operators.elasticity import estimate_elasticity, product_elasticity
from pricewright.operators.market import MarketRange, market_range
from pricewright.operators.reports import (
    REPORT_SORT_KEYS,
    build_insight_reports,
    rank_report,
)
from pricewright.operators.rules import (
    apply_price_rule,
    rank_recommendations,
    get_top_recommendations,
)
from pricewright.operators.sales import (
    CONSUMER_LABELS,
    GEOGRAPHY_LABELS,
    weighted_sales,
)
from pricewright.operators.signals import SIGNAL_INPUTS, pricing_signals
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.export import export_csv, read_recommendations
from pricewright.sources.scratch import stage
from pricewright.sources.store import Table
from pricewright.sources.tables import RawTables


class ExportResult(NamedTuple):
    """The rows read back from an export, and a preview of the top five in rank order."""

    rows: DataFrame
    preview: DataFrame


def recommend_prices(
    raw: RawTables, model: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a price for every sold product, with projected impact, action and risk, highest impact first.

    Pass a stored ``model`` to reuse its elasticities; otherwise they are estimated from the sales.
    """
    signals = build_pricing_signals(clean_tables(raw, settings), model, settings)
    return rank_recommendations(apply_price_rule(signals, settings))


def export_recommendations(recommendations: DataFrame, folder: str) -> ExportResult:
    """Write the ranked recommendations as CSV, overwriting any previous export in the folder."""
    export_csv(rank_recommendations(recommendations), folder)
    exported = read_recommendations(recommendations.sparkSession, folder)
    return ExportResult(exported, get_top_recommendations(exported))


def build_pricing_signals(
    tables: CleanTables, model: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build pricing signals for every sold product, cleaning and joining the sales only once."""
    sales, market = prepare_pricing_inputs(tables)
    if model is None:
        model = estimate_elasticity(sales, settings)
    return pricing_signals(sales, model, tables.products, market, settings)


def prepare_pricing_inputs(
    tables: CleanTables, extra_columns: Sequence[str] = ()
) -> tuple[DataFrame, MarketRange]:
    """Concurrently compute the staged sales and market price range needed for pricing signals."""
    jobs = [
        partial(staged_sales, tables, [*SIGNAL_INPUTS, *extra_columns]),
        partial(market_range, tables.competitors),
    ]
    sales, market = run_concurrently(tables.transactions.sparkSession, jobs)
    return sales, market


def staged_sales(tables: CleanTables, columns: Sequence[str]) -> DataFrame:
    """Materialize the given columns of the weighted sales so repeated reads do not recompute them."""
    labels = [
        column for column in columns if column in (*CONSUMER_LABELS, *GEOGRAPHY_LABELS)
    ]
    return stage(
        weighted_sales(tables, labels).selectExpr(*dict.fromkeys(columns)), "sales"
    )


def materialize_elasticity(
    sales: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the elasticity model, overwrite the table at ``path`` and return the stored model."""
    return Table(sales.sparkSession, path).replace(product_elasticity(sales, settings))


def deliver_reports(
    sales: DataFrame, competitors: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write each of the five reports in rank order and return the stored reports keyed by name."""
    spark = sales.sparkSession
    reports = build_insight_reports(sales, competitors)
    writes = (
        partial(Table(spark, f"{folder}/{name}").replace, report)
        for name, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, writes), strict=True))


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored report in rank order. A plain scan does not guarantee file order."""
    return rank_report(Table(spark, f"{folder}/{name}").read(), *REPORT_SORT_KEYS[name])
