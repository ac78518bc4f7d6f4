"""Shared input loaders for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.cleaning import CleanTables, clean_tables
from pricewright.operators.elasticity import estimate_elasticity
from pricewright.operators.rules import apply_price_rule
from pricewright.operators.sales import weighted_sales
from pricewright.operators.signals import SIGNAL_INPUTS, build_demand_signals
from pricewright.plans.pricing import build_pricing_signals, staged_sales
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.tables import (
    RawTables,
    read_received_transactions,
    read_tables,
)

# Default cutoff date between a model's training data and the sales it is applied to.
HISTORY_END = date(2025, 7, 1)


def load_clean_tables(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> CleanTables:
    """Read and clean the raw tables."""
    return clean_tables(read_tables(spark, folder), settings)


def load_received_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read the raw tables, including each transaction's arrival date."""
    return replace(
        read_tables(spark, folder),
        raw_transactions=read_received_transactions(spark, folder),
    )


def sales(
    spark: SparkSession,
    folder: str,
    labels: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the weighted sales for queries that scan them once."""
    return weighted_sales(load_clean_tables(spark, folder, settings), labels)


def load_staged_sales(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the given columns of the weighted sales for queries that scan them repeatedly."""
    return staged_sales(load_clean_tables(spark, folder, settings), columns)


def demand(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the current metrics, elasticity and demand cliff price for each sold product."""
    sales_df = load_staged_sales(spark, folder, SIGNAL_INPUTS, settings)
    return build_demand_signals(
        sales_df, estimate_elasticity(sales_df, settings), settings
    )


def signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the pricing signals for each sold product."""
    return build_pricing_signals(
        load_clean_tables(spark, folder, settings), settings=settings
    )


def priced(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sold product's recommendation with all supporting metrics, unsorted."""
    return apply_price_rule(signals(spark, folder, settings), settings)
