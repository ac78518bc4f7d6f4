"""Queries for competitor pricing and market position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import market, sketches
from pricewright.operators.cleaning import clean_competitors
from pricewright.operators.signals import current_metrics
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import scratch_path
from pricewright.sources.store import Table
from pricewright.sources.tables import read_table


def market_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the market's mean price and exact quartiles, weighting all competitor SKUs equally."""
    return market.market_benchmarks(
        clean_competitors(_read_observations(spark, folder))
    )


def approx_market_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly market price quartiles in a single pass."""
    return sketches.estimate_market_quartiles(_read_observations(spark, folder))


def competitor_price_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each competitor SKU's prices with their validity periods and return the stored table."""
    history_table = Table(spark, output or scratch_path(spark, "price-history"))
    return history_table.replace(
        market.price_history(_read_observations(spark, folder))
    )


def competitor_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the frequency and size of competitor price increases and decreases by month."""
    return market.summarise_price_changes(
        market.price_history(_read_observations(spark, folder))
    )


def daily_market_position(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each category's daily selling price with market prices as of that day."""
    return market.compute_daily_market_position(
        inputs.sales(spark, folder, settings=settings),
        _read_observations(spark, folder),
    )


def product_market_rank(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each product by price against competitor SKUs, reporting cheaper, similar and nearest competitors."""
    competitors_df = clean_competitors(_read_observations(spark, folder))
    return market.rank_products_in_market(
        current_metrics(inputs.sales(spark, folder, settings=settings)), competitors_df
    )


def _read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "competitor_pricing")
