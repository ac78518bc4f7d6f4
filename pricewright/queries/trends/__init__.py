"""Queries for weekly, monthly and quarterly price and volume trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import repurchase, rollout, trends
from pricewright.operators.sales import weighted_sales
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings


def weekly_product_demand(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's weekly price and volume for monitoring high-risk recommendations."""
    return trends.add_prior_units(
        trends.weekly_demand(inputs.sales(spark, folder, settings=settings))
    )


def promotion_uplift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect each product's discount periods from transaction prices and measure their volume uplift."""
    return trends.compute_promotion_uplift(
        trends.weekly_demand(inputs.sales(spark, folder, settings=settings))
    )


def price_change_effects(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate elasticity from each sustained price change, using the rest of the category as a control."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return rollout.estimate_price_change_effects(
        trends.weekly_demand(weighted_sales(tables)), tables.products
    )


def category_price_index(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a like-for-like monthly price index per category."""
    return trends.compute_category_price_index(
        inputs.sales(spark, folder, settings=settings)
    )


def price_volume_bridge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each category's quarterly revenue change into price, volume, new-product and lost-product effects."""
    return trends.build_price_volume_bridge(
        inputs.sales(spark, folder, settings=settings)
    )


def repurchase_curves(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate time to repurchase within a category after discounted and regular-price purchases."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return repurchase.estimate_repurchase_curves(tables.transactions, tables.products)
