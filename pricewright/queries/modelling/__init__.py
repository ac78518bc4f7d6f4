"""Statistical models and optimisers that validate, extend or improve on the price rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.distributed.concurrent import run_concurrently
from pricewright.models import (
    attribute_prices,
    bootstrap,
    controls,
    customers,
    forecast,
    optimum,
    regression,
    robust,
    seasonal,
    substitutes,
)
from pricewright.operators.elasticity import ESTIMATE_INPUTS, estimate_elasticity
from pricewright.operators.sales import join_products, weighted_sales
from pricewright.operators.signals import SIGNAL_INPUTS, build_demand_signals
from pricewright.operators.trends import weekly_demand
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

FIRST_FORECAST_WEEK = date(2025, 11, 3)

_DEMAND_INPUTS = ("product_id", "price", "quantity", "weight")
_WEEKLY_INPUTS = (*_DEMAND_INPUTS, "revenue", "order_ts")


def demand_curve_regression(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a log-log demand curve per product and return it with its standard error and the banded elasticity."""
    sales_df = inputs.load_staged_sales(spark, folder, ESTIMATE_INPUTS, settings)
    banded_elasticity_df = estimate_elasticity(sales_df, settings).selectExpr(
        "product_id", "elasticity AS banded_elasticity"
    )
    return regression.demand_curve_regression(sales_df, settings).join(
        banded_elasticity_df, "product_id", "left"
    )


def robust_demand_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a log-log demand curve per product that is robust to bulk-order outliers."""
    return robust.robust_demand_curve(
        inputs.load_staged_sales(spark, folder, _DEMAND_INPUTS, settings),
        settings=settings,
    )


def pooled_elasticity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate every product's elasticity, shrinking towards the category estimate where sales are sparse."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return regression.pooled_elasticity(
        weighted_sales(tables), tables.products, settings=settings
    )


def elasticity_confidence_intervals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each elasticity to identify uncertain classifications."""
    return bootstrap.elasticity_intervals(
        inputs.load_staged_sales(spark, folder, ESTIMATE_INPUTS, settings),
        settings=settings,
    )


def seasonal_category_elasticity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each category's elasticity of weekly volume, controlling for product and seasonal effects."""
    sales_df = inputs.load_staged_sales(
        spark, folder, [*_WEEKLY_INPUTS, "category"], settings
    )
    return seasonal.seasonal_category_elasticity(sales_df, settings)


def substitute_product_groups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group products that customers switch between so their prices can be reviewed together."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    orders_df = stage(
        join_products(tables.transactions, tables.products).select(
            *substitutes.LINK_INPUT_COLUMNS
        ),
        "orders",
    )
    return substitutes.substitute_groups(substitutes.substitute_links(orders_df))


def cross_price_elasticity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how each product's weekly volume responds to the price of each of its substitutes."""
    sales_df = inputs.load_staged_sales(
        spark, folder, [*_WEEKLY_INPUTS, *substitutes.LINK_INPUT_COLUMNS], settings
    )
    return substitutes.cross_price_elasticity(
        substitutes.substitute_links(sales_df), weekly_demand(sales_df)
    )


def constrained_price_optimum(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the prices that maximise category revenue, subject to the guardrails and a 5% volume tolerance."""
    return optimum.constrained_price_optimum(
        inputs.demand(spark, folder, settings), settings=settings
    )


def joint_assortment_prices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the prices that maximise each substitute group's revenue, accounting for cannibalisation."""
    sales_df = inputs.load_staged_sales(
        spark, folder, [*SIGNAL_INPUTS, *substitutes.LINK_INPUT_COLUMNS], settings
    )
    demand_df, links_df = run_concurrently(
        spark,
        [
            lambda: stage(
                build_demand_signals(
                    sales_df, estimate_elasticity(sales_df, settings), settings
                ),
                "demand",
            ),
            lambda: substitutes.substitute_links(sales_df),
        ],
    )
    groups_df, cross_elasticity_df = run_concurrently(
        spark,
        [
            lambda: substitutes.substitute_groups(links_df),
            lambda: stage(
                substitutes.cross_price_elasticity(links_df, weekly_demand(sales_df)),
                "cross-elasticity",
            ),
        ],
    )
    return optimum.joint_assortment_prices(
        demand_df, groups_df, cross_elasticity_df, settings=settings
    )


def regional_test_controls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a synthetic control per category and state by weighting other states to best match its demand."""
    return controls.regional_test_controls(
        inputs.sales(spark, folder, ["state"], settings)
    )


def attribute_price_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each product's price from its attributes, to price unsold products and detect mispriced ones."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return attribute_prices.attribute_price_model(
        weighted_sales(tables), tables.products
    )


def predict_persona(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each buyer's persona from their purchase history."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return customers.predict_persona(
        tables.transactions, tables.products, tables.consumers
    )


def customer_price_segments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group customers into five segments by relative price paid, purchase frequency and volume."""
    sales_df = inputs.load_staged_sales(
        spark, folder, [*_DEMAND_INPUTS, "user_id"], settings
    )
    return customers.customer_price_segments(sales_df, settings=settings)


def weekly_demand_forecast(
    spark: SparkSession,
    folder: str,
    first_week: date = FIRST_FORECAST_WEEK,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return an eight-week seasonal baseline forecast of units per product, alongside actual units."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return forecast.weekly_demand_forecast(
        weekly_demand(weighted_sales(tables)), tables.products, first_week
    )
