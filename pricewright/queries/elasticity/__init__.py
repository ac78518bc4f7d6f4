"""Queries for the elasticity model, its intermediate steps and its diagnostics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import bands, diagnostics, elasticity, price_levels, sketches
from pricewright.operators.elasticity import ESTIMATE_INPUTS, MODEL_INPUTS
from pricewright.operators.sales import master_view
from pricewright.plans.pricing import materialize_elasticity, staged_sales
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import scratch_path, stage

_LABELLED_PRODUCT = ("product_id", "category")
_LABELLED_INPUTS = (*ESTIMATE_INPUTS, "category")


def trim_price_outliers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sales between their product's 5th and 95th price percentiles, with the bounds as columns."""
    sales_df = master_view(inputs.load_clean_tables(spark, folder, settings)).select(
        "order_id", "product_id", "price", "quantity"
    )
    return price_levels.trim_price_outliers(stage(sales_df, "sales"), settings)


def approx_price_bounds(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's outlier bounds and median price in a single pass."""
    return sketches.estimate_price_bounds(
        inputs.sales(spark, folder, settings=settings)
    )


def equal_count_price_bands(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each product's trimmed sales into four equal-count price bands."""
    sales_df = inputs.load_staged_sales(spark, folder, _LABELLED_INPUTS, settings)
    banded_df = bands.assign_equal_count_bands(sales_df, settings, _LABELLED_PRODUCT)
    return bands.summarize_bands(banded_df, settings, _LABELLED_PRODUCT).drop(
        "lowest_price", "highest_price"
    )


def elasticity_steps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute elasticity between adjacent price bands to show where each product's demand is price-sensitive."""
    sales_df = inputs.load_staged_sales(spark, folder, _LABELLED_INPUTS, settings)
    return elasticity.compute_elasticity_steps(sales_df, settings, _LABELLED_PRODUCT)


def product_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean price, revenue and units per sold product, including those without an elasticity estimate."""
    return elasticity.compute_product_totals(
        inputs.sales(spark, folder, settings=settings)
    )


def product_elasticity(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Estimate each product's price elasticity, write the model and return the stored table."""
    sales_df = inputs.load_staged_sales(spark, folder, MODEL_INPUTS, settings)
    return materialize_elasticity(
        sales_df, output or scratch_path(spark, "model"), settings
    )


def most_price_sensitive(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 15 most price-sensitive products."""
    sales_df = inputs.load_staged_sales(spark, folder, _LABELLED_INPUTS, settings)
    model_df = elasticity.estimate_elasticity(sales_df, settings, _LABELLED_PRODUCT)
    return elasticity.most_price_sensitive(model_df, settings=settings)


def elasticity_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each catalogue product has a plausible elasticity estimate, with the reason if not."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return diagnostics.compute_elasticity_coverage(
        staged_sales(tables, ESTIMATE_INPUTS), tables.products, settings
    )


def elasticity_backtest(
    spark: SparkSession,
    folder: str,
    cutoff: date = inputs.HISTORY_END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate how well elasticity fitted on sales before ``cutoff`` predicts later units per sale."""
    sales_df = inputs.load_staged_sales(
        spark, folder, [*ESTIMATE_INPUTS, "order_ts"], settings
    )
    return diagnostics.backtest_elasticity(sales_df, cutoff, settings)


def persona_elasticity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's elasticity per customer persona with its overall elasticity."""
    sales_df = inputs.load_staged_sales(
        spark, folder, [*ESTIMATE_INPUTS, "persona"], settings
    )
    return diagnostics.compare_segment_elasticity(sales_df, "persona", settings)


def rolling_elasticity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate trailing-year elasticity per product and quarter, and flag changes in elasticity class."""
    sales_df = inputs.load_staged_sales(
        spark, folder, [*ESTIMATE_INPUTS, "order_ts"], settings
    )
    return diagnostics.estimate_rolling_elasticity(sales_df, settings=settings)
