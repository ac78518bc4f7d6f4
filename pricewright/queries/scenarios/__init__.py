"""What-if recommendations for alternative models, input data, channels, prices and policies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.periods import start_of_day
from pricewright.operators import scenarios
from pricewright.operators.elasticity import estimate_elasticity
from pricewright.operators.signals import pricing_signals
from pricewright.plans.pricing import materialize_elasticity, prepare_pricing_inputs
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import scratch_path


def recommend_with_stored_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = inputs.HISTORY_END,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Reprice on all data with a stored model fitted on sales before ``cutoff`` and compare with a fresh model."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    sales_df, market = prepare_pricing_inputs(tables, ["order_ts"])
    training_df = sales_df.where(f"order_ts < {start_of_day(cutoff)}")
    stored_model_df = materialize_elasticity(
        training_df, output or scratch_path(spark, "model"), settings
    )
    signals_df = pricing_signals(
        sales_df,
        estimate_elasticity(sales_df, settings),
        tables.products,
        market,
        settings,
    )
    return scenarios.compare_with_stored_model(signals_df, stored_model_df, settings)


def outlier_sensitivity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reprice each product on its trimmed sales to find recommendations that are sensitive to price outliers."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    sales_df, market = prepare_pricing_inputs(tables)
    return scenarios.compute_outlier_sensitivity(
        sales_df, tables.products, market, settings
    )


def channel_price_recommendations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a price for each product and sales channel."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    sales_df, market = prepare_pricing_inputs(tables, ["channel"])
    return scenarios.recommend_segment_prices(
        sales_df, "channel", tables.products, market, settings
    )


def price_what_if_grid(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project units and revenue per product for price changes from -20% to +20%, and flag the best allowed change."""
    return scenarios.build_what_if_grid(
        inputs.demand(spark, folder, settings), settings=settings
    )


def pricing_policy_comparison(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's recommended price under the cautious, standard and bold policies."""
    return scenarios.compare_policies(
        inputs.signals(spark, folder, settings),
        scenarios.build_default_policies(settings),
    )
