"""Queries for price recommendations, their intermediate steps, export and review before sign-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.distributed.ordered import OrderedGroups
from pricewright.operators import (
    cliffs,
    lookalikes,
    profiling,
    review,
    rollout,
    rules,
    signals,
)
from pricewright.operators.elasticity import estimate_elasticity
from pricewright.plans import pricing
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import scratch_path
from pricewright.sources.tables import read_table, read_tables


def current_product_metrics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sold product's current price, revenue and units as the baseline for repricing."""
    sales_df = inputs.sales(spark, folder, settings=settings)
    return signals.current_metrics(sales_df).select(
        "product_id", *signals.METRIC_COLUMNS
    )


def fixed_width_price_bands(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each product's volume into price bands of width 10, with the change from the previous band."""
    return cliffs.build_fixed_width_bands(
        inputs.sales(spark, folder, settings=settings), settings
    )


def band_volume_drops(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every price band where a product's volume drops by more than 25%, not just the first."""
    return cliffs.filter_volume_drops(
        fixed_width_price_bands(spark, folder, settings), settings
    )


def demand_cliffs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the lowest price at which each product's volume drops by more than 25%."""
    return cliffs.demand_cliffs(
        inputs.sales(spark, folder, settings=settings), settings
    )


def pricing_signals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all price rule inputs per product: metrics, elasticity, demand cliff and three bonuses."""
    return inputs.signals(spark, folder, settings)


def guarded_prices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's capped adjustment, target price and recommended price after guardrails."""
    columns = (
        "product_id",
        "current_price",
        "base_pp",
        "total_adj_pp",
        "target_price",
        "recommended_price",
    )
    return rules.guarded_prices(
        inputs.signals(spark, folder, settings), settings
    ).select(*columns)


def recommend_prices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a price for each sold product, with projected units and revenue, an action and a risk label."""
    return pricing.recommend_prices(read_tables(spark, folder), settings=settings)


def top_recommendations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five recommendations by revenue impact as a preview of the export."""
    return rules.get_top_recommendations(inputs.priced(spark, folder, settings))


def export_recommendations(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the ranked recommendations to CSV, then read them back and add their revenue impact rank."""
    ordered_by_impact = OrderedGroups.of(
        _run_export(spark, folder, settings, output).rows,
        [],
        ["-revenue_impact", "product_id"],
    )
    return ordered_by_impact.running_sums(impact_rank="1").frame()


def profile_recommendations(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Profile the export as a sanity check: counts by class, action and risk, and the elasticity distribution."""
    return profiling.profile_recommendations(
        _run_export(spark, folder, settings, output).rows
    )


def guardrail_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find intended price increases that the demand cliff guardrail reduced or turned into decreases."""
    return review.audit_guardrails(inputs.priced(spark, folder, settings), settings)


def lookalike_price_conflicts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find products with similar claims and ingredients whose recommended prices diverge or differ widely."""
    catalogue_df = read_table(spark, folder, "product_metadata")
    return lookalikes.find_lookalike_price_conflicts(
        inputs.priced(spark, folder, settings), catalogue_df
    )


def shelf_prices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Round recommendations to .49 or .99 endings, holding prices that the rule would unintentionally cut."""
    return rollout.compute_shelf_prices(
        inputs.priced(spark, folder, settings), settings=settings
    )


def revenue_impact_breakdown(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each revenue impact into price effect, volume effect and the artefact of an unweighted mean."""
    return review.decompose_revenue_impact(inputs.priced(spark, folder, settings))


def portfolio_impact_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the recommendations by category and action, with subtotals."""
    return review.roll_up_portfolio(inputs.priced(spark, folder, settings))


def customer_price_exposure(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the change in each customer's spend if their past purchases were made at the recommended prices."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    sales_df, market = pricing.prepare_pricing_inputs(tables, ["user_id"])
    signals_df = signals.pricing_signals(
        sales_df,
        estimate_elasticity(sales_df, settings),
        tables.products,
        market,
        settings,
    )
    return review.compute_customer_price_exposure(
        sales_df, rules.guarded_prices(signals_df, settings)
    )


def _run_export(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> pricing.ExportResult:
    recommendations_df = inputs.priced(spark, folder, settings)
    return pricing.export_recommendations(
        recommendations_df, output or scratch_path(spark, "export")
    )
