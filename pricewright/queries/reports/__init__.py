"""Business reports on sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import price_structure, reports, segments, sketches
from pricewright.operators.sales import weighted_sales
from pricewright.operators.signals import current_metrics
from pricewright.plans.pricing import deliver_reports, staged_sales
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import scratch_path
from pricewright.sources.store import Table
from pricewright.sources.tables import read_table


def category_performance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute orders, revenue and mean price per category, sorted by revenue descending."""
    return reports.category_performance(
        inputs.sales(spark, folder, settings=settings), folded=True
    )


def persona_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare spend and mean price across customer personas."""
    return reports.persona_spend(inputs.sales(spark, folder, ["persona"], settings))


def geography_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate orders and revenue by state and city tier, sorted by revenue descending."""
    return reports.aggregate_revenue_by_geography(
        inputs.sales(spark, folder, ["state", "tier_rank"], settings), folded=True
    )


def top_geographies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 15 combinations of state and city tier by revenue."""
    return reports.top_geographies(
        inputs.sales(spark, folder, ["state", "tier_rank"], settings), folded=True
    )


def occasion_volume(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate units and revenue by purchase occasion, sorted by revenue descending."""
    return reports.occasion_volume(inputs.sales(spark, folder, ["occasion"], settings))


def category_vs_market(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each category's mean selling price with the mean competitor price."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    return reports.category_vs_market(weighted_sales(tables), tables.competitors)


def insight_reports(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the five business reports from a single sales snapshot and return their union."""
    tables = inputs.load_clean_tables(spark, folder, settings)
    sales_df = staged_sales(tables, reports.REPORT_INPUTS)
    return reports.union_reports(
        deliver_reports(
            sales_df, tables.competitors, output or scratch_path(spark, "reports")
        )
    )


def segment_revenue_cube(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of customers, units, revenue and price by category, persona, channel and city tier."""
    return segments.build_segment_revenue_cube(
        inputs.sales(spark, folder, ["persona", "tier_rank"], settings)
    )


def product_revenue_abc(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank products by revenue and assign ABC classes to prioritise high-revenue products for price review."""
    return segments.classify_revenue_abc(
        current_metrics(inputs.sales(spark, folder, settings=settings))
    )


def tag_price_premium(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the revenue of each claim and ingredient, and its price premium over comparable products."""
    catalogue_df = read_table(spark, folder, "product_metadata")
    return segments.compute_tag_price_premium(
        current_metrics(inputs.sales(spark, folder, settings=settings)), catalogue_df
    )


def discount_leakage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue lost to discounts off list price, by category and channel."""
    columns = (
        "product_id",
        "category",
        "channel",
        "order_ts",
        "price",
        "quantity",
        "revenue",
        "weight",
    )
    return price_structure.compute_discount_leakage(
        inputs.load_staged_sales(spark, folder, columns, settings)
    )


def pack_price_ladder(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the unit price by category and pack count, and flag larger packs that cost more per item."""
    return price_structure.build_pack_price_ladder(
        inputs.sales(spark, folder, settings=settings)
    )


def approx_distinct_customers(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Store a sketch per category and month, and estimate distinct customers and orders from the sketches alone."""
    sketch_table = Table(spark, output or scratch_path(spark, "audience"))
    sales_df = inputs.sales(spark, folder, settings=settings)
    return sketches.estimate_distinct_counts(
        sketch_table.replace(sketches.build_audience_sketches(sales_df))
    )
