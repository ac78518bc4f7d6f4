"""Queries for the cleaned tables and the master view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import cleaning, sales
from pricewright.plans import publishing
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.tables import read_checked_tables, read_table


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate orders by keeping the earliest row, without filtering out refunds or entry errors."""
    return cleaning.dedup_orders(read_table(spark, folder, "raw_transactions"))


def clean_transactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the earliest row per order, then filter out invalid sales and add revenue."""
    return cleaning.clean_transactions(
        read_table(spark, folder, "raw_transactions"), settings
    )


def clean_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalise catalogue labels and flag high-protein, plant-based and low-sugar claims."""
    return cleaning.clean_products(
        read_table(spark, folder, "product_metadata"), settings
    )


def clean_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise customer profile labels and fill missing personas with ``unclassified``."""
    return cleaning.clean_consumers(read_table(spark, folder, "consumer_insights"))


def clean_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each order's state and occasion, and add its city tier rank."""
    return cleaning.clean_geography(read_table(spark, folder, "geography_occasion"))


def clean_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean price per competitor SKU."""
    return cleaning.clean_competitors(read_table(spark, folder, "competitor_pricing"))


def master_view(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join cleaned sales with their product, customer and location labels."""
    return sales.master_view(inputs.load_clean_tables(spark, folder, settings))


def master_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and distinct products in the master view."""
    return sales.compute_master_counts(inputs.sales(spark, folder, settings=settings))


def publish_clean_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the inputs, publish the cleaned tables and master view for SQL, and return sanity-check counts."""
    publishing.publish_clean_model(
        cleaning.clean_tables(read_checked_tables(spark, folder), settings)
    )
    return publishing.sanity_counts(spark)
