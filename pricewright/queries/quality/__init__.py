"""Data quality audits of the raw data and the cleaning stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import data_quality, spelling
from pricewright.operators.cleaning import clean_products
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import scratch_path
from pricewright.sources.store import Table
from pricewright.sources.tables import (
    read_received_transactions,
    read_table,
    read_tables,
)


def rejected_transactions(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Quarantine all raw sales rows dropped during cleaning, partitioned by rejection reason."""
    rejected_df = data_quality.find_rejected_transactions(
        read_table(spark, folder, "raw_transactions"), settings
    )
    return Table(
        spark, output or scratch_path(spark, "quarantine"), partition_by=["reason"]
    ).replace(rejected_df)


def cleaning_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile row counts and revenue from raw sales to the master view to locate losses and duplication."""
    return data_quality.reconcile_cleaning_stages(read_tables(spark, folder), settings)


def conflicting_orders(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders with conflicting rows and flag those where keeping the earliest row drops a valid sale."""
    return data_quality.find_conflicting_orders(
        read_table(spark, folder, "raw_transactions"), settings
    )


def join_key_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find product, customer and order join keys that cause dropped sales, null labels or join fan-out."""
    return data_quality.audit_join_keys(
        inputs.load_clean_tables(spark, folder, settings)
    )


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure arrival delays for each month's sales to show when its data can be considered complete."""
    return data_quality.compute_arrival_delays(
        read_received_transactions(spark, folder)
    )


def category_spelling_fixes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest fixes for category typos and case variants that remain after cleaning."""
    return spelling.category_spelling_fixes(
        clean_products(read_table(spark, folder, "product_metadata"), settings)
    )
