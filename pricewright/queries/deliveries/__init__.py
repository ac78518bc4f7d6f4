"""Queries on delivered CSV files, archived line by line in the ``csv_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans.full_run import run_pipeline
from pricewright.plans.loading import RawStore, profile_tables
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources import csv_records
from pricewright.sources.scratch import scratch_path
from pricewright.sources.store import Table
from pricewright.sources.tables import read_csv_lines


def read_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each sales file using its own header and return valid, typed records with source file and line."""
    return csv_records.select_accepted_records(
        csv_records.validate_lines(read_csv_lines(spark, folder)), "raw_transactions"
    )


def rejected_csv_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that cannot be loaded, with their source file, line and rejection reason."""
    rejected_df = csv_records.select_rejected_records(
        csv_records.validate_lines(read_csv_lines(spark, folder))
    )
    return Table(spark, output or scratch_path(spark, "quarantine")).replace(
        rejected_df
    )


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all its records and flag schema drift within a feed."""
    return csv_records.infer_column_types(read_csv_lines(spark, folder))


def load_raw_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the five feeds into typed tables and profile each stored column."""
    store = RawStore(spark, output or scratch_path(spark, "raw"))
    store.replace(read_csv_lines(spark, folder))
    return profile_tables(store.tables())


def full_pricing_run(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline from file ingestion to CSV export, then read back and return the export."""
    return run_pipeline(
        spark,
        read_csv_lines(spark, folder),
        output or scratch_path(spark, "pricing-run"),
        settings,
    )
