"""Read the five raw tables from a folder of loaded tables or Parquet datasets named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import files
from pricewright.sources.schemas import (
    CSV_LINES_SCHEMA,
    FEED_SCHEMAS,
    RECEIVED_TRANSACTIONS_SCHEMA,
    to_ddl,
)
from pricewright.sources.store import Table


class MissingInputError(ValueError):
    """Raised when a required input table or column is missing."""


@dataclass(frozen=True)
class RawTables:
    """The inputs of the pricing model, from any source. Extra columns are ignored."""

    raw_transactions: DataFrame
    product_metadata: DataFrame
    consumer_insights: DataFrame
    geography_occasion: DataFrame
    competitor_pricing: DataFrame

    def __post_init__(self) -> None:
        for name, schema in FEED_SCHEMAS.items():
            actual_columns = getattr(self, name).columns
            missing_columns = [
                column for column in schema if column not in actual_columns
            ]
            if missing_columns:
                raise MissingInputError(
                    f"Table {name} lacks the column(s) {', '.join(missing_columns)}"
                )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return _read(spark, folder, name, to_ddl(FEED_SCHEMAS[name]))


def read_tables(spark: SparkSession, folder: str) -> RawTables:
    """Lazily read all five raw tables with their declared schemas, without opening any files.

    Columns missing from the files are read as null; use ``read_checked_tables`` to fail instead.
    """
    return RawTables(**{name: read_table(spark, folder, name) for name in FEED_SCHEMAS})


def read_checked_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read all five raw tables with their file schemas, raising an error if a required column is missing."""
    return RawTables(
        **{name: _read(spark, folder, name, schema=None) for name in FEED_SCHEMAS}
    )


def read_received_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw transactions with ``received_on``, the date each row arrived or was loaded."""
    if (
        "received_on"
        not in _read(spark, folder, "raw_transactions", schema=None).columns
    ):
        raise MissingInputError("Table raw_transactions lacks the column received_on")
    return _read(
        spark, folder, "raw_transactions", to_ddl(RECEIVED_TRANSACTIONS_SCHEMA)
    )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive table of raw CSV files, with one row per line."""
    return _read(spark, folder, "csv_lines", to_ddl(CSV_LINES_SCHEMA))


def _read(spark: SparkSession, folder: str, name: str, schema: str | None) -> DataFrame:
    parquet_path = f"{folder}/{name}.parquet"
    if files.exists(spark, parquet_path):
        return spark.read.load(parquet_path, format="parquet", schema=schema)
    table = Table(spark, f"{folder}/{name}", schema=schema)
    if table.latest_version() is None:
        raise MissingInputError(f"No table {name} in {folder}")
    return table.read()
