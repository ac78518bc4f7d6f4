"""Incremental updates to stored tables, processing sales in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.sql import literal
from pricewright.plans.model_refresh import RefreshableModel, diff_models
from pricewright.plans.order_ledger import OrderLedger, merge_quarterly_batches
from pricewright.plans.price_list import PriceList, backfill_price_list
from pricewright.queries import inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import scratch_path
from pricewright.sources.store import Table
from pricewright.sources.tables import read_received_transactions

LAST_REFRESH = date(2025, 12, 29)
RUN_DATES = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))


def merge_transaction_batches(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert sales into a stored clean table, batched by arrival quarter, and report each batch's changes."""
    base_path = output or scratch_path(spark, "clean-sales")
    ledger = OrderLedger(spark, f"{base_path}/orders", settings)
    batch_log = Table(spark, f"{base_path}/batches")
    return merge_quarterly_batches(
        read_received_transactions(spark, folder), ledger, batch_log
    )


def refresh_elasticity(
    spark: SparkSession,
    folder: str,
    last_refresh: date = LAST_REFRESH,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Store a model of sales received before ``last_refresh``, refresh it with the rest and return the diff."""
    tables = inputs.load_received_tables(spark, folder)
    model = RefreshableModel(spark, output or scratch_path(spark, "model"), settings)
    before_cutoff = f"received_on < {literal(last_refresh)}"
    old_model_df = model.refresh(
        replace(tables, raw_transactions=tables.raw_transactions.where(before_cutoff)),
        version=0,
    )
    new_model_df = model.refresh(
        replace(
            tables,
            raw_transactions=tables.raw_transactions.where(f"NOT {before_cutoff}"),
        ),
        version=1,
    )
    return diff_models(old_model_df, new_model_df)


def price_list_history(
    spark: SparkSession,
    folder: str,
    run_dates: Sequence[date] = RUN_DATES,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Merge successive pricing runs into a price list that tracks each recommendation's validity period."""
    price_list = PriceList(spark, output or scratch_path(spark, "price-list"))
    return backfill_price_list(
        inputs.load_received_tables(spark, folder), run_dates, price_list, settings
    )
