"""Registry of streaming jobs, each built from a landing folder and any static tables it needs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.cleaning import CleanTables, clean_tables
from pricewright.operators.sales import weighted_sales
from pricewright.settings import Settings
from pricewright.sources.tables import MissingInputError, read_checked_tables
from pricewright.streaming.alerts import PriceAlertStream
from pricewright.streaming.competitors import CompetitorPriceStream
from pricewright.streaming.job import StreamJob, read_stream
from pricewright.streaming.sales import (
    CleanSalesStream,
    DailyRevenueStream,
    DemandCliffStream,
    MasterViewStream,
)


@dataclass(frozen=True)
class StreamInputs:
    """Input locations and settings for a streaming job. Only some jobs require ``tables`` and ``since``."""

    spark: SparkSession
    landing: str
    tables: str | None
    since: date | None
    settings: Settings

    def arriving(self, table: str = "raw_transactions") -> DataFrame:
        """Read ``table`` as a stream from the landing subfolder of the same name."""
        return read_stream(self.spark, f"{self.landing}/{table}", table)

    def fixed(self) -> CleanTables:
        """Read and clean the static lookup tables."""
        if self.tables is None:
            raise MissingInputError("This job needs a folder of raw tables")
        return clean_tables(read_checked_tables(self.spark, self.tables), self.settings)


def _build_clean_sales_job(inputs: StreamInputs, folder: str) -> StreamJob:
    return CleanSalesStream(inputs.arriving(), folder, inputs.settings)


def _build_master_view_job(inputs: StreamInputs, folder: str) -> StreamJob:
    static = inputs.fixed()
    geography = inputs.arriving("geography_occasion")
    return MasterViewStream(
        inputs.arriving(),
        geography,
        static.products,
        static.consumers,
        folder,
        inputs.settings,
    )


def _build_daily_revenue_job(inputs: StreamInputs, folder: str) -> StreamJob:
    return DailyRevenueStream(
        inputs.arriving(), inputs.fixed().products, folder, inputs.settings
    )


def _build_demand_cliffs_job(inputs: StreamInputs, folder: str) -> StreamJob:
    static = inputs.fixed()
    lookups = (static.products, static.consumers, static.geography)
    return DemandCliffStream(inputs.arriving(), *lookups, folder, inputs.settings)


def _build_competitor_prices_job(inputs: StreamInputs, folder: str) -> StreamJob:
    return CompetitorPriceStream(inputs.arriving("competitor_pricing"), folder)


def _build_price_alerts_job(inputs: StreamInputs, folder: str) -> StreamJob:
    if inputs.since is None:
        raise MissingInputError("Price alerts need the day from which to watch")
    history = weighted_sales(inputs.fixed())
    return PriceAlertStream(
        inputs.arriving(), history, inputs.since, folder, settings=inputs.settings
    )


STREAM_JOBS: dict[str, Callable[[StreamInputs, str], StreamJob]] = {
    "clean_sales": _build_clean_sales_job,
    "master_view": _build_master_view_job,
    "daily_revenue": _build_daily_revenue_job,
    "demand_cliffs": _build_demand_cliffs_job,
    "competitor_prices": _build_competitor_prices_job,
    "price_alerts": _build_price_alerts_job,
}
