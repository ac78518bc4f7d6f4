"""Streaming aggregation of competitor price observations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.functions import exact
from pricewright.functions.sql import named_columns
from pricewright.operators.cleaning import filter_valid_observations
from pricewright.operators.market import SKU
from pricewright.sources.store import KeyedTable
from pricewright.streaming.job import StatefulStreamJob


class CompetitorPriceStream(StatefulStreamJob):
    """Maintain the mean and latest price for each SKU.

    The state is one small row per SKU, so this is a standard streaming aggregation, and each micro-batch
    upserts the SKUs that it changed. A late-arriving older observation affects the mean, not the latest price.
    """

    def __init__(self, observations: DataFrame, folder: str) -> None:
        aggregations = named_columns(
            observations="count(*)",
            avg_comp_price=exact.mean("price"),
            latest_ts="max(ts)",
            latest_price="max_by(price, struct(ts, -price)) FILTER (WHERE ts IS NOT NULL)",
        )
        super().__init__(
            filter_valid_observations(observations).groupBy(SKU).agg(*aggregations),
            folder,
        )
        self.prices = KeyedTable(self.spark, f"{folder}/competitor_prices", [SKU])

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        self.prices.merge(batch, version)

    def result(self) -> DataFrame:
        return self.prices.read()
