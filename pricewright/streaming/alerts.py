"""Streaming alerts for likely price entry errors in incoming sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from pricewright.functions.numeric import is_positive_price
from pricewright.functions.periods import start_of_day
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.price_levels import aggregate_price_levels, trimming_bounds
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage
from pricewright.sources.store import Table
from pricewright.streaming.job import StatefulStreamJob

_ALERT_KEY = ("order_id", "product_id", "ts", "price")

# Number of top-selling products whose bounds are broadcast, because a stateful stream cannot split a skewed join.
_TOP_PRODUCTS_LIMIT = 10_000


class PriceAlertStream(StatefulStreamJob):
    """Flag raw sales on or after ``since`` priced more than ``factor`` times outside the product's normal range.

    The range is the product's trimming bounds, computed from the sales ``history`` before that date. It is
    persisted once and reused across restarts. Alerts are deduplicated, so a resent row alerts only once.
    """

    def __init__(
        self,
        transactions: DataFrame,
        history: DataFrame,
        since: date,
        folder: str,
        factor: float = 2,
        settings: Settings = DEFAULTS,
    ) -> None:
        spark = transactions.sparkSession
        self.alerts = Table(spark, f"{folder}/alerts")
        self.bounds = Table(spark, f"{folder}/price_bounds")
        if self.bounds.latest_version() is None:
            levels_by_product = aggregate_price_levels(
                history.where(f"order_ts < {start_of_day(since)}")
            ).groupBy(*PRODUCT_KEYS)
            self.bounds.replace(
                levels_by_product.agg(
                    *trimming_bounds(settings),
                    *named_columns(sale_rows="max(group_rows)"),
                )
            )

        bounds = self.bounds.read()
        top_product_bounds = broadcast(
            stage(
                bounds.orderBy(desc("sale_rows"), *PRODUCT_KEYS).limit(
                    _TOP_PRODUCTS_LIMIT
                ),
                "best-sellers",
            )
        )
        sales = transactions.where(
            f"ts >= {start_of_day(since)} AND {is_positive_price('price')}"
        ).select(*_ALERT_KEY)
        long_tail_sales = sales.join(
            top_product_bounds, "product_id", "left_anti"
        ).join(bounds, "product_id")
        sales_with_bounds = (
            sales.join(top_product_bounds, "product_id")
            .unionByName(long_tail_sales)
            .select(*_ALERT_KEY, "p5", "p95")
        )
        outliers = sales_with_bounds.where(
            f"price > p95 * {factor} OR price < p5 / {factor}"
        ).dropDuplicates(list(_ALERT_KEY))
        super().__init__(
            with_columns(outliers, alert="if(price > p95, 'too_high', 'too_low')"),
            folder,
        )

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        self.alerts.append(batch, version)

    def result(self) -> DataFrame:
        return self.alerts.read()
