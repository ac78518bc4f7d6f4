"""Price recommendation history, stored as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.distributed.concurrent import run_concurrently
from pricewright.functions.periods import start_of_day
from pricewright.functions.sql import literal
from pricewright.operators.cleaning import clean_tables
from pricewright.operators.rules import apply_price_rule
from pricewright.plans.pricing import build_pricing_signals
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage
from pricewright.sources.store import KeyedTable
from pricewright.sources.tables import RawTables

_RECOMMENDATION_STRUCT = "struct(recommended_price, action)"


class PriceList:
    """An SCD type 2 table with one row per product and period of unchanged price and action."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["product_id", "valid_from"])

    def covers(self, run_date: date) -> bool:
        """Return whether a run dated on or after ``run_date`` has been merged."""
        return self.table.holds(run_date.toordinal())

    def merge_run(self, recommendations: DataFrame, run_date: date) -> None:
        """Expire versions that the run changes or omits and insert new ones. Runs must be merged in date order."""
        if self.covers(run_date):
            return
        incoming = recommendations.selectExpr(
            "product_id", f"{_RECOMMENDATION_STRUCT} AS new"
        )
        if self.table.latest_version() is None:
            current = incoming.limit(0).selectExpr(
                "product_id", "CAST(NULL AS DATE) AS since", "new AS old"
            )
        else:
            open_versions = self.read().where("valid_to IS NULL")
            current = open_versions.selectExpr(
                "product_id", "valid_from AS since", f"{_RECOMMENDATION_STRUCT} AS old"
            )
        effective_date = literal(run_date)
        expired_version = (
            f"struct(since AS valid_from, {effective_date} AS valid_to, old AS advice)"
        )
        new_version = (
            f"struct({effective_date} AS valid_from, NULL AS valid_to, new AS advice)"
        )
        versions = (
            incoming.join(current, "product_id", "full")
            .where("old IS DISTINCT FROM new")
            .selectExpr(
                "product_id", f"inline(array({expired_version}, {new_version}))"
            )
            .where("advice IS NOT NULL")
            .select("product_id", "valid_from", "valid_to", "advice.*")
        )
        self.table.merge(versions, run_date.toordinal())

    def read(self) -> DataFrame:
        """Return all versions. ``valid_to`` is exclusive, and null for current versions."""
        return self.table.read()


def backfill_price_list(
    history: RawTables,
    run_dates: Iterable[date],
    price_list: PriceList,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill point-in-time recommendations, using only data available before each run date.

    The sales in ``history`` must include ``received_on``. Runs are independent, so they are
    computed concurrently and then merged sequentially.
    """

    def recommend_as_of(run_date: date) -> DataFrame:
        snapshot = replace(
            history,
            raw_transactions=history.raw_transactions.where(
                f"received_on < {literal(run_date)}"
            ),
            competitor_pricing=history.competitor_pricing.where(
                f"ts < {start_of_day(run_date)}"
            ),
        )
        priced = apply_price_rule(
            build_pricing_signals(clean_tables(snapshot, settings), settings=settings),
            settings,
        )
        return stage(
            priced.select("product_id", "recommended_price", "action"), "advice"
        )

    pending_dates = sorted(
        run_date for run_date in run_dates if not price_list.covers(run_date)
    )
    runs = run_concurrently(
        price_list.table.spark,
        (partial(recommend_as_of, run_date) for run_date in pending_dates),
    )
    for run_date, recommendations in zip(pending_dates, runs, strict=True):
        price_list.merge_run(recommendations, run_date)
    return price_list.read()
