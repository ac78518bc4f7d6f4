"""Incrementally refresh a stored elasticity model without re-estimating every product."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pricewright.distributed.joins import bloom_semi_join
from pricewright.functions.sql import with_columns, case_when
from pricewright.operators.cleaning import CleanTables, clean_tables
from pricewright.operators.elasticity import (
    MODEL_COLUMNS,
    MODEL_INPUTS,
    product_elasticity,
)
from pricewright.operators.sales import ORDER, PRODUCT_KEYS
from pricewright.plans.order_ledger import OrderLedger
from pricewright.plans.pricing import staged_sales
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage
from pricewright.sources.store import KeyedTable
from pricewright.sources.tables import RawTables


class RefreshableModel:
    """An elasticity model persisted alongside the order ledger it was estimated from."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.ledger = OrderLedger(spark, f"{folder}/orders", settings)
        self.table = KeyedTable(spark, f"{folder}/product_elasticity", PRODUCT_KEYS)
        self.settings = settings

    def refresh(
        self, batch: RawTables, version: int, new_lookups: RawTables | None = None
    ) -> DataFrame:
        """Merge new sales and return the refreshed model. Replaying a version is a no-op.

        ``batch`` holds the new sales rows and full snapshots of the lookup tables. Only products that gained
        or lost a sale are re-estimated, including those with a sale superseded by a late-arriving row. If the
        lookup tables also have new rows, pass them as ``new_lookups`` to re-estimate the products they affect.
        """
        if not self.table.holds(version):
            self.ledger.merge(batch.raw_transactions, version)
            affected = self.ledger.movements(version).select(*PRODUCT_KEYS)
            if new_lookups and self.table.holds(0):
                affected = affected.union(self._products_touched_by(new_lookups))
            affected = stage(affected.distinct(), "touched-products")
            sales = staged_sales(
                self._inputs_of(affected, clean_tables(batch, self.settings)),
                MODEL_INPUTS,
            )
            estimates = product_elasticity(sales, self.settings)
            self.table.merge(
                affected.join(estimates, "product_id", "left"),
                version,
                delete_where="elasticity IS NULL",
            )
        return self.table.read()

    def _products_touched_by(self, new_lookups: RawTables) -> DataFrame:
        """Return products with new metadata, or with a sale that matches a new consumer or geography row."""
        affected = new_lookups.product_metadata.select(*PRODUCT_KEYS)
        for keys in (
            new_lookups.consumer_insights.select("user_id"),
            new_lookups.geography_occasion.select(*ORDER),
        ):
            sales = self.ledger.sales(near=keys).join(
                keys.distinct(), keys.columns, "left_semi"
            )
            affected = affected.union(sales.select(*PRODUCT_KEYS))
        return affected

    def _inputs_of(self, products: DataFrame, tables: CleanTables) -> CleanTables:
        """Build model inputs from the stored sales of ``products``, filtering before any large shuffle."""
        if self.table.latest_version() is None:
            return replace(tables, transactions=self.ledger.sales())
        transactions = self.ledger.sales(near=products)
        return replace(
            tables,
            transactions=transactions,
            geography=bloom_semi_join(tables.geography, transactions, ORDER),
            products=tables.products.join(products, "product_id", "left_semi"),
        )


def diff_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new values, old elasticity and change type for every product in either model."""
    values_struct = f"struct({', '.join(MODEL_COLUMNS[1:])})"
    change_cases = [
        ("old IS NULL", "inserted"),
        ("elasticity IS NULL", "deleted"),
        (f"old <=> {values_struct}", "unchanged"),
    ]
    joined = new.join(
        old.selectExpr(*PRODUCT_KEYS, f"{values_struct} AS old"), "product_id", "full"
    )
    return with_columns(
        joined,
        old_elasticity="old.elasticity",
        change_type=case_when(change_cases, "updated"),
    ).drop("old")
