"""Streaming jobs that incrementally maintain clean sales, enriched sales, daily revenue and demand cliffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.distributed.joins import bloom_semi_join
from pricewright.functions import exact
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators import sales
from pricewright.operators.cleaning import (
    DEDUP_ORDER,
    clean_geography,
    derive_revenue,
    filter_valid_sales,
    dedup_sort_key,
)
from pricewright.operators.cliffs import band_totals, detect_cliffs_from_totals
from pricewright.operators.sales import GEOGRAPHY_LABELS, ORDER, PRODUCT_KEYS
from pricewright.plans.order_ledger import OrderLedger
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage
from pricewright.sources.store import KeyedTable
from pricewright.streaming.job import CumulativeStreamJob, StatefulStreamJob

# In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
_BATCH_TIMESTAMP = "current_timestamp()"

# Per-order aggregates held in the state store, and the output columns selected from them.
_FIRST_ROW_AGGREGATES = {
    "first": "min(sale)",
    "seen_before": f"(min(sale.batch) <> {_BATCH_TIMESTAMP} OR max(sale.batch) <> {_BATCH_TIMESTAMP}) IS TRUE",
}
_FIRST_ROW_COLUMNS = (
    "order_id",
    *(f"first.row.{column}" for column in DEDUP_ORDER),
    "seen_before",
)


class CleanSalesStream(StatefulStreamJob):
    """Maintain deduplicated, valid sales. A late row that sorts first replaces its order, or deletes it if invalid.

    The state store distinguishes new orders from duplicates, so only corrections need to read the ledger.
    """

    def __init__(
        self, transactions: DataFrame, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        orders = (
            _build_sortable_sale_struct(transactions)
            .groupBy(*ORDER)
            .agg(*named_columns(**_FIRST_ROW_AGGREGATES))
        )
        super().__init__(
            orders.where(f"first.batch = {_BATCH_TIMESTAMP}").selectExpr(
                *_FIRST_ROW_COLUMNS
            ),
            folder,
        )
        self.orders = OrderLedger(self.spark, f"{folder}/orders", settings)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        self.orders.merge(batch, version, "seen_before")

    def result(self) -> DataFrame:
        return self.orders.sales()


class SalesTotalsStream(CumulativeStreamJob):
    """Base class for jobs that update totals from ledger deltas. No orders are held in memory between batches."""

    def __init__(
        self, transactions: DataFrame, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(transactions, folder)
        self.orders = OrderLedger(self.spark, f"{folder}/orders", settings)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        self.orders.merge_mostly_new(batch, version)


class DailyRevenueStream(SalesTotalsStream):
    """Maintain orders, units and revenue per day and category. Late and superseded rows adjust their own sale date."""

    def __init__(
        self,
        transactions: DataFrame,
        products: DataFrame,
        folder: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(transactions, folder, settings)
        self.products = products
        self.totals = KeyedTable(
            self.spark, f"{folder}/daily_totals", ["sale_date", "category"]
        )

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        super().apply_batch(batch, version)
        signed_sales = sales.join_products(
            self.orders.movements(version).where("order_ts IS NOT NULL"), self.products
        )
        deltas = signed_sales.selectExpr(
            "CAST(order_ts AS DATE) AS sale_date",
            "category",
            "sign AS orders",
            "sign * quantity AS units",
            f"sign * {exact.cents('revenue')} AS cents",
        )
        _apply_deltas_to_totals(
            self.totals, deltas, ["orders", "units", "cents"], version
        )

    def result(self) -> DataFrame:
        return with_columns(self.totals.read(), revenue=exact.from_cents("cents")).drop(
            "cents"
        )


class DemandCliffStream(SalesTotalsStream):
    """Maintain each product's demand cliff. A batch updates the band totals and recomputes only affected products."""

    def __init__(
        self,
        transactions: DataFrame,
        products: DataFrame,
        consumers: DataFrame,
        geography: DataFrame,
        folder: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(transactions, folder, settings)
        self.settings = settings
        self.products = products
        # Only duplicate join keys change a sale's weight, so batches do not need to scan the full lookup tables.
        self.profiles = stage(sales.count_profiles(consumers), "repeated-profiles")
        self.places = stage(
            sales.count_places(geography).where("places > 1"), "repeated-places"
        )
        self.bands = KeyedTable(
            self.spark, f"{folder}/band_totals", [*PRODUCT_KEYS, "price_band"]
        )
        self.cliffs = KeyedTable(self.spark, f"{folder}/demand_cliffs", PRODUCT_KEYS)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        super().apply_batch(batch, version)
        order_deltas = self.orders.movements(version)
        with_place_counts = order_deltas.join(self.places, "order_id", "left")
        signed_sales = with_columns(
            sales.build_weighted_sales(with_place_counts, self.products, self.profiles),
            weight="sign * weight",
        )
        band_deltas = stage(band_totals(signed_sales, self.settings), "band-changes")
        affected_products = stage(
            band_deltas.select(*PRODUCT_KEYS).distinct(), "touched-products"
        )
        _apply_deltas_to_totals(
            self.bands,
            band_deltas,
            ["band_orders", "band_qty"],
            version,
            affected_products,
        )

        cliffs = detect_cliffs_from_totals(
            self.bands.read(near=affected_products), self.settings
        )
        self.cliffs.merge(
            affected_products.join(cliffs, "product_id", "left"),
            version,
            delete_where="cliff_price IS NULL",
        )

    def result(self) -> DataFrame:
        return self.cliffs.read()


class MasterViewStream(CumulativeStreamJob):
    """Maintain the master view from separate sales and location streams, whose rows may arrive in any order.

    Deduplicated orders and locations are persisted in tables, so memory use does not grow with the order count.
    A batch rebuilds only the orders whose deduplicated row or locations it changes.
    """

    def __init__(
        self,
        transactions: DataFrame,
        geography: DataFrame,
        products: DataFrame,
        consumers: DataFrame,
        folder: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        locations = clean_geography(geography).where("order_id IS NOT NULL")
        locations = locations.selectExpr(
            "order_id", f"struct({', '.join(GEOGRAPHY_LABELS)}) AS place"
        )
        events = transactions.select(*ORDER, *DEDUP_ORDER).unionByName(
            locations, allowMissingColumns=True
        )
        super().__init__(events, folder)
        self.products = products
        self.consumers = consumers
        self.settings = settings
        self.orders = OrderLedger(self.spark, f"{folder}/orders", settings)
        self.places = KeyedTable(self.spark, f"{folder}/geography", ORDER)
        self.master = KeyedTable(self.spark, f"{folder}/master_view", ORDER)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        self.places.append(
            batch.where("place IS NOT NULL").select("order_id", "place.*"), version
        )
        self.orders.merge_mostly_new(batch.where("place IS NULL"), version)
        upserted_orders = self.orders.table.upserts(version)
        location_only_keys = stage(
            self.places.upserts(version)
            .select(*ORDER)
            .join(upserted_orders, "order_id", "left_anti"),
            "located",
        )
        location_only_sales = stage(
            self.orders.sales(near=location_only_keys).join(
                location_only_keys, "order_id", "left_semi"
            ),
            "relocated",
        )

        affected_sales = derive_revenue(
            filter_valid_sales(upserted_orders, self.settings)
        ).unionByName(location_only_sales)
        profiles = stage(
            bloom_semi_join(self.consumers, affected_sales, ["user_id"]), "profiles"
        )
        enriched_sales = sales.enrich_sales(
            affected_sales,
            self.products,
            profiles,
            self.places.written(affected_sales.select(*ORDER)),
        )
        stale_keys = (
            upserted_orders.where("displaced IS NOT NULL")
            .select(*ORDER)
            .union(location_only_sales.select(*ORDER))
        )
        changes = enriched_sales.unionByName(stale_keys, allowMissingColumns=True)
        self.master.merge(
            changes,
            version,
            delete_where="product_id IS NULL",
            new_where="product_id IS NOT NULL",
        )

    def result(self) -> DataFrame:
        return self.master.read()


def _build_sortable_sale_struct(transactions: DataFrame) -> DataFrame:
    """Pack each row and its batch timestamp into a ``sale`` struct that sorts in deduplication order."""
    return transactions.selectExpr(
        "order_id",
        f"struct({dedup_sort_key()} AS row, {_BATCH_TIMESTAMP} AS batch) AS sale",
    )


def _apply_deltas_to_totals(
    totals: KeyedTable,
    deltas: DataFrame,
    measures: Sequence[str],
    version: int,
    pruning_keys: DataFrame | None = None,
) -> None:
    """Add signed deltas to the stored totals by key, deleting keys whose first measure reaches zero.

    For large tables, ``pruning_keys`` limits the read to a subset, which must include every changed key.
    """
    rows = with_columns(deltas, is_touched="true")
    if totals.latest_version() is not None:
        rows = rows.unionByName(totals.read(pruning_keys), allowMissingColumns=True)
    aggregates = named_columns(
        **{measure: f"sum({measure})" for measure in measures},
        is_touched="bool_or(is_touched)",
    )
    updated = (
        rows.groupBy(*totals.keys)
        .agg(*aggregates)
        .where("is_touched")
        .drop("is_touched")
    )
    totals.merge(updated, version, delete_where=f"{measures[0]} = 0")
