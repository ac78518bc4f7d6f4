"""Incrementally merge late-arriving rows, corrections and duplicates into a stored table of clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.distributed.joins import bloom_anti_join, lookup_join, bloom_semi_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions import exact
from pricewright.functions.periods import period_start
from pricewright.functions.sql import with_columns, literal, named_columns
from pricewright.operators.cleaning import (
    DEDUP_ORDER,
    dedup_orders,
    derive_revenue,
    filter_valid_sales,
    is_valid_sale,
    dedup_sort_key,
)
from pricewright.operators.sales import ORDER
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage
from pricewright.sources.store import KeyedTable, Table

_BATCH_LOG_SCHEMA = "batch_start date, inserted bigint, updated bigint, deleted bigint, added_cents decimal(38, 0)"


class OrderLedger:
    """A deduplicated table holding the earliest row of every order received so far.

    The earliest row is kept even if invalid: it excludes its order from ``sales`` and still takes precedence
    over rows with a later timestamp. Each stored row includes the row it replaced, so downstream aggregates
    can be updated without rescanning the ledger. The result depends only on the set of rows received, not on
    arrival order or batching.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = KeyedTable(spark, path, ORDER)
        self.settings = settings

    def merge(
        self, batch: DataFrame, version: int, lookup_condition: str = "true"
    ) -> None:
        """Upsert rows that belong to a new order or sort before their order's stored row.

        Only orders with a row matching ``lookup_condition`` are looked up; all others must be new.
        """
        if self.table.holds(version):
            return
        changes = self._winners(batch, batch.where(lookup_condition).select(*ORDER))
        self.table.merge(changes, version, new_where="displaced IS NULL")

    def merge_mostly_new(self, batch: DataFrame, version: int) -> None:
        """Upsert like ``merge``, but detect new orders by key alone and compare rows only for existing orders."""
        if self.table.holds(version):
            return
        deduped = stage(dedup_orders(batch.select(*ORDER, *DEDUP_ORDER)), "first-rows")
        batch_keys = deduped.select(*ORDER)
        if self.table.latest_version() is None:
            existing_keys = batch_keys.limit(0)
        else:
            existing_keys = stage(
                lookup_join(
                    batch_keys,
                    self.table.written(batch_keys).select(*ORDER),
                    ORDER,
                    "left_semi",
                ),
                "seen",
            )
        updates = self._winners(
            bloom_semi_join(deduped, existing_keys, ORDER), existing_keys
        )
        changes = updates.unionByName(
            bloom_anti_join(deduped, existing_keys, ORDER), allowMissingColumns=True
        )
        self.table.merge(changes, version, new_where="displaced IS NULL")

    def sales(self, near: DataFrame | None = None) -> DataFrame:
        """Return all clean transactions, optionally filtered by ``near`` as in ``KeyedTable.read``."""
        return derive_revenue(filter_valid_sales(self.table.read(near), self.settings))

    def movements(self, version: int) -> DataFrame:
        """Return the clean sales that a merge added (``sign`` 1) and retracted (``sign`` -1)."""
        new, old = (
            ", ".join(prefix + column for column in DEDUP_ORDER)
            for prefix in ("", "displaced.")
        )
        changelog = self.table.upserts(version).selectExpr(
            "order_id", f"stack(2, 1, {new}, -1, {old}) AS (sign, {new})"
        )
        return derive_revenue(filter_valid_sales(changelog, self.settings), "sign")

    def summary(self, version: int) -> DataFrame:
        """Return one row of merge metrics: clean sales inserted, updated and deleted, and the net revenue change."""
        is_valid = is_valid_sale(self.settings)
        was_valid = is_valid_sale(self.settings, "displaced.")
        revenue = exact.cents(
            f"if({is_valid}, {exact.line_amount('price', 'quantity')}, 0)"
        )
        old_revenue = exact.cents(
            f"if({was_valid}, {exact.line_amount('displaced.price', 'displaced.quantity')}, 0)"
        )
        agg_exprs = named_columns(
            inserted=f"count_if({is_valid} AND NOT {was_valid})",
            updated=f"count_if({is_valid} AND {was_valid})",
            deleted=f"count_if({was_valid} AND NOT {is_valid})",
            added_cents=f"coalesce(sum({revenue} - {old_revenue}), 0)",
        )
        return self.table.upserts(version).agg(*agg_exprs)

    def _winners(self, batch: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Return rows to upsert, with the previous row in ``displaced``. Orders not in ``lookup_keys`` must be new."""
        candidates = batch.selectExpr(
            "order_id", f"{dedup_sort_key()} AS candidate", "true AS is_new"
        )
        if self.table.latest_version() is not None:
            existing = self.table.read(near=lookup_keys)
            candidates = candidates.union(
                existing.selectExpr("order_id", dedup_sort_key(), "false")
            )
        agg_exprs = named_columns(
            arrived="min(candidate) FILTER (WHERE is_new)",
            displaced="min(candidate) FILTER (WHERE NOT is_new)",
        )
        upserts = (
            candidates.groupBy("order_id")
            .agg(*agg_exprs)
            .where("displaced IS NULL OR arrived < displaced")
        )
        return upserts.selectExpr(
            "order_id", *(f"arrived.{column}" for column in DEDUP_ORDER), "displaced"
        )


def merge_quarterly_batches(
    transactions: DataFrame, ledger: OrderLedger, batch_log: Table
) -> DataFrame:
    """Merge sales into the ledger in quarterly batches by ``received_on`` and return per-batch metrics.

    ``batch_log`` records a fingerprint of each quarter's rows at merge time, and quarters with an unchanged
    fingerprint are skipped. An interrupted job therefore resumes where it left off, and a quarter with new
    rows is merged again. A quarter's metrics are summed across all of its merges.
    """
    fingerprint_agg = named_columns(
        fingerprint=f"concat(count(*), ':', sum(hash(order_id, {', '.join(DEDUP_ORDER)})))"
    )
    quarters = transactions.groupBy(
        *named_columns(batch_start=period_start("received_on", "quarter"))
    ).agg(*fingerprint_agg)
    if batch_log.holds(0):
        quarters = quarters.subtract(
            batch_log.read().select("batch_start", "fingerprint")
        )

    def log_batch(version: int, start: str, fingerprint_sql: str) -> None:
        batch_log.append(
            with_columns(
                ledger.summary(version), batch_start=start, fingerprint=fingerprint_sql
            ),
            version,
        )

    for quarter, fingerprint in sorted(quarters.collect()):
        start = literal(quarter)
        if ledger.table.holds(unlogged_version := batch_log.next_version()):
            # An interrupted job committed this merge without logging it, so its fingerprint is unknown.
            log_batch(unlogged_version, start, "string(NULL)")
        version = batch_log.next_version()
        ledger.merge(
            transactions.where(
                f"received_on >= {start} AND received_on < add_months({start}, 3)"
            ),
            version,
        )
        log_batch(version, start, literal(fingerprint))

    merges = (
        batch_log.read()
        if batch_log.holds(0)
        else transactions.sparkSession.createDataFrame([], _BATCH_LOG_SCHEMA)
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("inserted", "updated", "deleted", "added_cents")
    }
    batches = merges.groupBy("batch_start").agg(*named_columns(**sum_exprs))
    ordered_batches = OrderedGroups.of(batches, [], ["batch_start"])
    totals = ordered_batches.running_sums(
        stored_rows="inserted - deleted", stored_revenue="added_cents"
    ).frame()
    return with_columns(totals, stored_revenue=exact.from_cents("stored_revenue")).drop(
        "added_cents"
    )
