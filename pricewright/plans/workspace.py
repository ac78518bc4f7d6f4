"""A persistent pricing workspace, updated incrementally with the files delivered since the last run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.sql import with_columns, case_when
from pricewright.plans.full_run import PricingRun
from pricewright.plans.model_refresh import RefreshableModel
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.csv_files import read_delivery
from pricewright.sources.export import read_recommendations
from pricewright.sources.scratch import scratch_scope
from pricewright.sources.store import FULL, Table


def update_workspace(
    spark: SparkSession,
    delivery: str | DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    received_on: date | None = None,
) -> DataFrame:
    """Load a delivery's new files, refresh the model, overwrite the export and return ``advice_changes``.

    ``delivery`` is a folder of CSV files or a DataFrame of their numbered lines, and may include files already
    loaded. All state is persisted in ``output``, so a later session can continue with the same ``settings``.
    A run with no new files writes nothing and returns the previous run's changes. A failed run is
    completed by the next one.
    """
    run = IncrementalRun(spark, delivery, output, settings)
    with scratch_scope(spark):
        run.raw.append(
            read_delivery(spark, delivery) if isinstance(delivery, str) else delivery,
            received_on,
        )
    if run.changes.holds(run.raw.loads() - 1):
        run.register_views()
        run.register_model()
    else:
        run.carry_out()
    return run.changes.read()


class IncrementalRun(PricingRun):
    """The pipeline stages downstream of a load. The model and the changes are versioned by load number."""

    def __init__(
        self,
        spark: SparkSession,
        delivery: str | DataFrame,
        output: str,
        settings: Settings,
    ) -> None:
        super().__init__(spark, delivery, output, settings)
        self.refreshable = RefreshableModel(
            spark, f"{output}/refreshable_model", settings
        )
        self.changes = Table(spark, f"{output}/advice_changes")

    def stages(self) -> dict[str, Callable[[], None]]:
        stages = {
            name: stage
            for name, stage in super().stages().items()
            if stage != self.load
        }
        return stages | {"compare": self.compare}

    def estimate(self) -> None:
        """Re-estimate the products affected by each load since the last refresh, then write the full model."""
        tables = self.raw.tables()
        for version in range(self.refreshable.table.next_version(), self.raw.loads()):
            batch = self.raw.arrivals(version)
            self.refreshable.refresh(
                replace(tables, raw_transactions=batch.raw_transactions),
                version,
                new_lookups=batch,
            )
        self.model.replace(self.refreshable.table.read())

    def compare(self) -> None:
        """Write the diff between the current export and that of the last completed run."""
        exported = read_recommendations(self.spark, self.export_folder)
        previous = (
            self.changes.read().where("change_type <> 'deleted'")
            if self.changes.holds(0)
            else exported.limit(0)
        )
        changes = advice_changes(previous, exported, self.sensitive.read())
        self.changes.write_version(changes, self.raw.loads() - 1, FULL)


def advice_changes(
    previous: DataFrame, current: DataFrame, most_sensitive: DataFrame
) -> DataFrame:
    """Return the previous and current recommendation and the change type for every product in either input.

    ``sensitivity_rank`` is the product's rank in the small ``most_sensitive`` table, or null if absent.
    """
    old = previous.selectExpr(
        "product_id", "recommended_price AS previous_price", "action AS previous_action"
    )
    new = current.select(
        "product_id", "elasticity", "recommended_price", "revenue_impact", "action"
    )
    change_cases = [
        ("previous_action IS NULL", "inserted"),
        ("action IS NULL", "deleted"),
        (
            "recommended_price = previous_price AND action = previous_action",
            "unchanged",
        ),
    ]
    sorted_products = most_sensitive.selectExpr(
        "sort_array(collect_list(struct(-abs(elasticity), product_id))) AS products"
    )
    ranks = sorted_products.selectExpr(
        "posexplode(products.product_id) AS (place, product_id)"
    )
    changes = with_columns(
        new.join(old, "product_id", "full"),
        change_type=case_when(change_cases, "updated"),
    )
    return changes.join(
        ranks.selectExpr("product_id", "place + 1 AS sensitivity_rank"),
        "product_id",
        "left",
    )
