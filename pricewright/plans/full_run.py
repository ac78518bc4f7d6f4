"""Restartable end-to-end pipeline, from delivered CSV files to exported recommendations."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.cleaning import CleanTables, clean_tables
from pricewright.operators.elasticity import most_price_sensitive
from pricewright.operators.market import market_range
from pricewright.operators.profiling import profile_recommendations
from pricewright.operators.reports import REPORT_LABELS
from pricewright.operators.rules import apply_price_rule
from pricewright.operators.sales import weighted_sales
from pricewright.operators.signals import pricing_signals
from pricewright.plans.loading import RawStore, load_tables
from pricewright.plans.pricing import (
    deliver_reports,
    export_recommendations,
    materialize_elasticity,
)
from pricewright.plans.publishing import (
    publish_clean_model,
    publish_views,
    sanity_counts,
)
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources import files
from pricewright.sources.csv_files import read_delivery
from pricewright.sources.export import read_recommendations
from pricewright.sources.scratch import scratch_scope
from pricewright.sources.store import Table

log = logging.getLogger(__name__)

# Suffixes of the stage marker files. They sort in this order, so a stage's last marker is its status.
BEGUN = "begun"
FAILED = "failed"
SUCCEEDED = "succeeded"


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not started."""


def run_pipeline(
    spark: SparkSession,
    delivery: str | DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    resume: bool = False,
    trusted: bool = False,
) -> DataFrame:
    """Load, clean, model, report, recommend, export and profile, then read back and return the export.

    ``delivery`` is a folder of CSV files or a DataFrame of their numbered lines. A folder may be ``trusted``
    (see ``load_tables``). Every stage overwrites its outputs, so reruns are always safe. With ``resume``, an
    incomplete run continues after its last successful stage; do not use it if the input or settings have
    changed since that run.
    """
    run = PricingRun(spark, delivery, output, settings, trusted)
    run.carry_out(resume)
    return read_recommendations(spark, run.export_folder)


def read_stage_statuses(spark: SparkSession, output: str) -> dict[str, str]:
    """Return the status of each stage started by the latest run."""
    runs = files.children(spark, f"{output}/runs")
    markers = files.children(spark, f"{output}/runs/{runs[-1]}") if runs else []
    return dict(marker.split(".") for marker in markers)


class PricingRun:
    """The stages of a pipeline run. They share only persisted tables, so a run can resume at any stage."""

    def __init__(
        self,
        spark: SparkSession,
        delivery: str | DataFrame,
        output: str,
        settings: Settings,
        trusted: bool = False,
    ) -> None:
        if trusted and not isinstance(delivery, str):
            raise ValueError("Only a folder of files can be loaded as trusted")
        self.spark = spark
        self.delivery = delivery
        self.output = output
        self.trusted = trusted
        self.settings = settings
        self.raw = RawStore(spark, f"{output}/raw")
        self.transactions = Table(spark, f"{output}/clean_transactions")
        self.counts = Table(spark, f"{output}/sanity_counts")
        self.sales = Table(spark, f"{output}/weighted_sales")
        self.model = Table(spark, f"{output}/product_elasticity")
        self.report_folder = f"{output}/reports"
        self.sensitive = Table(spark, f"{output}/reports/most_price_sensitive")
        self.priced = Table(spark, f"{output}/priced_products")
        self.export_folder = f"{output}/recommendations"
        self.summary = Table(spark, f"{output}/profile")

    def stages(self) -> dict[str, Callable[[], None]]:
        """Return the stages keyed by name, in execution order."""
        stages = (
            self.load,
            self.publish,
            self.estimate,
            self.report,
            self.recommend,
            self.export,
            self.profile,
        )
        return {stage.__name__: stage for stage in stages}

    def carry_out(self, resume: bool = False) -> None:
        """Run the stages sequentially and record their statuses. Scratch data is deleted after each stage."""
        journal = _resolve_journal_folder(
            self.spark, self.output, last_stage=list(self.stages())[-1], resume=resume
        )
        for name, stage in self.stages().items():
            if files.exists(self.spark, f"{journal}/{name}.{SUCCEEDED}"):
                log.info("Stage %s was already done", name)
                if stage == self.publish:
                    self.register_views()
                continue
            files.touch(self.spark, f"{journal}/{name}.{BEGUN}")
            try:
                with scratch_scope(self.spark):
                    stage()
            except Exception as error:
                files.touch(self.spark, f"{journal}/{name}.{FAILED}")
                raise StageFailedError(f"Stage {name} {FAILED}: {error}") from error
            files.touch(self.spark, f"{journal}/{name}.{SUCCEEDED}")
            log.info("Stage %s %s", name, SUCCEEDED)
        self.register_model()

    def load(self) -> None:
        """Ingest the five feeds, quarantining malformed records."""
        if isinstance(self.delivery, str):
            load_tables(self.spark, self.delivery, f"{self.output}/raw", self.trusted)
        else:
            self.raw.replace(self.delivery)

    def publish(self) -> None:
        """Write the cleaned and enriched sales, register the cleaned views and record their counts."""
        tables = replace(
            self._clean,
            transactions=self.transactions.replace(self._clean.transactions),
        )
        self.sales.replace(weighted_sales(tables, REPORT_LABELS))
        self.register_views()
        self.counts.replace(sanity_counts(self.spark))

    def register_views(self) -> None:
        """Register the cleaned relations as temp views. Unlike tables, these do not survive a session restart."""
        publish_clean_model(replace(self._clean, transactions=self.transactions.read()))

    def register_model(self) -> None:
        """Register the stored model as the ``product_elasticity`` temp view."""
        publish_views({"product_elasticity": self.model.read()})

    def estimate(self) -> None:
        """Estimate and write the elasticity model."""
        materialize_elasticity(self.sales.read(), self.model.path, self.settings)

    def report(self) -> None:
        """Write the five business reports and the list of the most price-sensitive products."""
        deliver_reports(self.sales.read(), self._clean.competitors, self.report_folder)
        self.sensitive.replace(
            most_price_sensitive(self.model.read(), settings=self.settings)
        )

    def recommend(self) -> None:
        """Write each product's recommended price along with the signals used to derive it."""
        market = market_range(self._clean.competitors)
        signals = pricing_signals(
            self.sales.read(),
            self.model.read(),
            self._clean.products,
            market,
            self.settings,
        )
        self.priced.replace(apply_price_rule(signals, self.settings))

    def export(self) -> None:
        """Write the ranked recommendations as CSV."""
        export_recommendations(self.priced.read(), self.export_folder)

    def profile(self) -> None:
        """Write a profile of the export as a sanity check."""
        self.summary.replace(
            profile_recommendations(
                read_recommendations(self.spark, self.export_folder)
            )
        )

    @cached_property
    def _clean(self) -> CleanTables:
        return clean_tables(self.raw.tables(), self.settings)


def _resolve_journal_folder(
    spark: SparkSession, output: str, last_stage: str, resume: bool
) -> str:
    """Return the stage marker folder for the run being resumed, or for a new run."""
    latest_run = max(map(int, files.children(spark, f"{output}/runs")), default=0)
    should_resume = (
        resume
        and latest_run > 0
        and read_stage_statuses(spark, output).get(last_stage) != SUCCEEDED
    )
    return f"{output}/runs/{latest_run if should_resume else latest_run + 1:06d}"
