"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans.loading import RawStore
from pricewright.sources.csv_files import number_lines, stream_delivery
from pricewright.streaming.job import StreamJob


class LineIngestStream(StreamJob):
    """Ingest a stream of numbered CSV lines. The result is the ledger's per-file counts.

    Each file must arrive within a single micro-batch. The store tracks files by name, not by batch, so it
    may already contain files from a batch load or another stream.
    """

    def __init__(self, lines: DataFrame, folder: str) -> None:
        super().__init__(lines, folder)
        self.store = RawStore(self.spark, folder)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        self.store.append(batch)

    def result(self) -> DataFrame:
        return self.store.ledger().drop("received_on")


class FileIngestStream(LineIngestStream):
    """Ingest each CSV file from a landing folder exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(stream_delivery(spark, landing, files_per_batch), folder)
        self.landing = landing

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        super().apply_batch(number_lines(batch, self.landing), version)
