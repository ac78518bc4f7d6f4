"""Base classes for streaming jobs: file source, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.sources import files
from pricewright.sources.schemas import CSV_LINES_SCHEMA, FEED_SCHEMAS, to_ddl
from pricewright.sources.scratch import scratch_path, scratch_scope
from pricewright.sources.tables import MissingInputError

_SCHEMAS = {**FEED_SCHEMAS, "csv_lines": CSV_LINES_SCHEMA}


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(_SCHEMAS[table]))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint in ``folder``.

    Writes are idempotent because every table uses the batch ID as its version. When Spark replays a batch
    after a restart, tables that already committed it skip it and the rest apply it, so no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, source: DataFrame, folder: str) -> None:
        self.spark = source.sparkSession
        self.source = source
        self.folder = folder

    @abstractmethod
    def apply_batch(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.apply_batch(self._received(batch), version)

    def _received(self, batch: DataFrame) -> DataFrame:
        return batch


class CumulativeStreamJob(StreamJob):
    """A streaming job whose tables are built entirely from its own micro-batches."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. Fail if output exists without a checkpoint, as new batches would be skipped as replays."""
        if not files.exists(self.spark, f"{self.folder}/checkpoint"):
            with suppress(FileNotFoundError):
                self.result()
                raise MissingInputError(
                    f"{self.folder} holds results but no checkpoint; start in a new folder"
                )
        return super().start(interval)


class StatefulStreamJob(CumulativeStreamJob):
    """A job over a stateful source in update mode, so each micro-batch contains only changed rows."""

    output_mode = "update"

    def _received(self, batch: DataFrame) -> DataFrame:
        """Materialize the batch exactly once, even on replay, because state only commits once it is fully consumed.

        Reading it back in the job's own session also restores adaptive execution, which stateful streams lack.
        """
        path = scratch_path(self.spark, "batch")
        batch.write.parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path)
