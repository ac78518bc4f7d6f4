"""Ingest delivered CSV files into typed, persisted tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pricewright.distributed.concurrent import run_concurrently
from pricewright.functions.sql import with_columns, literal, named_columns
from pricewright.sources.csv_files import read_delivery, read_trusted_delivery
from pricewright.sources.csv_records import (
    ACCEPTED,
    select_accepted_records,
    file_ledger,
    select_rejected_records,
    validate_lines,
)
from pricewright.sources.schemas import CSV_LINES_SCHEMA, FEED_SCHEMAS, to_ddl
from pricewright.sources.scratch import scratch_scope, stage
from pricewright.sources.store import DELTA, FULL, Table
from pricewright.sources.tables import RawTables

QUARANTINE, LEDGER = "quarantine", "ledger"

_COLUMNS = [
    (name, column, data_type)
    for name, schema in FEED_SCHEMAS.items()
    for column, data_type in schema.items()
]
_TYPES = sorted({data_type for _, _, data_type in _COLUMNS})


class RawStore:
    """Storage for the five raw tables, a quarantine table of rejected records and a ledger of loaded files.

    The ledger is written last and acts as the commit point for each file. An uncommitted load is superseded
    by the next one, so batch and streaming loads can alternate without losing or duplicating a file.
    Sales and ledger rows get a ``received_on`` date, which defaults to today.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._stored = {
            name: Table(spark, f"{folder}/{name}")
            for name in (*FEED_SCHEMAS, QUARANTINE, LEDGER)
        }

    def replace(self, lines: DataFrame, received_on: date | None = None) -> None:
        """Load CSV lines, overwriting all previously loaded data."""
        with scratch_scope(self.spark):
            self._commit(_route_lines(lines), FULL, received_on)

    def replace_trusted(
        self, feeds: Mapping[str, DataFrame], received_on: date | None = None
    ) -> None:
        """Overwrite all previously loaded data with each feed's typed records, which must include ``file_name``."""
        with scratch_scope(self.spark):
            staged = run_concurrently(
                self.spark, (partial(stage, df, name) for name, df in feeds.items())
            )
            file_names = reduce(
                DataFrame.union, (df.select("file_name") for df in staged)
            )
            agg_exprs = named_columns(
                accepted_rows="count(*)", rejected_rows="0L", skipped_lines="1L"
            )
            outputs = {
                name: df.drop("file_name")
                for name, df in zip(feeds, staged, strict=True)
            }
            outputs[QUARANTINE] = self.spark.createDataFrame(
                [], f"{to_ddl(CSV_LINES_SCHEMA)}, reason string"
            ).limit(0)
            self._commit(
                outputs | {LEDGER: file_names.groupBy("file_name").agg(*agg_exprs)},
                FULL,
                received_on,
            )

    def append(self, lines: DataFrame, received_on: date | None = None) -> None:
        """Append files not yet loaded, writing nothing if there are none. ``lines`` must contain complete files."""
        if self.loads():
            lines = lines.join(
                self.ledger().select("file_name"), "file_name", "left_anti"
            )
            if lines.isEmpty():
                return
        with scratch_scope(self.spark):
            self._commit(_route_lines(lines), DELTA, received_on)

    def loads(self) -> int:
        """Return the number of committed loads. Load versions start at 0."""
        return self._stored[LEDGER].next_version()

    def tables(self) -> RawTables:
        """Read the five raw tables."""
        return RawTables(
            **{
                name: self._stored[name].read().select(*schema)
                for name, schema in FEED_SCHEMAS.items()
            }
        )

    def arrivals(self, version: int) -> RawTables:
        """Return the rows that a single ``append`` added to the five raw tables."""
        return RawTables(
            **{name: self._stored[name].added(version) for name in FEED_SCHEMAS}
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their file, line and rejection reason."""
        return self._stored[QUARANTINE].read()

    def ledger(self) -> DataFrame:
        """Return each loaded file's accepted, rejected and skipped line counts and its received date."""
        return self._stored[LEDGER].read()

    def _commit(
        self, outputs: Mapping[str, DataFrame], kind: str, received_on: date | None
    ) -> None:
        load_date = literal(received_on or date.today())
        version = self.loads()
        tables = {
            **outputs,
            **{
                name: with_columns(outputs[name], received_on=load_date)
                for name in ("raw_transactions", LEDGER)
            },
        }
        writes = {
            name: partial(self._stored[name].write_version, df, version, kind)
            for name, df in tables.items()
        }
        write_ledger = writes.pop(LEDGER)
        run_concurrently(self.spark, writes.values())
        write_ledger()


def load_tables(
    spark: SparkSession, csv_folder: str, store_folder: str, trusted: bool = False
) -> RawTables:
    """Load a folder of CSV files, overwriting previous loads, and return the stored tables.

    Records are validated against strict formats and quarantined if invalid. A ``trusted`` delivery may use
    any common number or timestamp format, but an unparseable record fails the load.
    """
    store = RawStore(spark, store_folder)
    if trusted:
        store.replace_trusted(read_trusted_delivery(spark, csv_folder))
    else:
        store.replace(read_delivery(spark, csv_folder))
    return store.tables()


def profile_tables(tables: RawTables) -> DataFrame:
    """Compute row, null and distinct counts and total string length per column, including for empty tables."""
    unpivoted = reduce(
        DataFrame.union,
        (_unpivot_table(name, getattr(tables, name)) for name in FEED_SCHEMAS),
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        *named_columns(copies="count(*)")
    )
    is_null = " AND ".join(f"as_{data_type} IS NULL" for data_type in _TYPES)
    agg_exprs = named_columns(
        row_count="sum(copies)",
        null_count=f"sum(if({is_null}, copies, 0))",
        distinct_count=f"count_if(NOT ({is_null}))",
        total_length="sum(copies * coalesce(length(as_string), 0))",
    )
    zero_counts = unpivoted.sparkSession.range(
        len(_COLUMNS), numPartitions=1
    ).selectExpr("id AS column_no", "0L AS copies")
    profile = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(*agg_exprs)
    )
    column_metadata = ", ".join(
        f"array({', '.join(map(literal, column))})" for column in _COLUMNS
    )
    return with_columns(
        profile, names=f"array({column_metadata})[column_no]"
    ).selectExpr(
        "names[0] AS table_name",
        "names[1] AS column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "if(names[2] = 'string', total_length, NULL) AS total_length",
    )


def _route_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Validate and split lines by target table. Staging is partitioned so each table scans only its own rows."""
    validated = with_columns(
        validate_lines(lines),
        destination=f"if(status = '{ACCEPTED}', feed, '{QUARANTINE}')",
    )
    validated = stage(validated, "validated-lines", by=["destination"])
    partitions = {
        name: validated.where(f"destination = '{name}'")
        for name in (*FEED_SCHEMAS, QUARANTINE)
    }
    tables = {
        feed: select_accepted_records(partitions[feed], feed).drop(
            "file_name", "line_no"
        )
        for feed in FEED_SCHEMAS
    }
    return {
        **tables,
        QUARANTINE: select_rejected_records(partitions[QUARANTINE]),
        LEDGER: file_ledger(validated),
    }


def _unpivot_table(name: str, table: DataFrame) -> DataFrame:
    """Unpivot a table to one row per value, with its column index and the value in the matching ``as_<type>`` field."""
    stack_rows = [
        ", ".join(
            [
                str(index),
                *(
                    column if data_type == column_type else f"CAST(NULL AS {data_type})"
                    for data_type in _TYPES
                ),
            ]
        )
        for index, (table_name, column, column_type) in enumerate(_COLUMNS)
        if table_name == name
    ]
    fields = ", ".join(f"as_{data_type}" for data_type in _TYPES)
    return table.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_no, {fields})"
    )
