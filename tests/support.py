"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.queries.definitions import build_sql_definition
from pricewright.sources.schemas import FEED_SCHEMAS, to_ddl
from pricewright.sources.tables import RawTables

SALES_SCHEMA = (
    "order_id string, user_id string, product_id string, category string, pack_size string, price double, "
    "quantity bigint, revenue double, order_ts timestamp_ntz, channel string, persona string, tier_rank int"
)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def feed(
    spark: SparkSession, name: str, rows: Iterable[tuple | dict] = ()
) -> DataFrame:
    return frame(spark, to_ddl(FEED_SCHEMAS[name]), rows)


def make_raw_tables(spark: SparkSession, **rows: Iterable[tuple | dict]) -> RawTables:
    """Build the five raw tables. Each is empty unless rows are passed for it."""
    return RawTables(
        **{name: feed(spark, name, rows.get(name, ())) for name in FEED_SCHEMAS}
    )


def make_sales_df(
    spark: SparkSession, **products: Sequence[tuple[float, int]]
) -> DataFrame:
    """Build master sales rows from each product's (price, quantity) pairs. Order IDs increase in input order."""
    rows = [
        {
            "order_id": f"{product_id}-{i:07d}",
            "product_id": product_id,
            "category": "Bars",
            "price": price,
            "quantity": quantity,
            "revenue": round(price * quantity, 2),
        }
        for product_id, sales in products.items()
        for i, (price, quantity) in enumerate(sales)
    ]
    return frame(spark, SALES_SCHEMA, rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    pairs = collect_rows(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for name in (*FEED_SCHEMAS, "csv_lines"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def fetch_sql_rows(
    connection: duckdb.DuckDBPyConnection, name: str, columns: str = "*"
) -> list[tuple]:
    return connection.execute(
        f"SELECT {columns} FROM ({build_sql_definition(name)})"
    ).fetchall()


def load_accepted_records(connection: duckdb.DuckDBPyConnection) -> None:
    """Replace the raw table views with the records accepted from ``csv_lines``."""
    connection.execute(
        f"CREATE TABLE accepted AS {build_sql_definition('accepted_csv_records')}"
    )
    for name, schema in FEED_SCHEMAS.items():
        query = f"SELECT {', '.join(schema)} FROM accepted WHERE feed = '{name}'"
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS {query}")


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, name: str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the named reference SQL query."""
    expected = connection.execute(build_sql_definition(name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Allow float summation error far below a cent."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-8) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-numeric values first, so that summation error cannot change the order."""
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    return non_numeric, [
        f"{value + 0.0:+024.6f}" for value in row if isinstance(value, float | int)
    ]
