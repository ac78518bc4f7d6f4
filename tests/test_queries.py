"""Compare each built-in query with its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from typing import NamedTuple

import duckdb
import pytest

from pricewright.distributed.hot_groups import MIN_ROWS_SETTING
from pricewright.queries.definitions import list_definition_names, build_sql_definition
from pricewright.queries.listing import discover_queries
from pricewright.queries.maintenance import LAST_REFRESH, RUN_DATES
from tests.awkward_tables import awkward_tables, write_tables
from tests.plans import physical_plan, recorded
from tests.support import (
    assert_same_rows,
    load_accepted_records,
    collect_rows,
    fetch_sql_rows,
    connect_duckdb,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_definition_names())
PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
COMPOSITE_QUERIES = ("full_pricing_run", "refresh_elasticity", "price_list_history")

# Maps the allowed Spark and DuckDB result types to a common category. Only integer width may differ between engines.
TYPE_CATEGORIES = {
    **dict.fromkeys(["int", "integer", "bigint", "hugeint"], "integer"),
    **dict.fromkeys(["string", "varchar"], "text"),
    **dict.fromkeys(["timestamp_ntz", "timestamp"], "time"),
    **{name: name for name in ("double", "boolean", "date")},
}


class QueryResult(NamedTuple):
    folder: str
    columns: list[tuple[str, str]]
    rows: list[tuple]
    plan: str


@pytest.fixture(scope="module")
def running(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future[QueryResult]]]:
    """Submit the selected queries to a thread pool up front, because a single small query leaves most cores idle."""
    folders = {
        "sample": f"{data_root}/sf0.001",
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_query(name: str, tables: str) -> QueryResult:
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(MIN_ROWS_SETTING, "10")
        with (
            recorded(session, physical_plan) if tables == "awkward" else nullcontext([])
        ) as plans:
            result = QUERIES[name](session, folders[tables])
            return QueryResult(
                folders[tables], result.dtypes, collect_rows(result), "".join(plans)
            )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running, name, tables) -> QueryResult:
    return running[name, tables].result()


@pytest.fixture
def sql(outcome) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(outcome.folder)


def create_filtered_view(
    connection: duckdb.DuckDBPyConnection, folder: str, table: str, condition: str
) -> None:
    connection.execute(
        f"CREATE OR REPLACE VIEW {table} AS FROM '{folder}/{table}.parquet' WHERE {condition}"
    )


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(name, outcome, sql):
    expected = sql.execute(build_sql_definition(name))
    schema = [
        (column, TYPE_CATEGORIES[data_type]) for column, data_type in outcome.columns
    ]
    assert schema == [
        (column, TYPE_CATEGORIES[str(data_type).lower()])
        for column, data_type, *_ in expected.description
    ]
    assert_same_rows(outcome.rows, expected.fetchall())


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("name", ["full_pricing_run"])
def test_full_run_builds_recommendations_from_accepted_records(outcome, sql):
    load_accepted_records(sql)
    assert_same_rows(
        outcome.rows,
        fetch_sql_rows(sql, "export_recommendations", "* EXCLUDE (impact_rank)"),
    )


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("name", ["refresh_elasticity"])
def test_refreshed_model_matches_full_recompute(outcome, sql):
    new = {row[0]: row for row in fetch_sql_rows(sql, "product_elasticity")}
    create_filtered_view(
        sql, outcome.folder, "raw_transactions", f"received_on < '{LAST_REFRESH}'"
    )
    old = {row[0]: row for row in fetch_sql_rows(sql, "product_elasticity")}

    expected = [
        (*row, None, "inserted") for product, row in new.items() if product not in old
    ]
    for product, row in old.items():
        change_type = (
            "deleted"
            if product not in new
            else "unchanged" if new[product] == row else "updated"
        )
        expected.append(
            (*new.get(product, (product, *[None] * 6)), row[2], change_type)
        )
    assert_same_rows(outcome.rows, expected)


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("name", ["price_list_history"])
def test_price_list_history_matches_sequential_replay(outcome, sql):
    closed, active = [], {}
    for run_date in RUN_DATES:
        create_filtered_view(
            sql, outcome.folder, "raw_transactions", f"received_on < '{run_date}'"
        )
        create_filtered_view(
            sql, outcome.folder, "competitor_pricing", f"ts < '{run_date}'"
        )
        snapshot = {
            row[0]: row[1:]
            for row in fetch_sql_rows(
                sql, "recommend_prices", "product_id, recommended_price, action"
            )
        }
        for product, (start, values) in list(active.items()):
            if snapshot.get(product) != values:
                closed.append((product, start, run_date, *values))
                del active[product]
        active = {
            product: (run_date, new_values) for product, new_values in snapshot.items()
        } | active
    assert_same_rows(
        outcome.rows,
        closed
        + [(key, start, None, *values) for key, (start, values) in active.items()],
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, *COMPOSITE_QUERIES})
)
def test_models_and_sketches_return_no_rows_for_empty_input(outcome):
    assert outcome.rows == []


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_cartesian_product_nested_loop_join_or_row_wise_udf(outcome):
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in outcome.plan
    ]
