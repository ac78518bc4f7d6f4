"""Tests that streaming jobs match their batch results regardless of arrival order or interruptions."""

from __future__ import annotations

import random
import shutil
from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from pricewright import read_tables
from pricewright.cli import main
from pricewright.operators.cleaning import clean_tables
from pricewright.operators.sales import weighted_sales
from pricewright.plans.loading import load_tables, profile_tables
from pricewright.sources.schemas import to_ddl
from pricewright.sources.store import Table
from pricewright.sources.tables import MissingInputError
from pricewright.streaming.alerts import PriceAlertStream
from pricewright.streaming.competitors import CompetitorPriceStream
from pricewright.streaming.ingest import FileIngestStream, LineIngestStream
from pricewright.streaming.job import StreamJob, read_stream
from pricewright.streaming.listing import STREAM_JOBS
from pricewright.streaming.sales import (
    CleanSalesStream,
    DailyRevenueStream,
    DemandCliffStream,
    MasterViewStream,
)
from tests.awkward_tables import SCHEMAS, awkward_tables, write_tables
from tests.plans import recorded, rows_scanned
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_rows,
    connect_duckdb,
)

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark) -> str:
    return write_tables(tmp_path_factory.mktemp("tables"), awkward_tables())


@pytest.fixture(scope="module")
def tables(spark, folder):
    return clean_tables(read_tables(spark, folder))


class StreamReplay:
    """Replay the edge-case tables as randomly ordered batches, restarting the job for each batch."""

    def __init__(self, spark, root: Path, monkeypatch: pytest.MonkeyPatch) -> None:
        self.spark = spark
        self.root = root
        self.monkeypatch = monkeypatch
        self.store = str(root / "store")
        self.rows: dict[str, list[tuple]] = {}

    def stream(self, table_name: str) -> DataFrame:
        rows = awkward_tables()[table_name]
        self.rows[table_name] = random.Random(table_name).sample(rows, len(rows))
        (self.root / table_name).mkdir()
        return read_stream(self.spark, str(self.root / table_name), table_name)

    def run(self, make_job: Callable[[], StreamJob]) -> DataFrame:
        for batch_index in range(NUM_BATCHES):
            for table_name, rows in self.rows.items():
                batch = make_arrow_table(
                    to_ddl(SCHEMAS[table_name]), rows[batch_index::NUM_BATCHES]
                )
                pq.write_table(batch, self.root / table_name / f"{batch_index}.parquet")
            if batch_index == 1:
                self.crash_after_one_write(make_job())
            result_df = make_job().catch_up()
        return result_df

    def crash_after_one_write(self, job: StreamJob) -> None:
        original_write = Table._write
        allowed_writes = iter([True])

        def write_then_crash(table, *args):
            if next(allowed_writes, False):
                original_write(table, *args)
            raise OSError("power cut")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_write", write_then_crash)
            job.catch_up()


@pytest.fixture
def replay(spark, tmp_path, monkeypatch) -> StreamReplay:
    return StreamReplay(spark, tmp_path, monkeypatch)


def test_clean_sales_stream_matches_batch(replay, folder):
    sales_df = replay.stream("raw_transactions")
    result_df = replay.run(lambda: CleanSalesStream(sales_df, replay.store))
    assert_matches_sql(result_df, connect_duckdb(folder), "clean_transactions")


def test_master_view_stream_matches_batch(replay, folder, tables):
    sales_df = replay.stream("raw_transactions")
    geography_df = replay.stream("geography_occasion")
    result_df = replay.run(
        lambda: MasterViewStream(
            sales_df, geography_df, tables.products, tables.consumers, replay.store
        )
    )
    assert_matches_sql(result_df, connect_duckdb(folder), "master_view")


def test_daily_revenue_stream_matches_batch(replay, folder, tables):
    sales_df = replay.stream("raw_transactions")
    result_df = replay.run(
        lambda: DailyRevenueStream(sales_df, tables.products, replay.store)
    )
    assert_matches_sql(result_df, connect_duckdb(folder), "daily_category_revenue")


def test_demand_cliff_stream_matches_batch(replay, folder, tables):
    sales_df = replay.stream("raw_transactions")
    lookups = (tables.products, tables.consumers, tables.geography)
    result_df = replay.run(lambda: DemandCliffStream(sales_df, *lookups, replay.store))
    assert_matches_sql(result_df, connect_duckdb(folder), "demand_cliffs")


def test_competitor_price_stream_matches_batch(replay, folder):
    observations_df = replay.stream("competitor_pricing")
    result_df = replay.run(lambda: CompetitorPriceStream(observations_df, replay.store))
    assert_matches_sql(result_df, connect_duckdb(folder), "latest_competitor_prices")


def test_price_alert_stream_matches_batch(replay, folder, tables):
    sales_df = replay.stream("raw_transactions")
    result_df = replay.run(
        lambda: PriceAlertStream(
            sales_df, weighted_sales(tables), date(2025, 7, 1), replay.store
        )
    )
    assert result_df.count() > 0
    assert_matches_sql(result_df, connect_duckdb(folder), "price_alerts")


def test_line_ingest_stream_matches_batch_load(spark, folder, tmp_path):
    lines = awkward_tables()["csv_lines"]
    (tmp_path / "landing").mkdir()
    for index, file_name in enumerate({line[0] for line in lines}):
        file_lines = make_arrow_table(
            to_ddl(SCHEMAS["csv_lines"]),
            [line for line in lines if line[0] == file_name],
        )
        pq.write_table(file_lines, tmp_path / "landing" / f"{index}.parquet")
    job = LineIngestStream(
        read_stream(spark, f"{tmp_path}/landing", "csv_lines", 6), f"{tmp_path}/store"
    )
    assert_matches_sql(job.catch_up(), connect_duckdb(folder), "file_ledger")
    assert_matches_sql(
        profile_tables(job.store.tables()), connect_duckdb(folder), "load_raw_tables"
    )


def test_files_are_ingested_exactly_once(spark, replay, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "consumer_insights").mkdir(parents=True)
    for name in ("a", "b"):
        # Synthetic file with two identical records, an empty line and a malformed line.
        (landing_dir / "consumer_insights" / f"{name}.csv").write_text(
            'user_id\nu\nu\n\n"broken\n'
        )
        replay.crash_after_one_write(
            FileIngestStream(spark, str(landing_dir), replay.store)
        )
        FileIngestStream(spark, str(landing_dir), replay.store).catch_up()

    job = FileIngestStream(spark, str(landing_dir), replay.store)
    assert sorted(collect_rows(job.catch_up())) == [
        (f"consumer_insights/{name}.csv", 2, 1, 2) for name in ("a", "b")
    ]
    assert collect_rows(job.store.tables().consumer_insights) == [("u", None, None)] * 4
    assert (
        collect_rows(job.store.quarantine(), "line_no", "reason") == [(5, "shape")] * 2
    )


def test_ingest_after_batch_load_does_not_duplicate_files(spark, tmp_path):
    feed_dir = tmp_path / "landing" / "consumer_insights"
    store_path = str(tmp_path / "store")
    feed_dir.mkdir(parents=True)
    (feed_dir / "a.csv").write_text("user_id\na\n")
    load_tables(spark, str(feed_dir.parent), store_path)
    for name in "bc":
        (feed_dir / f"{name}.csv").write_text(f"user_id\n{name}\n")
        job = FileIngestStream(spark, str(feed_dir.parent), store_path)
        job.catch_up()
    assert sorted(collect_rows(job.result())) == [
        (f"consumer_insights/{name}.csv", 1, 0, 1) for name in "abc"
    ]
    assert sorted(collect_rows(job.store.tables().consumer_insights, "user_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_stream_rejects_existing_tables_without_checkpoint(spark, replay, folder):
    job = CleanSalesStream(replay.stream("raw_transactions"), replay.store)
    job.orders.merge(read_tables(spark, folder).raw_transactions, version=0)
    with pytest.raises(MissingInputError, match="no checkpoint"):
        job.start()


def test_rows_scanned_by_small_batch_do_not_grow_with_history(spark, tmp_path):
    def count_scanned_rows(history_size: int) -> int:
        session = spark.newSession()
        landing_dir = f"{tmp_path}/in{history_size}"
        store_path = f"{tmp_path}/store{history_size}"

        def append_orders(start_id: int, end_id: int, day: int) -> None:
            exprs = (
                "string(id) AS order_id",
                "5D AS price",
                "1L AS quantity",
                f"TIMESTAMP_NTZ '2025-01-0{day}' AS ts",
            )
            session.range(start_id, end_id).selectExpr(*exprs).write.mode(
                "append"
            ).parquet(landing_dir)

        append_orders(0, history_size, day=2)
        job = CleanSalesStream(
            read_stream(session, landing_dir, "raw_transactions"), store_path
        )
        job.catch_up()
        # 5,000 duplicates, 5,000 new orders and one correction.
        append_orders(history_size - 5000, history_size + 5000, day=2)
        append_orders(10_000, 10_001, day=1)
        with recorded(session, partial(rows_scanned, folder=store_path)) as row_counts:
            job.catch_up()
        assert job.orders.summary(1).first()[:3] == (5000, 1, 0)
        return sum(row_counts)

    assert 0 < count_scanned_rows(400_000) <= count_scanned_rows(40_000) <= 2000


def test_micro_batches_use_adaptive_query_execution(replay):
    class PlanCheckingStream(CleanSalesStream):
        def apply_batch(self, batch_df, version):
            assert (
                "AdaptiveSparkPlan"
                in batch_df.distinct()._jdf.queryExecution().executedPlan().toString()
            )
            super().apply_batch(batch_df.limit(1), version)

    sales_df = replay.stream("raw_transactions")
    replay.run(lambda: PlanCheckingStream(sales_df, replay.store))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_each_job_runs_from_cli(spark, folder, tmp_path, capsys, monkeypatch, job):
    monkeypatch.setattr("pricewright.cli.build_session", lambda master: spark)
    for table_name in ("raw_transactions", "geography_occasion", "competitor_pricing"):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{folder}/{table_name}.parquet", tmp_path / table_name)
    main(
        [
            "stream",
            job,
            str(tmp_path),
            f"{tmp_path}/store",
            "--tables",
            folder,
            "--since",
            "2025-07-01",
        ]
    )
    header_and_rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(header_and_rows) > 1


def run_and_count_state_rows(job: StreamJob) -> int:
    """Run a job to completion and return the number of rows left in Spark's state store."""
    query = job.start()
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def read_landing_stream(spark, folder: str, root: Path, table_name: str) -> DataFrame:
    (root / table_name).mkdir()
    shutil.copy(f"{folder}/{table_name}.parquet", root / table_name)
    return read_stream(spark, str(root / table_name), table_name)


def test_master_view_keeps_no_rows_in_state_store(spark, folder, tables, tmp_path):
    sales_df, geography_df = (
        read_landing_stream(spark, folder, tmp_path, name)
        for name in ("raw_transactions", "geography_occasion")
    )
    job = MasterViewStream(
        sales_df, geography_df, tables.products, tables.consumers, f"{tmp_path}/store"
    )
    assert run_and_count_state_rows(job) == 0
    assert_matches_sql(job.result(), connect_duckdb(folder), "master_view")


@pytest.mark.parametrize("name", ["demand_cliffs", "daily_category_revenue"])
def test_running_totals_keep_no_rows_in_state_store(
    spark, folder, tables, tmp_path, name
):
    sales_df = read_landing_stream(spark, folder, tmp_path, "raw_transactions")
    store_path = f"{tmp_path}/store"
    if name == "demand_cliffs":
        job = DemandCliffStream(
            sales_df, tables.products, tables.consumers, tables.geography, store_path
        )
    else:
        job = DailyRevenueStream(sales_df, tables.products, store_path)
    assert run_and_count_state_rows(job) == 0
    assert_matches_sql(job.result(), connect_duckdb(folder), name)
