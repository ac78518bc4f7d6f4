"""Tests for batch job recovery, idempotent reruns and the CLI, using synthetic CSV data."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pricewright import run_pipeline, update_workspace
from pricewright.cli import main
from pricewright.plans.full_run import PricingRun, StageFailedError, read_stage_statuses
from pricewright.plans.loading import RawStore
from pricewright.plans.model_refresh import RefreshableModel, diff_models
from pricewright.plans.order_ledger import OrderLedger, merge_quarterly_batches
from pricewright.plans.price_list import PriceList
from pricewright.sources.schemas import RECEIVED_TRANSACTIONS_SCHEMA, to_ddl
from pricewright.sources.store import Table
from tests.support import (
    assert_same_rows,
    frame,
    collect_as_dict,
    make_raw_tables,
    collect_rows,
)


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "transactions.csv").write_text(
        "order_id,product_id,price,quantity\no1,p,50,2\no2,p,oops,1\n"
    )
    (folder / "product_metadata.csv").write_text("product_id,category\np,Bars\n")
    return folder


def count_commits(folder) -> int:
    return len(list(folder.glob("commit=*")))


def test_failed_run_resumes_after_last_successful_stage(
    spark, delivery, tmp_path, monkeypatch
):
    output = tmp_path / "output"

    def report(self):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="report failed: disk full"
    ):
        patch.setattr(PricingRun, "report", report)
        run_pipeline(spark, str(delivery), str(output))
    completed_stages = dict.fromkeys(["load", "publish", "estimate"], "succeeded")
    assert read_stage_statuses(spark, str(output)) == {
        **completed_stages,
        "report": "failed",
    }

    new_session = spark.newSession()
    result = run_pipeline(new_session, str(delivery), str(output), resume=True)
    assert collect_rows(result, "product_id", "current_units", "recommended_price") == [
        ("p", 2, 55)
    ]
    assert list(read_stage_statuses(spark, str(output)).values()) == ["succeeded"] * 7
    assert (
        count_commits(output / "raw" / "raw_transactions")
        == count_commits(output / "reports" / "persona_spend")
        == 1
    )
    assert (
        new_session.table("master_view").count() == 1
        and new_session.table("product_elasticity").isEmpty()
    )


def test_duplicate_product_fails_run_until_input_is_corrected(
    spark, delivery, tmp_path
):
    output = tmp_path / "output"
    (delivery / "product_metadata.csv").write_text("product_id\np\np\n")
    with pytest.raises(StageFailedError, match="repeats in the catalogue"):
        run_pipeline(spark, str(delivery), str(output))
    assert not (output / "recommendations").exists()

    (delivery / "product_metadata.csv").write_text("product_id\np\n")
    assert collect_rows(
        run_pipeline(spark, str(delivery), str(output)), "product_id", "current_units"
    ) == [("p", 2)]


def test_late_arriving_rows_are_merged_by_earliest_timestamp(spark, tmp_path):
    def make_row(order_id, day, price, received_month):
        time_fields = {
            "ts": datetime(2025, 1, day),
            "received_on": date(2025, received_month, 9),
        }
        return {"order_id": order_id, "price": price, "quantity": 1, **time_fields}

    q1_rows = [
        make_row("kept", 5, 10, 1),
        make_row("amended", 5, 20, 1),
        make_row(None, 5, 40, 1),
        make_row("refund", 5, -1, 1),
    ]
    q2_rows = [
        make_row("kept", 6, 99, 4),
        make_row("amended", 4, 21, 4),
        make_row(None, 4, 0, 4),
        make_row("refund", 6, 80, 4),
    ]
    q4_rows = [make_row("kept", 5, 10, 10), make_row("refund", 4, 160, 10)]
    for received in (
        q1_rows + q2_rows,
        q1_rows + q2_rows + q4_rows,
        q1_rows + q2_rows + q4_rows,
    ):
        ledger = OrderLedger(spark, f"{tmp_path}/orders")
        log = Table(spark, f"{tmp_path}/log")
        report = merge_quarterly_batches(
            frame(spark, to_ddl(RECEIVED_TRANSACTIONS_SCHEMA), received), ledger, log
        )
    assert sorted(collect_rows(report)) == [
        (date(2025, 1, 1), 3, 0, 0, 3, 70),
        (date(2025, 4, 1), 0, 1, 1, 2, 31),
        (date(2025, 10, 1), 1, 0, 0, 3, 191),
    ]
    assert collect_as_dict(ledger.sales(), "order_id", "price") == {
        "kept": 10,
        "amended": 21,
        "refund": 160,
    }
    assert count_commits(tmp_path / "orders") == 3


def test_quarter_with_new_rows_is_remerged_even_after_failure(
    spark, tmp_path, monkeypatch
):
    def merge_months(*months: int):
        rows = [
            {
                "order_id": str(m),
                "price": m,
                "quantity": 1,
                "received_on": date(2025, m, 9),
            }
            for m in months
        ]
        return merge_quarterly_batches(
            frame(spark, to_ddl(RECEIVED_TRANSACTIONS_SCHEMA), rows), ledger, log
        )

    ledger = OrderLedger(spark, f"{tmp_path}/orders")
    log = Table(spark, f"{tmp_path}/log")
    merge_months(1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(log, "append", lambda rows, version: 1 / 0)
        merge_months(1, 2)
    assert sorted(collect_rows(merge_months(1, 2, 3, 4))) == [
        (date(2025, 1, 1), 3, 0, 0, 3, 6),
        (date(2025, 4, 1), 1, 0, 0, 4, 10),
    ]
    assert collect_as_dict(ledger.sales(), "order_id", "price") == {
        "1": 1,
        "2": 2,
        "3": 3,
        "4": 4,
    }


def test_workspace_resumes_across_sessions_and_after_failure(
    spark, tmp_path, monkeypatch
):
    delivery = tmp_path / "delivery"
    output = tmp_path / "workspace"
    delivery.mkdir()
    sizes = {"idle": 18, "short": 17}
    sales = [
        f"{product}{n},u{product}{n},{product},{10 + n},1"
        for product, size in sizes.items()
        for n in range(size)
    ]
    (delivery / "transactions.csv").write_text(
        "\n".join(["order_id,user_id,product_id,price,quantity", *sales])
    )
    (delivery / "product_metadata.csv").write_text("product_id\nidle\nshort\n")

    def run_update(day: int) -> list[tuple]:
        changes = update_workspace(
            spark.newSession(),
            str(delivery),
            str(output),
            received_on=date(2025, 1, day),
        )
        return sorted(
            collect_rows(changes, "product_id", "change_type", "sensitivity_rank")
        )

    def get_mtimes(pattern: str = "*") -> dict:
        return {path: path.stat().st_mtime_ns for path in output.rglob(pattern)}

    assert run_update(1) == [("idle", "inserted", 1), ("short", "inserted", None)]
    export_mtimes = get_mtimes("*.csv")
    # The duplicate profile fans out one sale, so its product reaches the 18 sales required for an estimate.
    (delivery / "consumer_insights.csv").write_text("user_id\nushort0\nushort0\n")
    with monkeypatch.context() as patch, pytest.raises(StageFailedError):
        patch.setattr("pricewright.plans.full_run.deliver_reports", lambda *args: 1 / 0)
        run_update(2)
    assert get_mtimes("*.csv") == export_mtimes

    changes, all_mtimes = run_update(3), get_mtimes()
    assert changes == [("idle", "unchanged", 1), ("short", "updated", 2)]
    assert run_update(4) == changes and get_mtimes() == all_mtimes
    refreshed_df = RefreshableModel(spark, f"{output}/refreshable_model").table.upserts(
        1
    )
    assert collect_rows(refreshed_df, "product_id") == [("short",)]
    received_dates = collect_as_dict(
        RawStore(spark, f"{output}/raw").ledger(), "file_name", "received_on"
    )
    assert (
        received_dates["transactions.csv"].day,
        received_dates["consumer_insights.csv"].day,
    ) == (1, 2)


def test_refresh_recomputes_only_products_with_changed_sales(spark, tmp_path):
    def make_sale(order_id, product, price, day):
        return {
            "order_id": order_id,
            "product_id": product,
            "price": price,
            "quantity": 1,
            "ts": datetime(2025, 1, day),
        }

    sizes = {"loses": 18, "gains": 17, "idle": 18}
    catalogue = [{"product_id": product} for product in sizes]
    history = [
        make_sale(f"{product}{n}", product, 10 + n, day=2)
        for product, size in sizes.items()
        for n in range(size)
    ]
    correction = make_raw_tables(
        spark,
        raw_transactions=[make_sale("loses0", "gains", 50, day=1)],
        product_metadata=catalogue,
    )

    model = RefreshableModel(spark, str(tmp_path))
    old_df = model.refresh(
        make_raw_tables(spark, raw_transactions=history, product_metadata=catalogue),
        version=0,
    )
    new_df = model.refresh(correction, version=1)
    changes = collect_as_dict(diff_models(old_df, new_df), "product_id", "change_type")
    assert changes == {"loses": "deleted", "gains": "inserted", "idle": "unchanged"}
    assert collect_rows(model.table.upserts(1), "product_id") == [("gains",)]
    for version in (1, 2):
        assert_same_rows(
            collect_rows(model.refresh(correction, version)), collect_rows(new_df)
        )


def test_price_list_adds_versions_only_for_changes_and_gaps(spark, tmp_path):
    jan, feb, mar = (date(2025, month, 1) for month in (1, 2, 3))
    runs = [
        (jan, {"steady": 1, "moving": 1, "pausing": 1}),
        (feb, {"steady": 1, "moving": 2}),
        (feb, {"steady": 1, "moving": 2}),
        (mar, {"steady": 1, "moving": 2, "pausing": 1}),
    ]
    price_list = PriceList(spark, str(tmp_path))
    for run_date, prices in runs:
        recommendations = frame(
            spark, "product_id string, recommended_price double", prices.items()
        )
        price_list.merge_run(
            recommendations.selectExpr("*", "'MAINTAIN' AS action"), run_date
        )
    assert sorted(collect_rows(price_list.read().drop("action"))) == [
        ("moving", jan, feb, 1),
        ("moving", feb, None, 2),
        ("pausing", jan, feb, 1),
        ("pausing", mar, None, 1),
        ("steady", jan, None, 1),
    ]


def test_cli_subcommands_run_end_to_end(
    spark, delivery, tmp_path, data_root, capsys, monkeypatch
):
    monkeypatch.setattr("pricewright.cli.build_session", lambda master: spark)
    tables, model, export, settings = (
        str(tmp_path / name) for name in ("tables", "model", "export", "settings.json")
    )
    (tmp_path / "settings.json").write_text('{"base_pp": [14, 6, 0, -6]}')
    expected_outputs = {
        ("load", str(delivery), tables): "raw_transactions",
        ("estimate", tables, model): "estimation_confidence",
        (
            "recommend",
            tables,
            export,
            "--model",
            model,
            "--settings",
            settings,
        ): "|57.0",
        ("profile", export): "RAISE PRICE",
        ("sql", tables, "SELECT category, revenue FROM master_view"): "|Bars    |100.0",
        ("query", "category_performance", tables): "|Bars    |1 ",
        ("query", "guarded_prices", tables, "--settings", settings): "|57.0",
        (
            "query",
            "merge_transaction_batches",
            tables,
            "--output",
            str(tmp_path / "kept"),
        ): "|100.0",
        (
            "query",
            "market_benchmarks",
            f"{data_root}/sf0.001",
            "--save",
            str(tmp_path / "market"),
        ): "lower_quartile",
    }
    for command, expected in expected_outputs.items():
        main(command)
        assert expected in capsys.readouterr().out
    assert collect_rows(
        OrderLedger(spark.newSession(), f"{tmp_path}/kept/orders").sales(), "order_id"
    ) == [("o1",)]


def test_loading_empty_directory_does_not_overwrite_tables(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("pricewright.cli.build_session", lambda master: spark)
    with pytest.raises(SystemExit):
        main(["load", str(tmp_path), str(tmp_path / "tables")])
    assert (
        "No CSV files" in capsys.readouterr().err and not (tmp_path / "tables").exists()
    )
