"""Tests that steps on narrow rows increase task count rather than task size as their input grows."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from pricewright.distributed.tuning import session_settings
from pricewright.models.customers import predict_persona
from pricewright.operators.cleaning import CleanTables, clean_tables
from pricewright.operators.repurchase import estimate_repurchase_curves
from tests.plans import physical_plan, recorded
from tests.support import make_raw_tables


@pytest.fixture
def customer_partitions(spark, monkeypatch) -> Callable:
    """Return a function that reports the partition counts of a step's shuffles on user_id.

    The step runs on 300 purchases with a target of 10 rows per task.
    """
    monkeypatch.setattr("pricewright.distributed.task_size.TASK_ROWS", 10)
    session = spark.newSession()
    purchases_df = session.range(300).selectExpr(
        "string(id % 40) AS user_id",
        "'p' AS product_id",
        "double(5 + id % 3) AS price",
        "1L AS quantity",
        "'web' AS channel",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id)) AS order_ts",
    )
    raw_tables = make_raw_tables(
        session,
        product_metadata=[{"product_id": "p"}],
        consumer_insights=[("1", "saver", None)],
    )

    def get_partition_counts(
        step: Callable[[DataFrame, CleanTables], DataFrame],
    ) -> set[int]:
        original_conf = session.conf.getAll
        with recorded(session, physical_plan) as plans:
            assert step(purchases_df, clean_tables(raw_tables)).collect()
        assert session.conf.getAll == original_conf
        return set(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(user_id#.*, (\d+)\)", "\n".join(plans)
                ),
            )
        )

    return get_partition_counts


def test_overlapping_session_settings_restore_original_config(spark):
    session = spark.newSession()
    key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(key, "7m")
    first_override = session_settings(session, {key: "1m"})
    second_override = session_settings(session, {key: "2m"})
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert session.conf.get(key) == "2m"
    assert session.conf.get(key) == "7m"


def test_repurchase_curve_shuffle_partitions_scale_with_purchase_count(
    customer_partitions,
):
    assert customer_partitions(
        lambda df, tables: estimate_repurchase_curves(df, tables.products)
    ) == {31}


def test_persona_prediction_shuffle_partitions_scale_with_purchase_count(
    customer_partitions,
):
    assert customer_partitions(
        lambda df, tables: predict_persona(df, tables.products, tables.consumers)
    ) == {31}
