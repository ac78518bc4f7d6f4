from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pricewright import build_session
from pricewright.distributed.hot_groups import MIN_ROWS_SETTING

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes any step that shifts timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default skew threshold, and with even small groups treated as skewed."""
    if request.param == "split groups":
        spark.conf.set(MIN_ROWS_SETTING, "5")
    yield
    spark.conf.unset(MIN_ROWS_SETTING)


@pytest.fixture
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session with low skew thresholds and auto-broadcast off, so small data gets cluster-scale plans."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session
