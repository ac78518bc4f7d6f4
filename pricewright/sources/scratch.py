"""Intermediate tables staged in the cluster's shared checkpoint directory.

A materialized result can be read by several jobs without recomputation, survives executor loss, and
gives the optimiser accurate size statistics.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pricewright.session import is_local
from pricewright.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_lock = threading.Lock()


def stage(
    rows: DataFrame,
    label: str = "stage",
    options: Mapping[str, str | int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet and return a DataFrame that reads it back.

    ``options`` are passed to the Parquet writer, and ``by`` lists the string columns to partition by.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.options(**(options or {})).partitionBy(*by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_result(
    spark: SparkSession,
    build_fn: Callable[[], DataFrame],
    label: str,
    options: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Stage the result of ``build_fn`` and delete any intermediate tables it staged."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        df = build_fn()
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_size_stats(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` if its estimated size exceeds the broadcast threshold, so Spark sees its actual size.

    The optimiser estimates a filtered or aggregated table at about the size of its input, and corrects
    this only after shuffling the other side of the join. Staging lets it broadcast a small result up front.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return stage(rows, label) if 0 <= broadcast_threshold < estimated_bytes else rows


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    folder = _scope.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. DataFrames that depend on it must not be used afterwards."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes, instead of waiting for garbage collection.

    Intended for a sequence of large steps whose results are all staged and whose shuffles are never reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        root = _get_checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, root)
        return _application_folders[cache_key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricewright-"))
    return sc.getCheckpointDir()
