"""Temporary session config overrides, scoped to one step of a job."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For each session and config key: the original value, followed by the overrides of active contexts.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_lock = threading.Lock()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings``. The original values are restored even if contexts overlap across threads."""
    token = object()
    try:
        with _lock:
            for key, value in settings.items():
                _conf_overrides.setdefault(
                    (spark, key), {spark: spark.conf.get(key, None)}
                )[token] = str(value)
            for key, value in settings.items():
                spark.conf.set(key, str(value))
        yield
    finally:
        with _lock:
            for key in settings:
                values = _conf_overrides[spark, key]
                del values[token]
                *earlier, latest = values.values()
                if not earlier:
                    del _conf_overrides[spark, key]
                if latest is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, latest)
