"""Spark session setup tuned for this library. Any other Spark 4 session produces the same results."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

BASE_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One pricing run generates more classes than the default codegen cache holds (100). Omitting the
    # codegen stage ID from class names lets later jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# On a cluster, broadcast lookup tables to avoid shuffling the sales, and use RocksDB because
# streaming state may exceed executor heap memory.
CLUSTER_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# In local mode, files are small, tasks are short, and throughput matters more than GC pause times.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:InitialRAMPercentage=12 -Xmn1g "
        "-XX:MetaspaceSize=512m -XX:+UseTransparentHugePages"
    ),
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``conf`` overriding the library defaults.

    Leave ``master`` unset under ``spark-submit`` so that submitted settings also override the defaults.
    """
    default_conf = {
        **BASE_SPARK_CONF,
        **(LOCAL_SPARK_CONF if master and is_local(master) else CLUSTER_SPARK_CONF),
    }
    builder = SparkSession.builder.appName("pricewright")
    if master:
        builder = builder.master(master)
    else:
        SparkContext._ensure_initialized()
        submitted_conf = SparkConf()
        default_conf = {
            key: value
            for key, value in default_conf.items()
            if not submitted_conf.contains(key)
        }
    return builder.config(map={**default_conf, **(conf or {})}).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether ``master`` specifies local mode, where all tasks run in a single process."""
    return master.partition("[")[0] == "local"
