"""Task sizing that keeps per-task memory constant as a table of narrow rows grows."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from pricewright.distributed.joins import get_shuffle_partitions
from pricewright.distributed.tuning import session_settings

TASK_ROWS = 250_000
TASK_BYTES = 4 << 20

# Tasks read whole row groups, so small read tasks require a table written with small row groups.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": TASK_BYTES // 4}


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Limit tasks in the context to about ``TASK_ROWS`` rows of ``df``, staged with ``SMALL_ROW_GROUP_OPTIONS``.

    Spark sizes tasks and detects skew by compressed bytes. Narrow rows are tens of times larger in a sort or
    hash table, so with the defaults a task can grow to gigabytes. Results must be staged inside the context.
    """
    spark = df.sparkSession
    num_partitions = max(get_shuffle_partitions(spark), df.count() // TASK_ROWS + 1)
    settings = {
        **SMALL_ROW_GROUP_OPTIONS,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 16,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    return session_settings(spark, settings)
