"""Skew handling: detect groups that are too large for one task and range-partition them into ordered slices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from pricewright.distributed.joins import lookup_join, get_shuffle_partitions
from pricewright.sources.scratch import stage

# Session config: groups at or below this row count are never split.
MIN_ROWS_SETTING = "spark.pricewright.hotGroupMinRows"
DEFAULT_MIN_ROWS = 50_000

MAX_HOT_GROUPS = 100_000
SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class HotGroups:
    """The groups of a table that are too large for one task, and the number of slices to split them into.

    Each contains more than ``1 / MAX_HOT_GROUPS`` of the rows, so there are fewer than ``MAX_HOT_GROUPS``.
    This bound makes ``groups`` safe to collect and broadcast.
    """

    keys: Sequence[str]
    groups: DataFrame
    slices: int

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return lookup_join(df, broadcast(self.groups), self.keys, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return lookup_join(df, broadcast(self.groups), self.keys, "left_anti")

    def sliced(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the hot rows with a one-based ``SLICE_COLUMN`` that is non-decreasing in ``order_by``.

        The result is staged because Spark would choose different range boundaries on each evaluation.
        """
        partition_cols = [expr(expression) for expression in (*self.keys, *order_by)]
        partitioned = self.inside(df).repartitionByRange(self.slices, *partition_cols)
        return stage(
            partitioned.selectExpr("*", f"spark_partition_id() + 1 AS {SLICE_COLUMN}"),
            "slices",
        )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Return the groups larger than a quarter of an average shuffle partition, or None if there are none.

    This scans the key columns once or twice, so pass a stored or staged table. Counting every key
    could shuffle as many rows as the table has, so rows are first counted per hash bucket, and then
    per key only in buckets that exceed the threshold.
    """
    spark = df.sparkSession
    max_groups = min(4 * get_shuffle_partitions(spark), MAX_HOT_GROUPS)
    bucketed = df.selectExpr(
        *keys, f"pmod(xxhash64({', '.join(keys)}), {4 * max_groups}) AS _bucket"
    )
    bucket_counts = bucketed.groupBy("_bucket").count().toArrow()
    row_limit = max(
        get_hot_group_min_rows(spark),
        sum(bucket_counts["count"].to_pylist()) // max_groups + 1,
    )
    hot_buckets = bucket_counts.filter(pc.field("count") > row_limit)
    if not hot_buckets.num_rows:
        return None

    candidates = bucketed.join(
        broadcast(spark.createDataFrame(hot_buckets)), "_bucket", "left_semi"
    )
    hot_keys = (
        candidates.groupBy(*keys)
        .agg(expr("count(*) AS _size"))
        .where(f"_size > {row_limit}")
        .toArrow()
    )
    if not hot_keys.num_rows:
        return None
    groups = spark.createDataFrame(
        hot_keys.drop_columns("_size"), df.select(*keys).schema
    )
    return HotGroups(
        keys, groups, slices=sum(hot_keys["_size"].to_pylist()) // row_limit + 1
    )


def skewed_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    hint: str | None = None,
    aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join ``facts`` to a lookup that may be heavily skewed on the join key. Null keys never match.

    Spark can split only the left side of a skewed left join. A hot lookup key is guaranteed to match,
    so its rows use an inner join, which can be split on both sides. That join is hinted as sort-merge
    to prevent a broadcast, because duplicate rows compress so well that their files look small.

    ``aggregate_fn`` aggregates the lookup by the join key and additional columns, reusing the join's shuffle.
    """
    lookup = lookup.where(f"{join_key} IS NOT NULL")
    hot_groups = find_hot_groups(lookup, [join_key])
    left, right = (
        (hot_groups.outside(facts), hot_groups.outside(lookup))
        if hot_groups
        else (facts, lookup)
    )
    right = aggregate_fn(right.repartition(join_key)) if aggregate_fn else right
    joined = left.join(right.hint(hint) if hint else right, join_key, "left")
    if hot_groups is None:
        return joined
    hot_lookup = (
        aggregate_fn(hot_groups.inside(lookup))
        if aggregate_fn
        else hot_groups.inside(lookup)
    )
    return joined.unionByName(
        lookup_join(hot_lookup.hint("merge"), hot_groups.inside(facts), [join_key])
    )


def get_hot_group_min_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split across tasks."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
