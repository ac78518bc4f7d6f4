"""Skew-resistant joins, and a Bloom filter that prunes a large table before it is shuffled."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from pricewright.functions.sql import literal

# Bloom filter size in 64-bit words: the number per shuffle partition, and the overall cap.
BLOOM_WORDS_PER_PARTITION = 1 << 13
MAX_BLOOM_WORDS = 1 << 22

# Maximum number of values in an IN filter pushed down to a Parquet scan.
MAX_PUSHDOWN_VALUES = 1000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed, to ``lookup`` using null-safe key equality.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation or another join on the same key, just
    before or after, breaks that. Adding a constant join key specific to this join prevents adjacent
    operators from reusing its partitioning. Spark still broadcasts the lookup if it is small
    enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_id = zlib.crc32(repr((facts.columns, lookup.columns)).encode())
    # Express the constant as a function of the key, because the optimiser would remove a literal.
    constant_predicate = " = ".join(
        f"(hash({name}) | -1) & {join_id}" for name in (keys[0], aliases[keys[0]])
    )
    predicates = [
        *(f"{key} <=> {alias}" for key, alias in aliases.items()),
        constant_predicate,
        f"({condition})",
    ]
    return facts.join(
        lookup.withColumnsRenamed(aliases), expr(" AND ".join(predicates)), how
    ).drop(*aliases.values())


def bloom_semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in ``lookup`` or is a false positive, without shuffling ``df``.

    The lookup keys are aggregated into a Bloom filter table whose size is capped regardless of key count,
    so it can always be broadcast. More keys only raise the false positive rate. The keys must have
    the same types on both sides.
    """
    return _join_bloom_filter(df, lookup, keys, "left_semi")


def bloom_anti_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _join_bloom_filter(df, lookup, keys, "left_anti")


def prefilter_scan(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter a stored table to the values in the single-column ``lookup``, possibly with false positives.

    A short list of string values is pushed down to the scan, which skips pages that contain none of them.
    """
    ((column, data_type),) = lookup.dtypes
    values = [value for (value,) in lookup.take(MAX_PUSHDOWN_VALUES + 1)]
    if data_type != "string" or len(values) > MAX_PUSHDOWN_VALUES:
        return bloom_semi_join(df, lookup, [column])
    in_list = ", ".join(literal(value) for value in values if value is not None)
    predicates = [
        f"{column} IN ({in_list})" if in_list else "false",
        f"{column} IS NULL" if None in values else "false",
    ]
    return df.where(" OR ".join(predicates))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _join_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_words = min(
        BLOOM_WORDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_BLOOM_WORDS,
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    bloom = lookup.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        broadcast(bloom),
        expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits"),
        how,
    )
