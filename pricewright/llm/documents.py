"""Document row keys and helpers for joining per-document decisions back to the source rows.

Rows are identified by a composite key of document ID and text hash, so decisions join to the correct rows
even when IDs are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from pricewright.distributed.joins import bloom_anti_join, bloom_semi_join

ROW_KEY = ("doc_id", "text_hash")

# Word delimiters.
WHITESPACE = " \t\n\v\f\r"


def texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` and the given columns, replacing null text with an empty string."""
    return docs.select(
        *_row_key_columns(), coalesce("text", lit("")).alias("text"), *columns
    )


def left_join_to_row_keys(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Select the row key of every row in ``docs`` and left join ``results`` on it."""
    return _left_join_on_row_key(docs.select(*_row_key_columns()), results)


def attach_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Wrap each row of ``docs`` in a ``document`` struct and left join ``decisions`` on the row key.

    ``decisions`` must have at most one row per key. It is read three times, so it should be materialized.
    Rows ruled out by a Bloom filter bypass the join, which avoids shuffling most of the text.
    """
    keyed_docs = docs.select(*_row_key_columns(), struct("*").alias("document"))
    joined = _left_join_on_row_key(
        bloom_semi_join(keyed_docs, decisions, ["doc_id"]),
        decisions.hint("shuffle_hash"),
    )
    return joined.unionByName(
        bloom_anti_join(keyed_docs, decisions, ["doc_id"]), allowMissingColumns=True
    )


def remove(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key is in the materialized ``rejected`` table, preserving all columns."""
    decisions = rejected.select(*ROW_KEY).distinct().withColumn("rejected", lit(True))
    return (
        attach_decisions(docs, decisions).where("rejected IS NULL").select("document.*")
    )


def _row_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _left_join_on_row_key(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnsRenamed({"doc_id": "fact_id", "text_hash": "fact_hash"})
    join_condition = expr("doc_id <=> fact_id AND text_hash = fact_hash")
    return left.join(right, join_condition, "left").drop("fact_id", "fact_hash")
