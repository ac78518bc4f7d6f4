"""Expose the cleaned relations to Spark SQL as temp views."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.cleaning import CleanTables
from pricewright.operators.sales import master_view

# Maps each published view to the key column used for its distinct-count sanity check.
RELATION_KEYS = {
    "clean_transactions": "order_id",
    "clean_products": "product_id",
    "clean_consumers": "user_id",
    "clean_geography": "order_id",
    "clean_competitor_prices": "competitor_product_id",
    "master_view": "product_id",
}


def publish_clean_model(tables: CleanTables) -> None:
    """Publish the five cleaned tables and the master view under the names in ``RELATION_KEYS``."""
    publish_views(
        {
            "clean_transactions": tables.transactions,
            "clean_products": tables.products,
            "clean_consumers": tables.consumers,
            "clean_geography": tables.geography,
            "clean_competitor_prices": tables.competitors,
            "master_view": master_view(tables),
        }
    )


def publish_views(relations: Mapping[str, DataFrame]) -> None:
    """Register each relation as a temp view, replacing any existing view of the same name."""
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)


def sanity_counts(spark: SparkSession) -> DataFrame:
    """Query each published view by name and count its rows and distinct keys."""
    counts = (
        spark.table(name).selectExpr(
            f"'{name}' AS relation_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
        )
        for name, key in RELATION_KEYS.items()
    )
    return reduce(DataFrame.union, counts)
