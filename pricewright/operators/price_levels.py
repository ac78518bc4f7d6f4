"""Exact price quantiles and outlier trimming, computed on price levels instead of individual sales.

A price level aggregates a group's sales at one price. Levels are aggregated before the shuffle, so even a
high-volume product has few rows. Groups with too many levels for one task are ranked in slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions.numeric import quantile_rank
from pricewright.functions.sql import named_columns
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.settings import DEFAULTS, Settings


def aggregate_price_levels(
    sales: DataFrame, keys: Sequence[str] = PRODUCT_KEYS, **aggregates: str
) -> DataFrame:
    """Aggregate sales to one row per group and price, including any additional ``aggregates``.

    ``sale_rows`` is the level's sale count, ``last_rank`` is the cumulative sale count in price order, and
    ``group_rows`` is the group's total sale count.
    """
    levels = (
        ensure_weight_columns(sales)
        .groupBy(*keys, "price")
        .agg(*named_columns(sale_rows="sum(weight)", **aggregates))
    )
    by_price = OrderedGroups.of(levels, keys, ["price"])
    return (
        by_price.running_sums(last_rank="sale_rows")
        .totals(group_rows="sale_rows")
        .frame()
    )


def price_quantile_expr(quantile: float) -> str:
    """Build an aggregate expression for a discrete price quantile over a group's price levels."""
    return f"min(price) FILTER (WHERE last_rank >= {quantile_rank('group_rows', quantile)})"


def within_trimming_bounds_expr(settings: Settings = DEFAULTS) -> str:
    """Build a predicate matching price levels between their group's trimming quantiles, inclusive."""
    lower_rank, upper_rank = (
        quantile_rank("group_rows", quantile)
        for quantile in (settings.trim_low, settings.trim_high)
    )
    return f"(last_rank >= {lower_rank} AND last_rank - sale_rows < {upper_rank})"


def trimmed_levels(
    sales: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = PRODUCT_KEYS,
    **aggregates: str,
) -> DataFrame:
    """Return the price levels within the trimming bounds. Unlike ``trim_price_outliers``, this scans sales once."""
    return aggregate_price_levels(sales, keys, **aggregates).where(
        within_trimming_bounds_expr(settings)
    )


def trimming_bounds(settings: Settings = DEFAULTS) -> list[Column]:
    """Build aggregate columns for the trimming quantiles ``p5`` and ``p95`` over a group's price levels."""
    return named_columns(
        p5=price_quantile_expr(settings.trim_low),
        p95=price_quantile_expr(settings.trim_high),
    )


def price_bounds(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Compute each group's inclusive lower and upper trimming bounds as ``p5`` and ``p95``."""
    return (
        aggregate_price_levels(sales, keys)
        .groupBy(*keys)
        .agg(*trimming_bounds(settings))
    )


def trim_price_outliers(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Filter sales to their group's price bounds and add the bounds as columns. Scans sales twice.

    This removes bundle prices and data entry errors, which do not reflect pricing decisions.
    """
    return lookup_join(
        sales,
        price_bounds(sales, settings, keys),
        keys,
        condition="price BETWEEN p5 AND p95",
    )
