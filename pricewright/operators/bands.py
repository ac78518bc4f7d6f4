"""Equal-count price bands, which form the demand curve used to estimate elasticity.

Bands are assigned by rank, ordered by price and then order id. Groups too large for one task are ranked
in slices, which produces identical bands.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricewright.distributed.hot_groups import HotGroups, find_hot_groups
from pricewright.distributed.joins import lookup_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions import exact
from pricewright.functions.numeric import quantile_rank
from pricewright.functions.sql import (
    CUMULATIVE_FRAME,
    FULL_PARTITION_FRAME,
    with_columns,
    named_columns,
    over,
)
from pricewright.operators.price_levels import trimmed_levels
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.settings import DEFAULTS, Settings

SALE_ORDER = ("price", "order_id IS NULL", "order_id")


def assign_equal_count_bands(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Trim each group's sales and split the rest into equal-count bands, with any remainder in the first bands.

    Returns one row per sale and band that its weight spans, with ``price_band``, ``price``, and the
    ``sale_rows`` and ``units`` allocated to that band. ``sales`` is scanned more than once.
    """
    weighted = ensure_weight_columns(sales).selectExpr(
        *keys, "price", "order_id", "quantity", "weight"
    )
    hot_groups = find_hot_groups(weighted, keys)
    ranked = _rank_whole_groups(
        hot_groups.outside(weighted) if hot_groups else weighted, keys, settings
    )
    if hot_groups:
        ranked = ranked.unionByName(_rank_in_slices(weighted, hot_groups, settings))
    banded = _split_into_bands(ranked, settings)
    return banded.selectExpr(
        *keys, "price_band", "price", "sale_rows", "quantity * sale_rows AS units"
    )


def summarize_bands(
    banded: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return the mean price, price range, units and order count of each band that meets ``min_band_orders``."""
    band_aggs = named_columns(
        band_price=exact.mean_price("price", "sale_rows"),
        band_qty="sum(units)",
        band_orders="sum(sale_rows)",
        lowest_price="min(price)",
        highest_price="max(price)",
    )
    return (
        banded.groupBy(*keys, "price_band")
        .agg(*band_aggs)
        .where(f"band_orders >= {settings.min_band_orders}")
    )


def _rank_whole_groups(
    sales: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Add each sale's ``last_rank`` and the trimming bounds ``too_cheap`` (exclusive) and ``last_kept`` (inclusive).

    The bounds are derived from the same ranking, so trimming needs no extra shuffle.
    """
    ranked = with_columns(
        sales,
        last_rank=f"sum(weight) {over(keys, *SALE_ORDER, frame=CUMULATIVE_FRAME)}",
        group_rows=f"sum(weight) {over(keys, *SALE_ORDER, frame=FULL_PARTITION_FRAME)}",
        ends_level=f"lead(price) {over(keys, *SALE_ORDER)} IS DISTINCT FROM price",
    )
    # All sales tied at a bound are retained, so the rank bounds align with price level boundaries.
    low_rank, high_rank = (
        quantile_rank("group_rows", q) for q in (settings.trim_low, settings.trim_high)
    )
    return with_columns(
        ranked,
        too_cheap=f"max(if(ends_level AND last_rank < {low_rank}, last_rank, 0)) {over(keys)}",
        last_kept=f"min(if(ends_level AND last_rank >= {high_rank}, last_rank, NULL)) {over(keys)}",
    ).drop("group_rows", "ends_level")


def _rank_in_slices(
    sales: DataFrame, hot_groups: HotGroups, settings: Settings
) -> DataFrame:
    """Add ranks and trimming bounds for hot groups, which are few enough to broadcast their bounds."""
    sliced = hot_groups.sliced(sales, SALE_ORDER)
    bound_aggs = named_columns(
        too_cheap="min(last_rank - sale_rows)", last_kept="max(last_rank)"
    )
    bounds = (
        trimmed_levels(sliced, settings, hot_groups.keys)
        .groupBy(*hot_groups.keys)
        .agg(*bound_aggs)
    )
    ranked = (
        OrderedGroups.of_slices(sliced, hot_groups, SALE_ORDER)
        .running_sums(last_rank="weight")
        .frame()
    )
    return lookup_join(ranked, broadcast(bounds), hot_groups.keys)


def _split_into_bands(ranked: DataFrame, settings: Settings) -> DataFrame:
    row_count = "(last_kept - too_cheap)"
    with_size = with_columns(
        ranked,
        size=f"{row_count} div {settings.bands}",
        spare=f"{row_count} % {settings.bands}",
    )
    band_ends = {
        f"end_{band}": f"too_cheap + {band} * size + least({band}, spare)"
        for band in range(1, settings.bands)
    }
    with_bounds = with_columns(
        with_size, ranks_before="last_rank - weight", **band_ends
    )

    band_ranges = enumerate(pairwise(["too_cheap", *band_ends, "last_kept"]), start=1)
    stack_args = ", ".join(
        f"{band}, greatest(ranks_before, {start}), least(last_rank, {end})"
        for band, (start, end) in band_ranges
    )
    return (
        with_bounds.selectExpr(
            "*",
            f"stack({settings.bands}, {stack_args}) AS (price_band, piece_start, piece_end)",
        )
        .where("piece_start < piece_end")
        .selectExpr("*", "piece_end - piece_start AS sale_rows")
    )
