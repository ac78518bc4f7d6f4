"""Detection of demand cliffs: prices at which a product's volume drops sharply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.functions import exact
from pricewright.functions.sql import with_columns, literal, named_columns, over
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.settings import DEFAULTS, Settings


def demand_cliffs(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return each group's lowest-priced demand cliff. Groups without a cliff are omitted."""
    return detect_cliffs_from_totals(band_totals(sales, settings, keys), settings, keys)


def detect_cliffs_from_totals(
    totals: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Detect demand cliffs from precomputed ``band_totals``, regardless of how they were maintained."""
    return find_first_demand_cliff(
        filter_volume_drops(compare_adjacent_bands(totals, settings, keys), settings),
        keys,
    )


def build_fixed_width_bands(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return each group's volume by fixed-width price band, with the change from the previous band."""
    return compare_adjacent_bands(band_totals(sales, settings, keys), settings, keys)


def band_totals(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Sum orders and units per band, keyed by its lower bound. Sales are not trimmed, and totals are additive."""
    width = literal(settings.cliff_band_width)
    # Floating-point division is exact at band boundaries only when the width is an integer.
    price = (
        "price"
        if float(settings.cliff_band_width).is_integer()
        else exact.price_to_decimal("price")
    )
    lower_bound = named_columns(
        price_band=exact.double(f"floor({price} / {width}) * {width}")
    )
    band_aggs = named_columns(
        band_orders="sum(weight)", band_qty="sum(quantity * weight)"
    )
    return ensure_weight_columns(sales).groupBy(*keys, *lower_bound).agg(*band_aggs)


def compare_adjacent_bands(
    totals: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Drop sparse bands, then compare each remaining band with the previous one, regardless of the price gap."""
    dense_bands = totals.where(f"band_orders >= {settings.min_cliff_orders}")
    with_previous = with_columns(
        dense_bands, prev_qty=f"lag(band_qty) {over(keys, 'price_band')}"
    )
    return with_columns(
        with_previous, change_pct="100D * (band_qty - prev_qty) / prev_qty"
    )


def filter_volume_drops(bands: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep bands whose volume fell from the previous band by strictly more than ``cliff_drop_pct``."""
    return bands.where(f"change_pct < {literal(-settings.cliff_drop_pct)}")


def find_first_demand_cliff(
    drops: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return the lower bound of each group's lowest-priced drop, with the volumes before and after it."""
    cliff_aggs = named_columns(
        cliff_price="min(price_band)",
        prev_qty="min_by(prev_qty, price_band)",
        band_qty="min_by(band_qty, price_band)",
    )
    return drops.groupBy(*keys).agg(*cliff_aggs)
