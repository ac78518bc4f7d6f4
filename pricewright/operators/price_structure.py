"""Discount leakage and price consistency across channels and pack sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions import exact
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.price_levels import (
    aggregate_price_levels,
    price_quantile_expr,
)
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.operators.trends import add_period_start


def compute_discount_leakage(
    sales: DataFrame, list_quantile: float = 0.75, max_price_ratio: float = 4
) -> DataFrame:
    """Compute revenue at list prices and the amount lost to discounts, per category and channel.

    A product's list price is the ``list_quantile`` of its prices paid that month across all channels.
    Prices that differ from it by more than a factor of ``max_price_ratio`` are treated as data entry errors:
    those sales are counted in ``suspect_rows`` and excluded from the amounts. Scans sales twice.
    """
    month_keys = [*PRODUCT_KEYS, "month_start"]
    dated_sales = add_period_start(sales, "month")
    list_prices = (
        aggregate_price_levels(dated_sales, month_keys)
        .groupBy(*month_keys)
        .agg(*named_columns(list_price=price_quantile_expr(list_quantile)))
    )
    with_list_prices = with_columns(
        lookup_join(dated_sales, list_prices, month_keys),
        counted=f"if(price <= list_price * {max_price_ratio} AND list_price <= price * {max_price_ratio}, weight, 0)",
        at_list=exact.line_amount("list_price", "quantity"),
    )
    waterfall_aggs = named_columns(
        sale_rows="sum(weight)",
        suspect_rows="sum(weight - counted)",
        list_revenue=exact.total("at_list", "counted"),
        discounts=exact.total("greatest(at_list - revenue, 0)", "counted"),
        surcharges=exact.total("greatest(revenue - at_list, 0)", "counted"),
        revenue=exact.total("revenue", "counted"),
    )
    totals = with_list_prices.groupBy("category", "channel").agg(*waterfall_aggs)
    return with_columns(totals, price_realisation="try_divide(revenue, list_revenue)")


def build_pack_price_ladder(sales: DataFrame) -> DataFrame:
    """Compute unit price by category and pack count, flagging packs that cost more per unit than the next smaller one.

    The pack count is the leading number in the pack size, or 1 for ``Single``; products without a count
    are excluded. ``item_price`` is the mean of the products' median unit prices.
    """
    group_keys = [*PRODUCT_KEYS, "category", "pack_size"]
    medians = (
        aggregate_price_levels(sales, group_keys)
        .groupBy(*group_keys)
        .agg(*named_columns(price=price_quantile_expr(0.5)))
    )
    pack_count = "if(lower(pack_size) = 'single', 1, try_cast(regexp_extract(pack_size, '^[0-9]+', 0) AS BIGINT))"
    unit_prices = (
        with_columns(medians, pack_count=pack_count)
        .where("pack_count > 0")
        .groupBy("category", "pack_count")
        .agg(
            *named_columns(
                products="count(*)",
                item_price=f"round({exact.mean_price('price')} / pack_count, 9)",
            )
        )
    )
    price_ladder = (
        OrderedGroups.of(unit_prices, ["category"], ["pack_count"])
        .previous(smaller_item_price="item_price")
        .frame()
    )
    return with_columns(
        price_ladder, inverted="(item_price > smaller_item_price) IS TRUE"
    )
