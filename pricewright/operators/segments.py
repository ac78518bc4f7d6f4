"""Revenue breakdowns by segment, by product, and by claim or ingredient."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.distributed.task_size import SMALL_ROW_GROUP_OPTIONS, limit_task_size
from pricewright.functions import exact
from pricewright.functions.sql import with_columns, case_when, literal, named_columns
from pricewright.functions.text import tags
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.operators.signals import METRIC_COLUMNS
from pricewright.sources.scratch import stage

CUBE_DIMENSIONS = ("category", "persona", "channel", "tier_rank")


def build_segment_revenue_cube(
    sales: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute exact distinct customers, units, revenue and mean price for every subset of the dimensions.

    ``grouped_by`` names the grouping set, which distinguishes a subtotal from a null label. A plain cube
    would shuffle every sale once per grouping set. Instead, sums are rolled up from the finest grain, and
    each customer is counted once per distinct segment id that they bought in.
    """
    additive_measures = {
        "sale_rows": "sum(weight)",
        "units": "sum(quantity * weight)",
        "revenue_cents": f"sum({exact.cents('revenue')} * weight)",
        "price_total": "sum(price * weight)",
    }
    columns = dict.fromkeys(
        ["user_id", *dimensions, "price", "quantity", "revenue", "weight"]
    )
    staged_sales = stage(
        ensure_weight_columns(sales).select(*columns), "sales", SMALL_ROW_GROUP_OPTIONS
    )

    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    segment_keys = ["grouped_by", *dimensions]
    stack_values = ", ".join(
        ", ".join(
            [
                f"'{','.join(subset)}'",
                *(name if name in subset else "NULL" for name in dimensions),
            ]
        )
        for subset in grouping_sets
    )
    stack_expr = (
        f"stack({len(grouping_sets)}, {stack_values}) AS ({', '.join(segment_keys)})"
    )

    measures = named_columns(
        units="sum(units)",
        revenue=exact.from_cents("sum(revenue_cents)"),
        avg_price="sum(price_total) / sum(sale_rows)",
    )
    with limit_task_size(staged_sales):
        cell_totals = stage(
            staged_sales.groupBy(*dimensions).agg(*named_columns(**additive_measures)),
            "finest-segments",
        )
        cell_expr = f"struct({', '.join(dimensions) or 'true'}) AS _cell"
        expanded = cell_totals.selectExpr(cell_expr, stack_expr, *additive_measures)
        totals = expanded.groupBy(*segment_keys).agg(*measures)
        totals = stage(
            with_columns(totals, _number="monotonically_increasing_id()"), "segments"
        )
        with_segment_id = lookup_join(
            expanded.select("_cell", *segment_keys),
            totals.select(*segment_keys, "_number"),
            segment_keys,
        )
        cell_segments = stage(
            with_segment_id.groupBy("_cell").agg(
                *named_columns(_numbers="collect_list(_number)")
            ),
            "cells",
        )
        customer_counts = _count_customers(
            staged_sales.where("user_id IS NOT NULL").selectExpr("user_id", cell_expr),
            cell_segments,
        )
    return totals.join(customer_counts, "_number", "left").selectExpr(
        *segment_keys,
        "coalesce(customers, 0) AS customers",
        "units",
        "revenue",
        "avg_price",
    )


def _count_customers(purchases: DataFrame, cell_segments: DataFrame) -> DataFrame:
    """Count distinct ``customers`` per segment. Each cell is collected once per customer, regardless of purchase count."""
    segment_ids = named_columns(
        _numbers="array_distinct(flatten(collect_set(_numbers)))"
    )
    by_customer = (
        lookup_join(purchases, cell_segments, ["_cell"])
        .groupBy("user_id")
        .agg(*segment_ids)
    )
    memberships = by_customer.selectExpr("explode(_numbers) AS _number")
    return stage(
        memberships.groupBy("_number").agg(*named_columns(customers="count(*)")),
        "customers",
    )


def classify_revenue_abc(
    metrics: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products by revenue, overall and within their category, and classify them as A, B or C.

    A product is in class A if the products ranked above it account for less than ``a_share`` of total revenue.
    """
    sort_keys = ["-current_revenue", "product_id"]
    products = metrics.selectExpr(
        "product_id",
        "category",
        "current_revenue",
        f"{exact.cents('current_revenue')} AS cents",
    )
    category_ranked = (
        OrderedGroups.of(products, ["category"], sort_keys)
        .running_sums(category_rank="1")
        .frame()
    )
    overall = OrderedGroups.of(category_ranked, [], sort_keys)
    ranked = overall.running_sums(revenue_rank="1", cents_so_far="cents").frame()
    classes = [
        (f"cents_so_far - cents < {literal(a_share)} * all_cents", "A"),
        (f"cents_so_far - cents < {literal(b_share)} * all_cents", "B"),
    ]
    return ranked.withColumn(
        "all_cents", overall.frame().selectExpr("sum(cents)").scalar()
    ).selectExpr(
        "product_id",
        "category",
        "current_revenue",
        "revenue_rank",
        "category_rank",
        "try_divide(double(cents_so_far), all_cents) AS cumulative_share",
        f"{case_when(classes, 'C')} AS abc_class",
    )


def compute_tag_price_premium(metrics: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Aggregate volume, revenue and relative price by claim or ingredient tag.

    ``price_index`` is a product's price divided by the mean for its category and pack size. Requires
    the raw catalogue, where a missing ingredient list has not yet been filled with a placeholder.
    """
    peer_keys = ["category", "pack_size"]
    metrics = stage(
        metrics.selectExpr(*PRODUCT_KEYS, *METRIC_COLUMNS), "current-metrics"
    )
    peer_prices = metrics.groupBy(*peer_keys).agg(
        *named_columns(peer_price=exact.mean_price("current_price"))
    )
    with_price_index = with_columns(
        lookup_join(metrics, peer_prices, peer_keys),
        price_index="try_divide(current_price, peer_price)",
    )
    measures = named_columns(
        products="count(*)",
        units="sum(current_units)",
        revenue=exact.total("current_revenue"),
        price_index="avg(price_index)",
    )
    return (
        with_price_index.join(
            raw_products.select("product_id", "claims", "ingredient_tags"), "product_id"
        )
        .selectExpr(
            "*",
            "stack(2, 'claim', claims, 'ingredient', ingredient_tags) AS (tag_kind, tag_list)",
        )
        .selectExpr("*", f"explode({tags('tag_list')}) AS tag")
        .groupBy("tag_kind", "tag")
        .agg(*measures)
    )
