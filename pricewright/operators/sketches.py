"""Approximate percentiles and distinct counts from mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.functions import exact
from pricewright.functions.periods import period_start
from pricewright.functions.sql import with_columns, case_when, named_columns
from pricewright.operators.cleaning import filter_valid_observations
from pricewright.operators.market import SKU
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.operators.trends import add_period_start


def estimate_price_bounds(
    sales: DataFrame, accuracy: int = 1000, num_quantiles: int = 100
) -> DataFrame:
    """Estimate each product's 5th, 50th and 95th price percentiles.

    The rank error is at most ``1 / accuracy + 0.5 / num_quantiles``. ``percentile_approx`` does not support
    weights, so a sale goes into one sketch per set bit of its weight. Each sketch yields ``num_quantiles``
    evenly spaced quantiles, which are weighted and merged.
    """
    weight_bits = with_columns(
        ensure_weight_columns(sales),
        digit="explode(sequence(0, length(bin(weight)) - 1))",
    )
    levels = ", ".join(
        f"{(index + 0.5) / num_quantiles}D" for index in range(num_quantiles)
    )
    sketch_aggs = named_columns(
        mass="shiftleft(count(*), digit)",
        prices=f"percentile_approx(price, array({levels}), {accuracy})",
    )
    sketches = (
        weight_bits.where("bit_get(weight, digit) = 1")
        .groupBy(*PRODUCT_KEYS, "digit")
        .agg(*sketch_aggs)
    )
    sorted_quantiles = "sort_array(flatten(collect_list(transform(prices, price -> struct(price, mass)))))"
    merged = sketches.groupBy(*PRODUCT_KEYS).agg(
        *named_columns(sale_rows="sum(mass)", ladder=sorted_quantiles)
    )

    def percentile_expr(level: float) -> str:
        next_state = "named_struct('price', rung.price, 'mass', at.mass + rung.mass)"
        merge_lambda = f"(at, rung) -> if(at.mass < {level * num_quantiles}D * sale_rows, {next_state}, at)"
        return f"aggregate(ladder, named_struct('price', 0D, 'mass', 0D), {merge_lambda}).price"

    percentiles = named_columns(
        p5=percentile_expr(0.05), p50=percentile_expr(0.5), p95=percentile_expr(0.95)
    )
    return merged.select(*PRODUCT_KEYS, "sale_rows", *percentiles)


def estimate_market_quartiles(
    observations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the quartiles of the competitor SKUs' mean prices in each month."""
    monthly = (
        filter_valid_observations(observations)
        .where("ts IS NOT NULL")
        .groupBy(SKU, *named_columns(month_start=period_start("ts", "month")))
        .agg(*named_columns(price=exact.mean("price")))
    )
    quartiles = _approx_percentile_exprs(
        "price", accuracy, lower_quartile=0.25, median_price=0.5, upper_quartile=0.75
    )
    return monthly.groupBy("month_start").agg(
        *named_columns(skus="count(*)", **quartiles)
    )


def build_audience_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of customers and orders per category and month.

    The default precision takes 8 KB per sketch and has a standard error of 0.8%.
    """
    sketch_aggs = named_columns(
        sale_rows="sum(weight)",
        customers=f"hll_sketch_agg({_hash_key_expr('user_id')}, {precision})",
        orders=f"hll_sketch_agg({_hash_key_expr('order_id')}, {precision})",
    )
    return (
        add_period_start(sales, "month")
        .groupBy("category", "month_start")
        .agg(*sketch_aggs)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and orders per category and month, per category and in total."""
    estimates = named_columns(
        grain=case_when(
            [("grouping_id() = 0", "month"), ("grouping_id() = 1", "category")], "total"
        ),
        sale_rows="sum(sale_rows)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
    )
    merged = sketches.rollup("category", "month_start").agg(*estimates)
    return merged.selectExpr(
        "grain",
        "category",
        "month_start",
        "sale_rows",
        "approx_customers",
        "approx_orders",
    )


def _approx_percentile_exprs(
    column: str, accuracy: int, **levels: float
) -> dict[str, str]:
    percentiles = f"percentile_approx({column}, array({', '.join(map(str, levels.values()))}), {accuracy})"
    return {name: f"{percentiles}[{index}]" for index, name in enumerate(levels)}


def _hash_key_expr(key: str) -> str:
    """Return SQL that hashes a non-null id. The sketch would otherwise ignore empty strings, which are valid ids."""
    return f"if({key} IS NULL, NULL, xxhash64({key}))"
