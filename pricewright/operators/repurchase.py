"""Time-to-repurchase analysis, covering the purchase frequency that band-based elasticity does not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from pricewright.distributed.joins import lookup_join
from pricewright.distributed.task_size import SMALL_ROW_GROUP_OPTIONS, limit_task_size
from pricewright.functions import exact
from pricewright.functions.sql import (
    CUMULATIVE_FRAME,
    with_columns,
    literal,
    named_columns,
    over,
)
from pricewright.operators.price_levels import (
    aggregate_price_levels,
    price_quantile_expr,
)
from pricewright.operators.sales import PRODUCT_KEYS, join_products
from pricewright.sources.scratch import stage

_CURVE_KEYS = ("category", "price_kind")


def estimate_repurchase_curves(
    transactions: DataFrame, products: DataFrame, min_discount: float = 0.1
) -> DataFrame:
    """Estimate Kaplan-Meier curves of weeks to repurchase per category, after discounted and regular purchases.

    Each dated purchase by a known customer starts an interval, which ends at their next purchase in the
    category on a later day, or is right-censored at the end of the data. A purchase is ``discounted`` if its
    price is at least ``min_discount`` below the product's median. Each curve has one row per week with a
    repurchase, giving the intervals ``at_risk``, the ``repurchases`` and the cumulative ``returned_share``.
    """
    valid_transactions = join_products(
        transactions.where("user_id IS NOT NULL AND order_ts IS NOT NULL"), products
    )
    purchases = valid_transactions.selectExpr(
        "user_id", *PRODUCT_KEYS, "category", "price", "date(order_ts) AS day"
    )
    purchases = stage(purchases, "purchases", SMALL_ROW_GROUP_OPTIONS)
    count_aggs = named_columns(
        waits="sum(waits)", repurchases="sum(if(next_day IS NULL, 0, waits))"
    )
    with limit_task_size(purchases):
        weekly_counts = stage(
            _count_repurchase_intervals(purchases, min_discount)
            .groupBy(*_CURVE_KEYS, "week_no")
            .agg(*count_aggs),
            "weeks",
        )
    events = with_columns(
        weekly_counts,
        at_risk=f"sum(waits) {over(_CURVE_KEYS, 'week_no DESC', frame=CUMULATIVE_FRAME)}",
    ).where("repurchases > 0")
    survival_probability = product(expr("1 - repurchases / at_risk")).over(
        Window.partitionBy(*_CURVE_KEYS).orderBy("week_no")
    )
    return events.select(
        *_CURVE_KEYS,
        "week_no",
        "at_risk",
        "repurchases",
        (1 - survival_probability).alias("returned_share"),
    )


def _count_repurchase_intervals(purchases: DataFrame, min_discount: float) -> DataFrame:
    """Count the intervals starting on each day, pre-aggregating so a window partition has at most one row per day."""
    medians = (
        aggregate_price_levels(purchases)
        .groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(median_price=price_quantile_expr(0.5)))
    )
    is_discounted = f"{exact.price_to_decimal('price')} <= {exact.price_to_decimal('median_price')} * (1 - {literal(min_discount)})"
    count_aggs = named_columns(
        discounted=f"count_if({is_discounted})",
        regular=f"count(*) - count_if({is_discounted})",
    )
    daily_counts = (
        lookup_join(purchases, stage(medians, "medians"), PRODUCT_KEYS)
        .groupBy("user_id", "category", "day")
        .agg(*count_aggs)
    )
    daily_counts = with_columns(
        daily_counts, next_day=f"lead(day) {over(['user_id', 'category'], 'day')}"
    )
    return daily_counts.withColumn(
        "last_day", purchases.selectExpr("max(day)").scalar()
    ).selectExpr(
        "category",
        "next_day",
        "int((datediff(coalesce(next_day, last_day), day) + 6) div 7) AS week_no",
        "stack(2, 'discounted', discounted, 'regular', regular) AS (price_kind, waits)",
    )
