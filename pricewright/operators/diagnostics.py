"""Elasticity model diagnostics: coverage, and stability over time and across customer segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions import exact
from pricewright.functions.periods import start_of_day
from pricewright.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_columns,
    over,
)
from pricewright.operators.elasticity import (
    classify_elasticity,
    estimate_elasticity,
    estimate_segment_elasticity,
)
from pricewright.operators.price_levels import trimmed_levels
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.operators.trends import add_period_start
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage


def compute_elasticity_coverage(
    sales: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each catalogue product has no estimate, or whether its estimate is plausible.

    This matters because a product without an estimate is treated as inelastic and gets the largest price increase.
    """
    count_aggs = named_columns(
        sale_rows="max(group_rows)",
        trimmed_rows="sum(sale_rows)",
        trimmed_prices="count(*)",
    )
    count_cols = ("sale_rows", "trimmed_rows", "trimmed_prices", "usable_steps")
    status_cases = [
        ("sale_rows = 0", "unsold"),
        (f"trimmed_rows < {settings.min_trimmed_sales}", "too_few_sales"),
        ("usable_steps = 0", "flat_price"),
        ("elasticity > 0", "positive"),
        (f"elasticity = {literal(-settings.elasticity_limit)}", "clamped"),
    ]
    return (
        products.join(
            trimmed_levels(sales, settings).groupBy(*PRODUCT_KEYS).agg(*count_aggs),
            "product_id",
            "left",
        )
        .join(estimate_elasticity(sales, settings), "product_id", "left")
        .selectExpr(
            "product_id",
            "category",
            *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
            "elasticity",
        )
        .selectExpr("*", f"{case_when(status_cases, 'ok')} AS status")
    )


def backtest_elasticity(
    sales: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on sales before ``cutoff``, then compare projected and actual units per sale from that date on."""
    dated = with_columns(
        sales.where("order_ts IS NOT NULL"),
        is_later=f"order_ts >= {start_of_day(cutoff)}",
    )
    period_keys = [*PRODUCT_KEYS, "is_later"]
    period_means = (
        trimmed_levels(dated, settings, period_keys, units="sum(quantity * weight)")
        .groupBy(*period_keys)
        .agg(
            *named_columns(
                price=exact.mean_price("price", "sale_rows"),
                units="sum(units) / sum(sale_rows)",
            )
        )
    )
    pivot_aggs = named_columns(
        price_before="max(price) FILTER (WHERE NOT is_later)",
        price_after="max(price) FILTER (WHERE is_later)",
        units_before="max(units) FILTER (WHERE NOT is_later)",
        units_after="max(units) FILTER (WHERE is_later)",
    )
    actuals = (
        period_means.groupBy(*PRODUCT_KEYS)
        .agg(*pivot_aggs)
        .where("units_after IS NOT NULL")
    )
    model = estimate_elasticity(dated.where("NOT is_later"), settings).select(
        "product_id", "elasticity"
    )
    projection = "greatest(0, units_before * (1 + elasticity * (price_after / price_before - 1)))"
    return with_columns(
        model.join(actuals, "product_id"),
        projected_units=projection,
        projection_ratio=f"{projection} / units_after",
    )


def compare_segment_elasticity(
    sales: DataFrame, segment: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's elasticity by ``segment`` (e.g. ``persona``) alongside its overall elasticity."""
    by_segment, overall = estimate_segment_elasticity(sales, segment, settings)
    return lookup_join(
        classify_elasticity(by_segment.drop("usable_steps"), settings),
        overall,
        PRODUCT_KEYS,
        "left",
    )


def estimate_rolling_elasticity(
    sales: DataFrame, quarters: int = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's elasticity over the trailing ``quarters``, as of every quarter in which any product sold."""
    dated = add_period_start(sales, "quarter")
    window_ends = ", ".join(
        f"add_months(quarter_start, {3 * offset})" for offset in range(quarters)
    )
    exploded = with_columns(dated, quarter_start=f"explode(array({window_ends}))")
    # Stage the small table of quarters so that it is broadcast in each subsequent pass.
    active_quarters = stage(dated.select("quarter_start").distinct(), "quarters")
    windowed = exploded.join(active_quarters, "quarter_start", "left_semi")
    estimates = classify_elasticity(
        estimate_elasticity(windowed, settings, [*PRODUCT_KEYS, "quarter_start"]),
        settings,
    )
    lag_expr = f"lag(struct(quarter_start, elasticity, elasticity_class)) {over(PRODUCT_KEYS, 'quarter_start')}"
    is_consecutive = "add_months(before.quarter_start, 3) = quarter_start"
    return with_columns(
        with_columns(estimates, before=lag_expr),
        previous_elasticity=f"if({is_consecutive}, before.elasticity, NULL)",
        class_changed=f"if({is_consecutive}, before.elasticity_class <> elasticity_class, NULL)",
    ).drop("before", "usable_steps")
