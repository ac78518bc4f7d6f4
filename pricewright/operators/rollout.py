"""Price rollout: publishable shelf prices and the measured effects of past price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions import exact
from pricewright.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_columns,
    over,
)
from pricewright.operators import rules
from pricewright.operators.rules import CURRENT_PRICE, NEW_PRICE
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage


def compute_shelf_prices(
    priced: DataFrame, step_cents: int = 50, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert recommendations to shelf prices that need no manual review, recomputing projections and labels.

    A shelf price is one cent under a multiple of ``step_cents``, so it ends in .49 or .99 by default.
    The recommendation is rounded towards the current price, which keeps it within the guardrails.
    The current price is kept, with the reason in ``decision``, if the cliff turned a raise into a cut,
    if a cut is projected to lose volume, or if no shelf price lies between the two prices.
    ``net_impact`` uses price times units on both sides, so it is zero for an unchanged price.
    """
    old_cents = exact.price_to_cents("current_price")
    new_cents = exact.price_to_cents("recommended_price")
    rounded_down, rounded_up = (
        f"({new_cents} + {shift}) div {step_cents} * {step_cents} - 1"
        for shift in (1, step_cents)
    )
    rounded = with_columns(
        priced,
        advised_price="recommended_price",
        nearest=exact.from_cents(
            f"if({new_cents} > {old_cents}, {rounded_down}, {rounded_up})"
        ),
    )
    hold_cases = [
        ("advised_price = current_price", "no_change_advised"),
        (
            "advised_price < current_price AND total_adj_pp > 0",
            "raise_blocked_by_cliff",
        ),
        ("advised_price < current_price AND elasticity > 0", "cut_would_lose_volume"),
        (
            "sign(nearest - current_price) <> sign(advised_price - current_price)",
            "move_too_small",
        ),
    ]
    with_decision = with_columns(rounded, decision=case_when(hold_cases, "repriced"))
    shelf_prices = with_columns(
        with_decision,
        recommended_price="if(decision = 'repriced', nearest, current_price)",
    )
    net_impact = f"{NEW_PRICE} * {rules.NEW_UNITS} - {CURRENT_PRICE} * current_units"
    return rules.assess_prices(shelf_prices, settings).selectExpr(
        "product_id",
        "current_price",
        "advised_price AS recommended_price",
        "recommended_price AS shelf_price",
        "decision",
        "expected_units",
        f"{exact.double(net_impact)} AS net_impact",
        "action",
        "risk_level",
    )


def estimate_price_change_effects(
    weekly: DataFrame, products: DataFrame, weeks: int = 4, min_change: float = 0.03
) -> DataFrame:
    """Detect sustained price changes and estimate the seasonally adjusted elasticity of each.

    A change is sustained if all ``weeks`` weekly median prices after it lie at least ``min_change`` beyond
    all those before it. The product's volume growth across the change is divided by that of the rest of
    its category, which is a difference in differences on the log scale. The elasticity is null unless the
    rest of the category has sales both before and after the change.
    """
    product_weeks = stage(
        weekly.join(products.select("product_id", "category"), "product_id"),
        "weekly-demand",
    )
    category_weeks = stage(
        product_weeks.groupBy("category", "week_start").agg(
            *named_columns(category_units="sum(units)")
        ),
        "category-weeks",
    )
    frames = {
        "before": f"{7 * weeks} PRECEDING AND 1 PRECEDING",
        "after": f"CURRENT ROW AND {7 * weeks - 1} FOLLOWING",
    }
    measures = {
        "weeks": "count(*)",
        "lowest": "min(median_price)",
        "highest": "max(median_price)",
        "price": "avg(median_price)",
        "units": "sum(units)",
        "others": "sum(category_units - units)",
    }
    window_exprs = {
        f"{name}_{period}": f"{measure} {over(PRODUCT_KEYS, 'unix_date(week_start)', frame=f'RANGE BETWEEN {frame}')}"
        for period, frame in frames.items()
        for name, measure in measures.items()
    }

    def price_gap_predicate(high_period: str, low_period: str) -> str:
        return f"{exact.price_to_decimal(f'lowest_{high_period}')} >= {exact.price_to_decimal(f'highest_{low_period}')} * (1 + {literal(min_change)})"

    changes = (
        with_columns(
            lookup_join(product_weeks, category_weeks, ["category", "week_start"]),
            **window_exprs,
        )
        .where(f"weeks_before = {weeks} AND weeks_after = {weeks}")
        .where(
            f"{price_gap_predicate('after', 'before')} OR {price_gap_predicate('before', 'after')}"
        )
    )
    return with_columns(
        changes, category_growth="nullif(try_divide(others_after, others_before), 0)"
    ).selectExpr(
        "product_id",
        "week_start AS change_week",
        "price_before",
        "price_after",
        "units_before",
        "units_after",
        "category_growth",
        "ln(units_after / units_before / category_growth) / ln(price_after / price_before) AS realised_elasticity",
    )
