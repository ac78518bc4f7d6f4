"""The price rule: derive a price, its projected impact, an action and a risk label from signals.

Each step adds columns to its input row by row, in exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.functions import exact
from pricewright.functions.numeric import clamp
from pricewright.functions.sql import with_columns, case_when, literal
from pricewright.operators.elasticity import (
    elasticity_class_case_expr,
    classify_elasticity,
)
from pricewright.operators.reports import rank_report
from pricewright.operators.signals import BONUS_COLUMNS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.schemas import RECOMMENDATIONS_SCHEMA

# Actions from the largest raise to the deepest cut, and risk labels from highest to lowest.
ACTIONS = ("RAISE PRICE", "SLIGHT RAISE", "MAINTAIN", "SLIGHT REDUCE", "REDUCE PRICE")
HIGH_RISK = "HIGH — monitor weekly"
REVIEW_RISK = "MEDIUM — review after 2 weeks"
CLIFF_RISK = "MEDIUM — approaching demand cliff"
LOW_RISK = "LOW — safe to implement"

# The rule's inputs as decimals.
CURRENT_PRICE = exact.price("current_price")
NEW_PRICE = exact.price("recommended_price")
CLIFF_PRICE = "CAST(cliff_price AS DECIMAL(14, 4))"
ELASTICITY = "CAST(elasticity AS DECIMAL(8, 4))"
NEW_UNITS = "CAST(expected_units AS BIGINT)"
TARGET_PRICE = f"({CURRENT_PRICE} * (100 + CAST(total_adj_pp AS DECIMAL(9, 4))) * 0.01)"


def apply_price_rule(signals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the recommended price, its projections and labels, keeping all intermediate columns."""
    return assess_prices(guarded_prices(signals, settings), settings)


def rank_recommendations(priced: DataFrame) -> DataFrame:
    """Select the recommendation output columns, ordered by descending revenue impact."""
    return rank_report(
        priced.selectExpr(*RECOMMENDATIONS_SCHEMA), "revenue_impact", ["product_id"]
    )


def get_top_recommendations(recommendations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` recommendations by revenue impact as a preview."""
    return rank_recommendations(recommendations).limit(top_n)


def guarded_prices(signals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute a capped adjustment and a ``recommended_price`` within the guardrails."""
    return apply_guardrails(
        cap_adjustment(add_price_adjustment(signals, settings), settings), settings
    )


def assess_prices(priced: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add projections and labels for ``recommended_price``, regardless of which rule produced it."""
    projected = project_revenue(project_volume(priced))
    return label_risk(
        label_action(classify_elasticity(projected, settings), settings), settings
    )


def add_price_adjustment(
    signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``base_pp`` by elasticity class and ``raw_adj_pp``. Bonuses are additive and do not compound."""
    base = exact.double(elasticity_class_case_expr(settings.base_pp, settings))
    bonuses = " + ".join(f"coalesce({bonus}, 0)" for bonus in BONUS_COLUMNS)
    return with_columns(signals, base_pp=base, raw_adj_pp=f"{base} + ({bonuses})")


def cap_adjustment(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``total_adj_pp``, the raw adjustment clamped to the cap in either direction."""
    return with_columns(
        df, total_adj_pp=clamp("raw_adj_pp", -settings.cap_pp, settings.cap_pp)
    )


def cliff_ceiling_expr(settings: Settings = DEFAULTS) -> str:
    """Return a decimal SQL expression for the highest price that a raise may reach."""
    return f"({CLIFF_PRICE} * {literal(settings.cliff_factor)})"


def price_floor_expr(settings: Settings = DEFAULTS) -> str:
    """Return a decimal SQL expression for the lowest price that a cut may reach."""
    return f"({CURRENT_PRICE} * {literal(settings.floor_factor)})"


def apply_guardrails(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``target_price`` and ``recommended_price``, limiting raises to the cliff ceiling and cuts to the floor.

    The floor does not apply to raises, so a cliff below the current price turns an intended raise into
    an unbounded cut. ``audit_guardrails`` lists those products.
    """
    raised_price = f"least({TARGET_PRICE}, {cliff_ceiling_expr(settings)})"
    reduced_price = f"greatest({TARGET_PRICE}, {price_floor_expr(settings)})"
    return with_columns(
        df,
        target_price=exact.double(TARGET_PRICE),
        recommended_price=exact.double(
            f"if(total_adj_pp > 0, {raised_price}, {reduced_price})", 2
        ),
    )


def projected_units_expr(old_price: str, new_price: str) -> str:
    """Return SQL for projected whole units: linear in the price change, non-negative, and 0 if the old price is 0."""
    scaled_units = f"greatest(0, current_units * ({old_price} + {ELASTICITY} * ({new_price} - {old_price})))"
    return exact.double(
        f"if({old_price} = 0, 0, {exact.round_quotient(scaled_units, old_price)})"
    )


def project_volume(df: DataFrame) -> DataFrame:
    """Add ``expected_units`` and ``pct_price_change``, the change as a fraction to six decimal places."""
    return with_columns(
        df,
        pct_price_change=exact.double(
            f"try_divide({NEW_PRICE} - {CURRENT_PRICE}, {CURRENT_PRICE})", 6
        ),
        expected_units=projected_units_expr(CURRENT_PRICE, NEW_PRICE),
    )


def project_revenue(df: DataFrame) -> DataFrame:
    """Add the price change, the expected revenue and its difference from the current revenue.

    The current price is an unweighted mean, so the impact is rarely zero even if the price is unchanged.
    ``decompose_revenue_impact`` separates that artefact from the real effects.
    """
    expected_revenue = f"{NEW_PRICE} * {NEW_UNITS}"
    return with_columns(
        df,
        price_change_abs=exact.double(f"{NEW_PRICE} - {CURRENT_PRICE}"),
        price_change_pct=exact.double(
            "CAST(pct_price_change AS DECIMAL(18, 6)) * 100", 2
        ),
        expected_revenue=exact.double(expected_revenue),
        revenue_impact=exact.double(
            f"{expected_revenue} - {exact.amount_to_decimal('current_revenue')}"
        ),
        demand_cliff_price=exact.double(CLIFF_PRICE, 2),
    )


def label_action(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``action``. A change exactly on a threshold gets the lower action."""
    conditions = (
        f"price_change_pct > {literal(threshold)}" for threshold in settings.action_cuts
    )
    return with_columns(
        df, action=case_when(zip(conditions, ACTIONS[:-1], strict=True), ACTIONS[-1])
    )


def label_risk(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``risk_level``, flagging large price changes on elastic products and prices near the cliff."""
    is_large_change = f"abs(pct_price_change) > {literal(settings.risky_move)}"
    cases = [
        (
            f"abs(elasticity) > {literal(settings.high_risk_elasticity)} AND {is_large_change}",
            HIGH_RISK,
        ),
        (
            f"abs(elasticity) > {literal(settings.medium_risk_elasticity)} AND {is_large_change}",
            REVIEW_RISK,
        ),
        (
            f"{NEW_PRICE} > {CLIFF_PRICE} * {literal(settings.near_cliff_factor)}",
            CLIFF_RISK,
        ),
    ]
    return with_columns(df, risk_level=case_when(cases, LOW_RISK))
