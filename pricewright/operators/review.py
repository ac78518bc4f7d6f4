"""Audits and summaries for reviewing recommended prices before they go live."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions import exact
from pricewright.functions.sql import with_columns, case_when, literal, named_columns
from pricewright.operators import rules
from pricewright.operators.rules import CURRENT_PRICE, NEW_PRICE
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.settings import DEFAULTS, Settings


def audit_guardrails(
    priced_products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the intended price increases that were reduced or reversed by the price cliff ceiling.

    ``understated`` flags deep cuts that are labelled low risk.
    """
    outcomes = [
        (f"{NEW_PRICE} < {rules.price_floor_expr(settings)}", "deep_cut"),
        ("recommended_price < current_price", "cut"),
        ("recommended_price = current_price", "held"),
    ]
    capped = priced_products.where(
        f"total_adj_pp > 0 AND {rules.TARGET_PRICE} > {rules.cliff_ceiling_expr(settings)}"
    ).selectExpr(
        "product_id",
        "current_price",
        "total_adj_pp",
        "cliff_price",
        "recommended_price",
        "revenue_impact",
        "risk_level",
        f"{case_when(outcomes, 'smaller_raise')} AS outcome",
    )
    return with_columns(
        capped,
        understated=f"outcome = 'deep_cut' AND risk_level = {literal(rules.LOW_RISK)}",
    )


def decompose_revenue_impact(recommendations: DataFrame) -> DataFrame:
    """Decompose each revenue impact into a price effect, a volume effect and a ``baseline_gap``.

    The gap comes from valuing current units at an unweighted mean price, and exists even without
    a price change. Use ``net_impact``, which excludes it, for decisions.
    """
    price_effect = f"({NEW_PRICE} - {CURRENT_PRICE}) * current_units"
    volume_effect = f"{NEW_PRICE} * ({rules.NEW_UNITS} - current_units)"
    components = named_columns(
        baseline_gap=exact.double(
            f"{CURRENT_PRICE} * current_units - {exact.amount_to_decimal('current_revenue')}"
        ),
        price_effect=exact.double(price_effect),
        volume_effect=exact.double(volume_effect),
        net_impact=exact.double(f"{price_effect} + {volume_effect}"),
    )
    return recommendations.select("product_id", "action", "revenue_impact", *components)


def roll_up_portfolio(recommendations: DataFrame) -> DataFrame:
    """Roll up recommendations by category and action, with category subtotals and a grand total."""
    revenue = exact.amount_to_decimal("current_revenue")
    aggregates = named_columns(
        grain=case_when(
            [("grouping_id() = 0", "action"), ("grouping_id() = 1", "category")],
            "total",
        ),
        products="count(*)",
        high_risk_products=f"count_if(risk_level = {literal(rules.HIGH_RISK)})",
        current_revenue=f"sum({revenue})",
        expected_revenue=exact.total("expected_revenue"),
        revenue_impact=exact.total("revenue_impact"),
        moment=f"sum({rules.ELASTICITY} * {revenue})",
    )
    scaled_abs_elasticity = exact.round_quotient(
        "abs(moment) * 10000", "nullif(current_revenue, 0)"
    )
    return (
        recommendations.rollup("category", "action")
        .agg(*aggregates)
        .selectExpr(
            "grain",
            "category",
            "action",
            "products",
            "high_risk_products",
            f"{exact.double('current_revenue')} AS current_revenue",
            "expected_revenue",
            "revenue_impact",
            f"if(moment < 0, -1, 1) * {scaled_abs_elasticity} / 1e4 AS weighted_elasticity",
        )
    )


def compute_customer_price_exposure(
    orders: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Compute the cost of each customer's past orders at current and recommended prices.

    ``orders`` must have one row per order. ``hardest_hit_product`` is the product with the largest
    cost increase, or null if no cost increases.
    """
    purchases = (
        orders.where("user_id IS NOT NULL")
        .groupBy("user_id", *PRODUCT_KEYS)
        .agg(*named_columns(orders="count(*)", units="sum(quantity)"))
    )
    prices = recommendations.select(
        *PRODUCT_KEYS,
        *named_columns(
            old_cents=exact.cents("current_price"),
            new_cents=exact.cents("recommended_price"),
        ),
    )
    cost_delta = "units * (new_cents - old_cents)"
    exposure_aggs = named_columns(
        orders="sum(orders)",
        current_cost=exact.from_cents("sum(units * old_cents)"),
        recommended_cost=exact.from_cents("sum(units * new_cents)"),
        cost_change=exact.from_cents(f"sum({cost_delta})"),
        hardest_hit_product=f"min_by(product_id, struct(-{cost_delta}, product_id)) FILTER (WHERE {cost_delta} > 0)",
    )
    return (
        lookup_join(purchases, prices, PRODUCT_KEYS)
        .groupBy("user_id")
        .agg(*exposure_aggs)
    )
