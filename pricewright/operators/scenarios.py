"""Scenario analysis: run the price rule with alternative policies, prices, models, channels or input data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join, get_shuffle_partitions
from pricewright.functions import exact
from pricewright.functions.sql import with_columns, case_when, literal, over
from pricewright.operators import rules
from pricewright.operators.elasticity import (
    estimate_elasticity,
    estimate_segment_elasticity,
)
from pricewright.operators.market import MarketRange
from pricewright.operators.price_levels import trim_price_outliers
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.operators.signals import pricing_signals
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

_OUTCOME_COLUMNS = (
    "recommended_price",
    "expected_units",
    "revenue_impact",
    "action",
    "risk_level",
)


def build_default_policies(settings: Settings = DEFAULTS) -> dict[str, Settings]:
    """Return the given settings as the standard policy, plus cautious and bold variants."""
    return {
        "cautious": replace(settings, base_pp=(5, 3, 0, -3), cap_pp=5),
        "standard": settings,
        "bold": replace(settings, base_pp=(25, 15, 0, -25), cap_pp=30),
    }


def compare_policies(signals: DataFrame, policies: Mapping[str, Settings]) -> DataFrame:
    """Price each product under each named policy, evaluating the signals only once."""
    signals = stage(signals, "signals")
    policy_results = (
        rules.apply_price_rule(signals, policy).selectExpr(
            "product_id",
            f"{literal(name)} AS policy",
            "total_adj_pp",
            *_OUTCOME_COLUMNS,
        )
        for name, policy in policies.items()
    )
    return reduce(DataFrame.unionByName, policy_results)


def build_what_if_grid(
    demand: DataFrame,
    changes_pct: Sequence[int] = range(-20, 21, 2),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project units and revenue for each trial price change, flagging the highest-revenue one the cliff allows.

    Ties are broken by the smaller absolute change, then in favour of the price cut.
    """
    # Repartition before the explode to avoid shuffling the much larger set of trial rows.
    by_product = demand.repartition(
        get_shuffle_partitions(demand.sparkSession), *PRODUCT_KEYS
    )
    trials = with_columns(
        by_product.selectExpr(
            "*", f"explode(array({', '.join(map(str, changes_pct))})) AS change_pct"
        ),
        trial_price=exact.double(
            f"{rules.CURRENT_PRICE} * (100 + change_pct) * 0.01", 2
        ),
        expected_units=rules.projected_units_expr("100", "(100 + change_pct)"),
    )
    projected = with_columns(
        trials.selectExpr(
            "product_id", "change_pct", "trial_price", "expected_units", "cliff_price"
        ),
        expected_revenue=exact.double(
            f"{exact.price('trial_price')} * {rules.NEW_UNITS}"
        ),
        allowed=f"change_pct <= 0 OR {exact.price('trial_price')} <= {rules.cliff_ceiling_expr(settings)}",
    )
    rank_window = over(
        PRODUCT_KEYS,
        "allowed DESC",
        "expected_revenue DESC",
        "abs(change_pct)",
        "change_pct",
    )
    return with_columns(
        projected.drop("cliff_price"),
        is_best=f"row_number() {rank_window} = 1 AND allowed",
    )


def compare_with_stored_model(
    signals: DataFrame, stored_model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare recommendations from a stored model and from fresh elasticities on the same signals."""
    fresh = rules.apply_price_rule(signals, settings).selectExpr(
        *signals.columns,
        "elasticity AS fresh_elasticity",
        "recommended_price AS fresh_price",
        "action AS fresh_action",
    )
    with_stored_elasticity = with_columns(
        fresh.join(
            stored_model.selectExpr(*PRODUCT_KEYS, "elasticity AS stored"),
            "product_id",
            "left",
        ),
        in_model="stored IS NOT NULL",
        elasticity=f"coalesce(stored, {literal(settings.default_elasticity)})",
    )
    return rules.apply_price_rule(with_stored_elasticity, settings).selectExpr(
        "product_id",
        "in_model",
        "elasticity",
        "recommended_price",
        "revenue_impact",
        "action",
        "risk_level",
        "fresh_elasticity",
        "fresh_price",
        "fresh_action",
    )


def compute_outlier_sensitivity(
    sales: DataFrame,
    products: DataFrame,
    market: MarketRange,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each product's recommendation with and without price outliers.

    Normally only the elasticity is protected from outliers. The current price and the cliff are not.
    """
    model = stage(estimate_elasticity(sales, settings), "estimates")
    keys = [*PRODUCT_KEYS, "is_trimmed"]
    trimmed_sales = trim_price_outliers(sales, settings).selectExpr(
        *sales.columns, "true AS is_trimmed"
    )
    combined_sales = sales.selectExpr("*", "false AS is_trimmed").unionByName(
        trimmed_sales
    )
    shared_model = model.selectExpr("*", "explode(array(false, true)) AS is_trimmed")
    signals = pricing_signals(
        combined_sales, shared_model, products, market, settings, keys
    )
    recommendation_struct = (
        "struct(current_price, demand_cliff_price, recommended_price, action)"
    )
    paired = with_columns(
        rules.apply_price_rule(signals, settings),
        trimmed=f"lead({recommendation_struct}) {over(PRODUCT_KEYS, 'is_trimmed')}",
    )
    return paired.where("NOT is_trimmed").selectExpr(
        "product_id",
        "current_price",
        "recommended_price",
        "action",
        "trimmed.current_price AS trimmed_current_price",
        "trimmed.demand_cliff_price AS trimmed_cliff_price",
        "trimmed.recommended_price AS trimmed_recommended_price",
        "trimmed.action AS trimmed_action",
        "trimmed.action <> action AS action_changed",
    )


def recommend_segment_prices(
    sales: DataFrame,
    segment: str,
    products: DataFrame,
    market: MarketRange,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend a price per product and value of a segment column such as ``channel``.

    Sparse segments fall back to the product's elasticity, then the default; ``elasticity_source`` records which.
    """
    keys = [*PRODUCT_KEYS, segment]
    segmented = sales.where(f"{segment} IS NOT NULL")
    segment_model, product_model = estimate_segment_elasticity(sales, segment, settings)
    with_segment_elasticity = (
        segmented.select(*keys)
        .distinct()
        .join(segment_model.selectExpr(*keys, "elasticity AS own"), keys, "left")
    )
    candidates = with_columns(
        lookup_join(with_segment_elasticity, product_model, PRODUCT_KEYS, "left"),
        elasticity="coalesce(own, overall_elasticity)",
    )
    source = case_when(
        [("own IS NOT NULL", segment), ("overall_elasticity IS NOT NULL", "product")],
        "default",
    )
    model = stage(with_columns(candidates, elasticity_source=source), "estimates")

    priced = rules.apply_price_rule(
        pricing_signals(segmented, model, products, market, settings, keys), settings
    )
    return priced.join(model.select(*keys, "elasticity_source"), keys).selectExpr(
        *keys,
        "current_price",
        "current_units",
        "elasticity",
        "elasticity_source",
        "demand_cliff_price",
        *_OUTCOME_COLUMNS,
    )
