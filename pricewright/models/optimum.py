"""Revenue-maximising prices under linear demand, within the guardrails.

A relative price change ``r`` changes a product's units by the fraction ``elasticity * r``. Products with a
non-negative elasticity keep their current price, since the model would raise it without bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions.numeric import clamp
from pricewright.functions.sql import with_columns, named_columns
from pricewright.models.substitutes import PRODUCT_PAIR_KEY
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

_STEPS_PER_CHECK = 4


def constrained_price_optimum(
    demand: DataFrame, volume_slack: float = 0.05, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the prices that maximise category revenue while keeping units within ``volume_slack`` of current volume.

    The constraint reduces to one Lagrange multiplier per category, the shadow price of a unit. Given that
    value, each product's optimal price change has a closed form.
    """
    products = stage(_with_price_change_bounds(demand, settings), "price-ranges")
    with_shadow_prices = lookup_join(
        products, _solve_shadow_prices(products, volume_slack), ["category"]
    )
    optimal_change = clamp(
        "free_change - shadow_price / (2 * current_price)", "lowest", "highest"
    )
    return with_columns(
        with_shadow_prices, change=f"if(movable, {optimal_change}, 0)"
    ).selectExpr(
        "product_id",
        "category",
        "current_price",
        "current_price * (1 + change) AS optimal_price",
        "current_units * (1 + elasticity * change) AS expected_units",
    )


def joint_assortment_prices(
    demand: DataFrame,
    groups: DataFrame,
    cross_elasticities: DataFrame,
    max_diversion: float = 0.5,
    tolerance: float = 1e-5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the prices that maximise revenue for each group of substitutes, accounting for cannibalisation.

    ``standalone_price`` is the optimal price for the product alone, and ``diverted_units`` is the volume it
    gains from its substitutes' new prices. Cross elasticities from a few weeks are noisy, so negative ones
    are ignored and the rest are scaled down until together they offset at most ``max_diversion`` of a
    product's own-price effect. This makes the optimum unique, and each best-response iteration shrinks
    the distance to it by that factor.
    """
    if not 0 < max_diversion < 1:
        raise ValueError("max_diversion must lie between 0 and 1")
    products = with_columns(
        _with_price_change_bounds(demand, settings).join(
            groups.select("product_id", "group_id", "group_size"), "product_id"
        ),
        turnover="current_price * current_units",
        curvature="if(movable, -2 * elasticity * current_price * current_units, NULL)",
        standalone=clamp("free_change", "lowest", "highest"),
    )
    products = stage(products, "price-ranges")
    edges = stage(
        _cross_effects(products, cross_elasticities, max_diversion), "cross-effects"
    )

    changes = products.selectExpr(*PRODUCT_KEYS, "standalone AS change")
    max_steps = math.log(tolerance, max_diversion)
    for _ in range(math.ceil(max_steps / _STEPS_PER_CHECK)):
        previous_changes = changes
        for _ in range(_STEPS_PER_CHECK):
            changes = _best_responses(edges, changes)
        changes = stage(changes, "price-changes")
        unconverged = changes.join(
            previous_changes.toDF(*PRODUCT_KEYS, "before"), "product_id"
        ).where(f"abs(change - before) > {tolerance}")
        if unconverged.isEmpty():
            break

    diversion = (
        _join_neighbour_changes(edges, changes)
        .groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(diverted="sum(cross * other_change)"))
    )
    solution = with_columns(
        products.join(changes, "product_id", "left").join(
            diversion, "product_id", "left"
        ),
        change="coalesce(change, standalone)",
        diverted="coalesce(diverted, 0)",
    )
    expected_units = "greatest(0, current_units * (1 + elasticity * change + diverted))"
    return solution.selectExpr(
        "product_id",
        "category",
        "group_id",
        "group_size",
        "current_price",
        "current_units",
        "current_price * (1 + standalone) AS standalone_price",
        "current_price * (1 + change) AS joint_price",
        f"{expected_units} AS expected_units",
        "current_units * diverted AS diverted_units",
        f"current_price * (1 + change) * {expected_units} AS expected_revenue",
    )


def _with_price_change_bounds(demand: DataFrame, settings: Settings) -> DataFrame:
    """Add each product's price change bounds (``lowest``, ``highest``) and its unconstrained optimal change."""
    cap = settings.cap_pp / 100
    max_increase = clamp(
        f"{settings.cliff_factor} * cliff_price / current_price - 1", 0, cap
    )
    return with_columns(
        demand, movable="elasticity < 0 AND current_price > 0"
    ).selectExpr(
        "product_id",
        "category",
        "current_price",
        "current_units",
        "elasticity",
        "movable",
        f"if(movable, double(greatest({settings.floor_factor} - 1, -{cap})), 0) AS lowest",
        f"if(movable, {max_increase}, 0) AS highest",
        "if(movable, -(1 + elasticity) / (2 * elasticity), 0) AS free_change",
    )


def _solve_shadow_prices(products: DataFrame, volume_slack: float) -> DataFrame:
    """Find the shadow price closest to zero that keeps each category's volume change within the slack.

    The volume change is piecewise linear and non-decreasing in the shadow price, with a breakpoint wherever a product
    leaves or reaches a bound. A running sum over the breakpoints gives the whole curve, so no search is needed.
    """
    slope_change = "if(movable, -current_units * elasticity / (2 * current_price), 0)"
    breakpoints = (
        products.selectExpr(
            "category",
            f"""stack(3, 2 * current_price * (free_change - highest), {slope_change},
                         2 * current_price * (free_change - lowest), -{slope_change},
                         0D, 0D) AS (shadow_price, bend)""",
        )
        .groupBy("category", "shadow_price")
        .agg(*named_columns(bend="sum(bend)"))
    )
    curve = OrderedGroups.of(breakpoints, ["category"], ["shadow_price"]).running_sums(
        slope="bend", lag="bend * shadow_price"
    )
    volume_aggs = named_columns(
        least_units="sum(current_units * elasticity * highest)",
        slack=f"{volume_slack}D * sum(current_units)",
    )
    curve_points = with_columns(
        lookup_join(
            curve.frame(), products.groupBy("category").agg(*volume_aggs), ["category"]
        ),
        units="least_units + slope * shadow_price - lag",
    )

    def interpolate_shadow_price(target: str) -> str:
        """Build a SQL aggregate for the shadow price at which the curve reaches ``target``.

        The clamp guards against flat segments whose slope is non-zero only because of rounding error.
        """
        below_filter = f"FILTER (WHERE units < {target})"
        above_filter = f"FILTER (WHERE units >= {target})"
        crossing = f"max_by(shadow_price + try_divide({target} - units, slope), shadow_price) {below_filter}"
        return clamp(
            crossing,
            f"max(shadow_price) {below_filter}",
            f"min(shadow_price) {above_filter}",
        )

    unconstrained_units = "max(units) FILTER (WHERE shadow_price = 0)"
    shadow_price = f"""
        CASE WHEN {unconstrained_units} > max(slack) THEN {interpolate_shadow_price("slack")}
             WHEN {unconstrained_units} < -max(slack) THEN {interpolate_shadow_price("-slack")}
             ELSE 0
        END"""
    return curve_points.groupBy("category").agg(
        *named_columns(shadow_price=shadow_price)
    )


def _cross_effects(
    products: DataFrame, cross_elasticities: DataFrame, max_diversion: float
) -> DataFrame:
    """Return one row per product and substitute, with the product's bounds and three damped cross-price effects.

    ``cross`` is the product's elasticity to the substitute's price, ``gain`` is the substitute's revenue gain
    per unit of the product's price change, and ``coupling`` is the interaction coefficient of the two changes.
    """
    effects = lookup_join(
        cross_elasticities.where("cross_elasticity > 0"),
        products.select(*PRODUCT_KEYS, "turnover"),
        PRODUCT_KEYS,
    )
    bidirectional = effects.selectExpr(
        f"""stack(2, product_id, other_product_id, cross_elasticity, 0D,
                     other_product_id, product_id, 0D, turnover * cross_elasticity)
            AS ({", ".join(PRODUCT_PAIR_KEY)}, cross, gain)""",
        "turnover * cross_elasticity AS coupling",
    )
    terms = ("cross", "gain", "coupling")
    edges = stage(
        bidirectional.groupBy(*PRODUCT_PAIR_KEY).agg(
            *named_columns(**{term: f"sum({term})" for term in terms})
        ),
        "couplings",
    )

    coupling_totals = products.join(
        edges.groupBy(*PRODUCT_KEYS).agg(*named_columns(total="sum(coupling)")),
        "product_id",
    )
    damping_factors = with_columns(
        coupling_totals, damping=f"least(1, {max_diversion} * curvature / total)"
    )
    product_params = damping_factors.select(
        *PRODUCT_KEYS, "damping", "curvature", "free_change", "lowest", "highest"
    )
    substitute_damping = damping_factors.selectExpr(
        "product_id AS other_product_id", "damping AS other_damping"
    )
    edges_with_damping = lookup_join(
        lookup_join(edges, product_params, PRODUCT_KEYS),
        substitute_damping,
        ["other_product_id"],
    )
    return with_columns(
        edges_with_damping,
        **{term: f"{term} * least(damping, other_damping)" for term in terms},
    )


def _join_neighbour_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    return lookup_join(
        edges, changes.toDF("other_product_id", "other_change"), ["other_product_id"]
    )


def _best_responses(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the price change per product that maximises group revenue, holding its substitutes' changes fixed."""
    optimal_change = "max(free_change) + coalesce(sum(gain + coupling * other_change) / max(curvature), 0)"
    response_aggs = named_columns(
        change=clamp(optimal_change, "max(lowest)", "max(highest)")
    )
    return (
        _join_neighbour_changes(edges, changes)
        .groupBy(*PRODUCT_KEYS)
        .agg(*response_aggs)
    )
