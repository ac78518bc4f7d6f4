"""Input signals for the price rule, with one row per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.functions import exact
from pricewright.functions.sql import (
    with_columns,
    case_when,
    literal,
    literal_double,
    named_columns,
)
from pricewright.operators.cliffs import demand_cliffs
from pricewright.operators.market import MarketRange
from pricewright.operators.sales import (
    PRODUCT_KEYS,
    WEIGHT_COLUMNS,
    ensure_weight_columns,
)
from pricewright.settings import DEFAULTS, Settings

METRIC_COLUMNS = (
    "category",
    "pack_size",
    "current_price",
    "current_revenue",
    "current_units",
)
BONUS_COLUMNS = ("trend_bonus_pp", "geo_bonus_pp", "comp_bonus_pp")

# Weighted sales columns needed to compute the signals, including a fresh elasticity estimate.
SIGNAL_INPUTS = (
    "product_id",
    "category",
    "pack_size",
    "order_id",
    "price",
    "quantity",
    "revenue",
    *WEIGHT_COLUMNS,
)


def pricing_signals(
    sales: DataFrame,
    model: DataFrame,
    products: DataFrame,
    market: MarketRange,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Return current metrics, elasticity, cliff price and three context bonuses for each group with sales."""
    demand = build_demand_signals(sales, model, settings, keys)
    signals = add_competitor_bonus(
        add_geo_bonus(add_trend_bonus(demand, products, settings), settings),
        market,
        settings,
    )
    return signals.selectExpr(
        *keys, *METRIC_COLUMNS, "elasticity", "cliff_price", *BONUS_COLUMNS
    )


def build_demand_signals(
    sales: DataFrame,
    model: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Build the signals derived from sales alone: current metrics, elasticity and cliff price."""
    metrics = join_elasticity(current_metrics(sales, keys), model, settings, keys)
    return join_cliff_price(
        metrics, demand_cliffs(sales, settings, keys), settings, keys
    )


def current_metrics(sales: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Aggregate all sales into baseline metrics for repricing. The mean price is not weighted by quantity.

    The same pass yields ``located_revenue`` and ``tier1_revenue`` for ``add_geo_bonus``.
    """
    metrics = named_columns(
        current_price=exact.mean_price("price", "weight", places=2),
        current_revenue=exact.total("revenue", "weight"),
        current_units="sum(quantity * weight)",
        located_revenue=exact.total("revenue", "located_weight"),
        tier1_revenue=exact.total("revenue", "tier1_weight"),
    )
    return (
        ensure_weight_columns(sales)
        .groupBy(*keys, "category", "pack_size")
        .agg(*metrics)
    )


def join_elasticity(
    metrics: DataFrame,
    model: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Add ``elasticity``, using the default where the model has no estimate."""
    joined = metrics.join(model.selectExpr(*keys, "elasticity"), list(keys), "left")
    return with_columns(
        joined,
        elasticity=f"coalesce(elasticity, {literal(settings.default_elasticity)})",
    )


def join_cliff_price(
    metrics: DataFrame,
    cliffs: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Add ``cliff_price``, using a multiple of the current price where no cliff was found."""
    joined = metrics.join(cliffs.selectExpr(*keys, "cliff_price"), list(keys), "left")
    default_cliff = exact.double(
        f"{exact.price('current_price')} * {literal(settings.default_cliff_multiple)}"
    )
    return with_columns(joined, cliff_price=f"coalesce(cliff_price, {default_cliff})")


def add_trend_bonus(
    metrics: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the bonus for a high-protein or plant-based product.

    Fails if a sold product has duplicate catalogue rows, which would double-count sales and make labels ambiguous.
    """
    listing_aggs = named_columns(
        listings="count(*)",
        trending="bool_or(is_high_protein = 1 OR is_plant_based = 1)",
    )
    joined = metrics.join(
        products.groupBy(*PRODUCT_KEYS).agg(*listing_aggs), "product_id", "left"
    )
    error_expr = "raise_error(concat('Product ', product_id, ' is sold but repeats in the catalogue'))"
    validated = joined.where(f"CASE WHEN listings > 1 THEN {error_expr} ELSE true END")
    bonus = case_when([("trending", settings.trend_bonus_pp)], 0)
    return with_columns(validated, trend_bonus_pp=bonus).drop("listings", "trending")


def add_geo_bonus(metrics: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the bonus where the Tier 1 share of revenue with a known location strictly exceeds the threshold."""
    threshold = f"{exact.amount_to_decimal('located_revenue')} * {literal(settings.tier1_share_pct)}"
    exceeds_tier1_share = (
        f"{exact.amount_to_decimal('tier1_revenue')} * 100 > {threshold}"
    )
    return with_columns(
        metrics,
        geo_bonus_pp=case_when([(exceeds_tier1_share, settings.geo_bonus_pp)], 0),
    )


def add_competitor_bonus(
    metrics: DataFrame, market: MarketRange, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the bonus for a price below the market's lower quartile, or the penalty above its upper quartile."""
    cases = [
        (
            f"current_price < {literal_double(market.lower_quartile)}",
            settings.below_market_pp,
        ),
        (
            f"current_price > {literal_double(market.upper_quartile)}",
            settings.above_market_pp,
        ),
    ]
    return with_columns(metrics, comp_bonus_pp=case_when(cases, 0))
