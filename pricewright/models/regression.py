"""Least-squares regression of log quantity on log price, fitted on each product's trimmed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions.numeric import clamp, zero_if_negligible
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.price_levels import trimmed_levels
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

_SXX = "sum(sale_rows * dx * dx)"
_SXY = "sum(sale_rows * dx * dy)"


def demand_curve_regression(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the slope, intercept and slope standard error for each product with enough sales at two or more prices."""
    levels = _centred_levels(sales, settings)
    levels = lookup_join(
        levels,
        levels.groupBy(*PRODUCT_KEYS).agg(
            *named_columns(slope=f"try_divide({_SXY}, {_SXX})")
        ),
        PRODUCT_KEYS,
    )
    # Sum the squared residuals directly to avoid catastrophic cancellation in Syy - Sxy^2 / Sxx on a close fit.
    residual_sum_squares = "sum(scatter + sale_rows * pow(dy - slope * dx, 2))"
    fit_aggs = named_columns(
        sale_rows="sum(sale_rows)",
        elasticity=zero_if_negligible("max(slope)", 1e-6),
        intercept=zero_if_negligible("max(mean_y - slope * mean_x)", 1e-6),
        std_error=zero_if_negligible(
            f"sqrt(try_divide({residual_sum_squares}, (sum(sale_rows) - 2) * {_SXX}))",
            1e-6,
        ),
    )
    fitted = levels.where("slope IS NOT NULL").groupBy(*PRODUCT_KEYS).agg(*fit_aggs)
    return fitted.where(f"sale_rows >= {settings.min_trimmed_sales}")


def pooled_elasticity(
    sales: DataFrame,
    products: DataFrame,
    prior_strength: float = 1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate an elasticity for every catalogue product by shrinking its slope towards the category slope.

    The category prior has weight ``prior_strength``, in units of squared log-price variation, so a product
    with no sales or a single price gets the category estimate.
    """
    moments = (
        _centred_levels(sales, settings)
        .groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(sxx=_SXX, sxy=_SXY))
    )
    product_moments = products.select("product_id", "category").join(
        moments, "product_id", "left"
    )
    product_moments = stage(
        product_moments.fillna(0.0, ["sxx", "sxy"]), "price-moments"
    )
    category_priors = product_moments.groupBy("category").agg(
        *named_columns(prior="coalesce(try_divide(sum(sxy), sum(sxx)), 0)")
    )
    shrunk_slope = f"(sxy + {prior_strength} * prior) / (sxx + {prior_strength})"
    estimate_columns = named_columns(
        category_elasticity=zero_if_negligible("prior", 1e-9),
        own_weight=zero_if_negligible(f"sxx / (sxx + {prior_strength})", 1e-9),
        elasticity=zero_if_negligible(
            clamp(shrunk_slope, -settings.elasticity_limit, settings.elasticity_limit),
            1e-9,
        ),
    )
    return lookup_join(product_moments, category_priors, ["category"]).select(
        "product_id", "category", *estimate_columns
    )


def _centred_levels(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return each trimmed price level's log price and mean log quantity, centred on the product's means.

    ``scatter`` is the within-level sum of squared deviations of log quantity.
    """
    sum_y = "sum(weight * ln(quantity))"
    sum_y_squared = "sum(weight * pow(ln(quantity), 2))"
    levels = trimmed_levels(
        sales,
        settings,
        y=f"{sum_y} / sum(weight)",
        scatter=f"if(min(quantity) = max(quantity), 0, greatest(0, {sum_y_squared} - pow({sum_y}, 2) / sum(weight)))",
    )
    product_aggs = named_columns(
        mean_x="sum(sale_rows * ln(price)) / sum(sale_rows)",
        mean_y="sum(sale_rows * y) / sum(sale_rows)",
        prices="count(*)",
    )
    levels = stage(levels.drop("last_rank", "group_rows"), "trimmed-levels")
    with_means = lookup_join(
        levels, levels.groupBy(*PRODUCT_KEYS).agg(*product_aggs), PRODUCT_KEYS
    )
    return with_columns(
        with_means, dx="if(prices > 1, ln(price) - mean_x, 0)", dy="y - mean_y"
    )
