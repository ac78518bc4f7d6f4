"""Price elasticity of demand, estimated from the log-log slopes between adjacent price bands.

Bands have equal sale counts, so the estimate measures how order quantity responds to price, not
purchase frequency. Pass ``keys`` to estimate at another grain, such as persona, channel or period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions import exact
from pricewright.functions.numeric import clamp
from pricewright.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_columns,
    over,
)
from pricewright.operators.bands import summarize_bands, assign_equal_count_bands
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

# Class labels, in ascending order of absolute elasticity.
ELASTICITY_CLASSES = ("INELASTIC", "MODERATELY ELASTIC", "ELASTIC", "HIGHLY ELASTIC")

MODEL_COLUMNS = (
    "product_id",
    "category",
    "elasticity",
    "estimation_confidence",
    "avg_price",
    "total_revenue",
    "total_units",
)

# Weighted sales columns required by the estimate and by the full model, respectively.
ESTIMATE_INPUTS = ("product_id", "order_id", "price", "quantity", "weight")
MODEL_INPUTS = (*ESTIMATE_INPUTS, "category", "revenue")


def product_elasticity(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the elasticity model, with one row of ``MODEL_COLUMNS`` per product that has an estimate."""
    return join_product_totals(
        estimate_elasticity(sales, settings), compute_product_totals(sales)
    )


def estimate_elasticity(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Compute ``elasticity`` and ``estimation_confidence`` for each group.

    Groups with too few sales or only one distinct price are omitted.
    """
    return weighted_elasticity(
        compute_elasticity_steps(sales, settings, keys), settings, keys
    )


def estimate_segment_elasticity(
    sales: DataFrame, segment_col: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return estimates per product and non-null segment, and ``overall_elasticity`` per product, in a single pass."""
    expanded_sales = with_columns(
        sales, **{segment_col: f"explode(array_distinct(array({segment_col}, NULL)))"}
    )
    estimates = stage(
        estimate_elasticity(expanded_sales, settings, [*PRODUCT_KEYS, segment_col]),
        "estimates",
    )
    overall = estimates.where(f"{segment_col} IS NULL").selectExpr(
        *PRODUCT_KEYS, "elasticity AS overall_elasticity"
    )
    return estimates.where(f"{segment_col} IS NOT NULL"), overall


def compute_elasticity_steps(
    sales: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Compute the elasticity between each pair of adjacent price bands in each group."""
    bands = summarize_bands(
        assign_equal_count_bands(sales, settings, keys), settings, keys
    )
    return step_elasticity(pair_adjacent_bands(bands, keys), settings, keys)


def pair_adjacent_bands(
    bands: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Add the adjacent higher price band as the struct ``dearer``, dropping bands that have none."""
    next_band = f"lead(struct(price_band, band_price, band_qty, band_orders, highest_price)) {over(keys, 'price_band')}"
    return with_columns(bands, dearer=next_band).where(
        "dearer.price_band = price_band + 1"
    )


def step_elasticity(
    band_pairs: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Compute the clamped log-log slope of each band pair, using the smaller order count as its weight.

    The slope is null if the mean prices are equal. Because bands are sorted by price, this happens exactly
    when both contain the same single price, which can be checked without rounding error.
    """
    # The lower bound keeps the denominator positive when two different means round to the same double.
    log_price_ratio = (
        "greatest(log1p((dearer.band_price - band_price) / band_price), 1e-300)"
    )
    slope = clamp(
        f"ln(dearer.band_qty / band_qty) / {log_price_ratio}",
        -settings.step_limit,
        settings.step_limit,
    )
    return band_pairs.selectExpr(
        *keys,
        "price_band AS lower_band",
        f"if(dearer.highest_price > lowest_price, {slope}, NULL) AS step_elasticity",
        "least(band_orders, dearer.band_orders) AS step_weight",
    )


def weighted_elasticity(
    steps: DataFrame, settings: Settings = DEFAULTS, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Compute each group's weighted mean step elasticity, total weight and step count.

    The mean is clamped and rounded to four decimal places.
    """
    # Round to 12 places first to remove floating-point error from the logs, so exact ties round away from zero.
    weighted_mean = "round(sum(step_elasticity * step_weight) / sum(step_weight), 12)"
    aggregates = named_columns(
        elasticity=f"round({clamp(weighted_mean, -settings.elasticity_limit, settings.elasticity_limit)}, 4)",
        estimation_confidence="sum(step_weight)",
        usable_steps="count(*)",
    )
    return steps.where("step_elasticity IS NOT NULL").groupBy(*keys).agg(*aggregates)


def compute_product_totals(sales: DataFrame) -> DataFrame:
    """Compute mean price, revenue and units per product over all sales, including outliers."""
    aggregates = named_columns(
        avg_price=exact.mean_price("price", "weight", places=2),
        total_revenue=exact.total("revenue", "weight"),
        total_units="sum(quantity * weight)",
    )
    return (
        ensure_weight_columns(sales).groupBy(*PRODUCT_KEYS, "category").agg(*aggregates)
    )


def join_product_totals(estimates: DataFrame, totals: DataFrame) -> DataFrame:
    """Join estimates to product totals and select ``MODEL_COLUMNS``."""
    return estimates.join(totals, "product_id").selectExpr(*MODEL_COLUMNS)


def elasticity_class_case_expr(
    values: Sequence[str | float], settings: Settings, elasticity: str = "elasticity"
) -> str:
    """Build a CASE expression that maps absolute elasticity to its class's entry in ``values``."""
    conditions = (
        f"abs({elasticity}) < {literal(threshold)}" for threshold in settings.class_cuts
    )
    return case_when(zip(conditions, values[:-1], strict=True), values[-1])


def classify_elasticity(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``elasticity_class`` column."""
    return with_columns(
        df, elasticity_class=elasticity_class_case_expr(ELASTICITY_CLASSES, settings)
    )


def most_price_sensitive(
    model: DataFrame, top: int = 15, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``top`` products by absolute elasticity, in descending order."""
    classified = classify_elasticity(
        model.selectExpr("product_id", "category", "elasticity"), settings
    )
    return classified.orderBy(F.abs("elasticity").desc(), "product_id").limit(top)
