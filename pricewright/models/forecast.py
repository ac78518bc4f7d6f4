"""Seasonal baseline forecast of weekly units, used to monitor the effect of a price change.

A product's forecast is its recent weekly level times a seasonal lift: the ratio of its category's volume
in the target week to its volume in the base period, both taken a year earlier. Individual products are too
noisy to estimate seasonality, and the lifts of small categories are shrunk towards the overall lift.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions.sql import with_columns, literal, named_columns
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.sources.scratch import stage

WEEKS_PER_YEAR = 52

# Window length and weekly decay factor of the exponentially weighted mean used as the demand level.
LEVEL_WEEKS = 26
DECAY = 0.95

# Last year's volume is averaged over this many weeks on either side of the target week.
SMOOTHING = 2

# Weekly units at which a category's own lift and the overall lift have equal weight.
POOLING_UNITS = 1000


def weekly_demand_forecast(
    weekly: DataFrame, products: DataFrame, first_week: date, horizon: int = 8
) -> DataFrame:
    """Forecast ``horizon`` weeks from ``first_week`` (a Monday) using only earlier weeks, and join the actual units."""
    if first_week.weekday() != 0 or not 0 < horizon <= WEEKS_PER_YEAR - SMOOTHING:
        raise ValueError(
            f"A forecast starts on a Monday and covers 1 to {WEEKS_PER_YEAR - SMOOTHING} weeks"
        )
    weekly_units = weekly.selectExpr(
        *PRODUCT_KEYS,
        "units",
        f"int(datediff(week_start, {literal(first_week)}) div 7) AS week",
    )
    weekly_units = stage(
        weekly_units.join(products.select("product_id", "category"), "product_id"),
        "weekly-units",
    )
    history = weekly_units.where("week < 0")
    target_weeks_expr = f"explode(sequence(0, {horizon - 1})) AS target"

    levels = (
        history.groupBy(*PRODUCT_KEYS, "category")
        .agg(*named_columns(level=_demand_level(before=0)))
        .selectExpr("*", target_weeks_expr)
    )
    actuals = weekly_units.where("week >= 0").selectExpr(
        *PRODUCT_KEYS, "week AS target", "units"
    )
    return (
        lookup_join(
            levels, _seasonal_lifts(history, target_weeks_expr), ["category", "target"]
        )
        .join(actuals, [*PRODUCT_KEYS, "target"], "left")
        .selectExpr(
            *PRODUCT_KEYS,
            f"date_add({literal(first_week)}, 7 * target) AS week_start",
            "coalesce(units, 0) AS actual_units",
            "level * lift AS forecast_units",
        )
    )


def _demand_level(before: int) -> str:
    """Build a SQL aggregate for the exponentially weighted mean of units prior to week ``before``.

    After the first sale, weeks without sales count as zero.
    """
    age = f"({before} - 1 - week)"
    weeks_on_sale = f"greatest(1, least({LEVEL_WEEKS}, max({age}) + 1))"
    weighted_units = f"sum(if({age} BETWEEN 0 AND {LEVEL_WEEKS - 1}, units * pow({DECAY}, {age}), 0))"
    return f"{weighted_units} * (1 - {DECAY}) / (1 - pow({DECAY}, {weeks_on_sale}))"


def _seasonal_lifts(history: DataFrame, target_weeks_expr: str) -> DataFrame:
    """Compute the lift per category and target week, defaulting to 1 when there is no prior-year history."""
    last_year_aggs = named_columns(
        base=_demand_level(before=-WEEKS_PER_YEAR),
        reached=f"sum(if(abs(week - target + {WEEKS_PER_YEAR}) <= {SMOOTHING}, units, 0)) / {2 * SMOOTHING + 1}",
    )
    volumes = (
        history.groupBy("category", "week")
        .agg(*named_columns(units="sum(units)"))
        .selectExpr("*", target_weeks_expr)
    )
    category_stats = with_columns(
        volumes.groupBy("category", "target").agg(*last_year_aggs),
        reached="if(base > 0, reached, 0)",
    )
    overall_lifts = category_stats.groupBy("target").agg(
        *named_columns(overall="coalesce(try_divide(sum(reached), sum(base)), 1)")
    )
    return lookup_join(category_stats, overall_lifts, ["target"]).selectExpr(
        "category",
        "target",
        f"(reached + {POOLING_UNITS} * overall) / (base + {POOLING_UNITS}) AS lift",
    )
