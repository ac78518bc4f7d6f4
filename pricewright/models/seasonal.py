"""Category elasticity of weekly volume, controlling for product and seasonality.

Unlike the banded estimate, weekly volume also reflects purchase frequency. The model has product and
week fixed effects and is solved exactly in one pass: demeaning each product's series removes the product
effects, leaving a small linear system with one equation per week. Tasks compute partial sums of that
system, so a category's rows are never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions.numeric import zero_if_negligible
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.price_levels import price_bounds
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.operators.trends import weekly_demand
from pricewright.settings import DEFAULTS, Settings

# Minimum residual sum of squares of log price needed to separate the price effect from the fixed effects.
MIN_PRICE_VARIATION = 0.01

# Ids of the non-week matrix terms. Weeks use their start date in epoch days, so they sort before these.
_PRICE, _UNITS, _PRODUCTS, _PRODUCT_WEEKS = range(1 << 30, (1 << 30) + 4)


def seasonal_category_elasticity(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each category's elasticity from product-weeks whose median price is within the trimming bounds."""
    bounds = price_bounds(sales, settings, [*PRODUCT_KEYS, "category"])
    weekly = lookup_join(
        weekly_demand(sales),
        bounds,
        PRODUCT_KEYS,
        condition="median_price BETWEEN p5 AND p95",
    )
    point = (
        "struct(unix_date(week_start) AS week, ln(median_price) AS x, ln(units) AS y)"
    )
    series = weekly.groupBy("category", *PRODUCT_KEYS).agg(
        *named_columns(series=f"sort_array(collect_list({point}))")
    )
    fitted = (
        series.select("category", "series.week", "series.x", "series.y")
        .mapInPandas(
            _cross_products, "category string, first int, second int, value double"
        )
        .groupBy("category", "first", "second")
        .agg(*named_columns(value="sum(value)"))
        .groupBy("category")
        .applyInPandas(
            _solve_elasticity,
            "category string, products bigint, product_weeks bigint, elasticity double",
        )
    )
    return with_columns(fitted, elasticity=zero_if_negligible("elasticity", 1e-6))


def _cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the upper triangle of Z'Z, where Z holds week indicators, log price and log units, demeaned per product."""
    for batch in batches:
        for category, products in batch.groupby("category"):
            lengths = products["week"].map(len).to_numpy()
            product_idx = np.repeat(np.arange(len(products)), lengths)
            weeks, week_idx = np.unique(
                np.concatenate(products["week"].to_list()), return_inverse=True
            )
            values = [
                np.concatenate(products[column].to_list()) for column in ("x", "y")
            ]
            demeaned = np.array(
                [
                    value - (np.bincount(product_idx, value) / lengths)[product_idx]
                    for value in values
                ]
            )

            has_sales = np.zeros((len(products), len(weeks)))
            has_sales[product_idx, week_idx] = 1
            week_gram = np.diag(has_sales.sum(axis=0)) - has_sales.T @ (
                has_sales / lengths[:, None]
            )
            week_sums = np.array([np.bincount(week_idx, value) for value in demeaned])
            matrix = np.zeros((len(weeks) + 4, len(weeks) + 4))
            matrix[:-2, :-2] = np.block(
                [[week_gram, week_sums.T], [week_sums, demeaned @ demeaned.T]]
            )
            matrix[-2:, -2:] = np.diag([len(products), lengths.sum()])

            terms = np.concatenate([weeks, [_PRICE, _UNITS, _PRODUCTS, _PRODUCT_WEEKS]])
            rows, cols = np.nonzero(np.triu(matrix))
            yield pd.DataFrame(
                {
                    "category": category,
                    "first": terms[rows],
                    "second": terms[cols],
                    "value": matrix[rows, cols],
                }
            )


def _solve_elasticity(entries: pd.DataFrame) -> pd.DataFrame:
    """Partial out the week fixed effects, then regress residual log units on residual log price."""
    terms = np.unique([*entries["first"], *entries["second"], _PRICE, _UNITS])
    rows = np.searchsorted(terms, entries["first"])
    cols = np.searchsorted(terms, entries["second"])
    matrix = np.zeros((len(terms), len(terms)))
    matrix[rows, cols] = matrix[cols, rows] = entries["value"]

    weeks, values = slice(-4), slice(-4, -2)
    # Week effects are only identified up to a constant, so the system is singular by design.
    week_effects = np.linalg.lstsq(
        matrix[weeks, weeks], matrix[weeks, values], rcond=1e-12
    )[0]
    price_variation, covariation = (
        matrix[values, values] - matrix[values, weeks] @ week_effects
    )[0]
    return pd.DataFrame(
        {
            "category": entries["category"][:1],
            "products": int(matrix[-2, -2]),
            "product_weeks": int(matrix[-1, -1]),
            "elasticity": (
                covariation / price_variation
                if price_variation >= MIN_PRICE_VARIATION
                else np.nan
            ),
        }
    )
