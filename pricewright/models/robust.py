"""Log-log demand regression with Huber loss, which is robust to outliers such as bulk orders.

Sales are aggregated into *cells*, one per product, price and quantity, and fitted by iteratively reweighted
least squares (IRLS). Most products are fitted within a task, in batches of thousands. Products with too many
cells for one task use Spark aggregations, with the same initialization, updates and convergence criterion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from pricewright.distributed.hot_groups import get_hot_group_min_rows
from pricewright.distributed.joins import lookup_join
from pricewright.functions.numeric import zero_if_negligible
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.price_levels import trimmed_levels
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

TOLERANCE = 1e-10
_FIT_COLUMNS = ("sale_rows", "centre", "level", "slope", "loss")


def robust_demand_curve(
    sales: DataFrame, delta: float = 0.5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's Huber regression fit and loss. Residuals beyond ``delta`` are penalized linearly."""
    cells = stage(_prepare_cells(sales, settings), "demand-cells")
    # Cells fitted within a task must fit in memory, so the threshold is a row count, not a fraction of the table.
    large_products = (
        cells.groupBy(*PRODUCT_KEYS)
        .count()
        .where(f"count > {get_hot_group_min_rows(sales.sparkSession)}")
    )
    if large_products.isEmpty():
        fits = _fit_in_tasks(cells, delta)
    else:
        large_products = stage(large_products, "large-products")
        large_fits = _fit_across_tasks(
            stage(
                lookup_join(cells, large_products, PRODUCT_KEYS, "left_semi"),
                "large-cells",
            ),
            delta,
        )
        fits = _fit_in_tasks(
            lookup_join(cells, large_products, PRODUCT_KEYS, "left_anti"), delta
        ).unionByName(large_fits)
    return fits.selectExpr(
        *PRODUCT_KEYS,
        "sale_rows",
        "slope AS elasticity",
        "level - slope * centre AS intercept",
        f"{zero_if_negligible('loss', 1e-6)} AS total_loss",
    )


def fit_huber_lines(
    group_ids: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    counts: np.ndarray,
    delta: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a Huber regression per group and return the intercepts, slopes and losses. Group IDs are zero-based."""
    num_groups = int(group_ids.max(initial=-1)) + 1
    intercept = np.zeros(num_groups)
    slope = np.zeros(num_groups)
    loss = np.full(num_groups, np.inf)
    is_active, weights = np.ones(num_groups, dtype=bool), counts
    while is_active.any():
        group_sum = partial(np.bincount, group_ids, minlength=num_groups)
        sum_w, sum_x, sum_y, sum_xx, sum_xy = (
            group_sum(weights * term)[is_active] for term in (1, x, y, x * x, x * y)
        )
        slope[is_active] = (sum_xy - sum_x * sum_y / sum_w) / (
            sum_xx - sum_x * sum_x / sum_w
        )
        intercept[is_active] = (sum_y - slope[is_active] * sum_x) / sum_w

        abs_residual = np.abs(y - intercept[group_ids] - slope[group_ids] * x)
        clipped_residual = np.minimum(abs_residual, delta)
        new_loss = np.where(
            is_active,
            group_sum(
                counts * clipped_residual * (abs_residual - clipped_residual / 2)
            ),
            loss,
        )
        is_active, loss = _has_loss_improved(new_loss, loss), new_loss
        weights = counts * delta / np.maximum(abs_residual, delta)
        active_row_mask = is_active[group_ids]
        group_ids, x, y, counts, weights = (
            column[active_row_mask] for column in (group_ids, x, y, counts, weights)
        )
    return intercept, slope, loss


def _has_loss_improved[Losses: (np.ndarray, Column)](
    loss: Losses, previous_loss: Losses
) -> Losses:
    """Return whether the loss decreased by more than the convergence tolerance."""
    return loss < previous_loss * (1 - TOLERANCE) - TOLERANCE


def _prepare_cells(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the trimmed cells of products eligible for fitting. ``x`` is centred for numerical stability."""
    aggregations = named_columns(
        low="min(price)",
        high="max(price)",
        sale_rows="sum(sale_rows)",
        centre="sum(sale_rows * ln(price)) / sum(sale_rows)",
    )
    product_stats = (
        trimmed_levels(sales, settings).groupBy(*PRODUCT_KEYS).agg(*aggregations)
    )
    eligible_products = product_stats.where(
        f"sale_rows >= {settings.min_trimmed_sales} AND ln(low) < ln(high)"
    )
    cells = (
        ensure_weight_columns(sales)
        .groupBy(*PRODUCT_KEYS, "price", "quantity")
        .agg(*named_columns(copies="sum(weight)"))
    )
    return lookup_join(
        cells, eligible_products, PRODUCT_KEYS, condition="price BETWEEN low AND high"
    ).selectExpr(
        *PRODUCT_KEYS,
        "sale_rows",
        "centre",
        "ln(price) - centre AS x",
        "ln(quantity) AS y",
        "double(copies) AS copies",
    )


def _fit_in_tasks(cells: DataFrame, delta: float) -> DataFrame:
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_lists = batch["cells"]
            columns = (column.to_numpy() for column in cell_lists.flatten().flatten())
            fits = fit_huber_lines(
                cell_lists.value_parent_indices().to_numpy(), *columns, delta
            )
            yield pa.record_batch(
                [*batch.columns[:-1], *fits], names=[*PRODUCT_KEYS, *_FIT_COLUMNS]
            )

    aggregations = named_columns(cells="sort_array(collect_list(struct(x, y, copies)))")
    cells_by_product = cells.groupBy(*PRODUCT_KEYS, "sale_rows", "centre").agg(
        *aggregations
    )
    schema = with_columns(
        cells_by_product.drop("cells"), level="0D", slope="0D", loss="0D"
    ).schema.toNullable()
    return cells_by_product.mapInArrow(fit_batches, schema)


def _fit_across_tasks(cells: DataFrame, delta: float) -> DataFrame:
    """Run IRLS as one aggregation per iteration over unconverged products. Coefficients are initially null."""
    slope_sql = "(sum(w * x * y) - sum(w * x) * sum(w * y) / sum(w)) / (sum(w * x * x) - pow(sum(w * x), 2) / sum(w))"
    clipped_residual_sql = f"least(distance, {delta})"
    aggregations = named_columns(
        level="max(next_level)",
        slope="max(next_slope)",
        loss=f"sum(copies * {clipped_residual_sql} * (distance - {clipped_residual_sql} / 2))",
        previous_loss="max(loss)",
        next_level=f"(sum(w * y) - {slope_sql} * sum(w * x)) / sum(w)",
        next_slope=slope_sql,
    )
    is_active = isnull("previous_loss") | _has_loss_improved(
        col("loss"), col("previous_loss")
    )
    state_cols = ("next_level", "next_slope", "loss")
    active = with_columns(
        cells.select(*PRODUCT_KEYS).distinct(),
        **dict.fromkeys(state_cols, "double(NULL)"),
    )
    converged = None
    while not active.isEmpty():
        residuals = with_columns(
            lookup_join(cells, active, PRODUCT_KEYS),
            distance="abs(y - next_level - next_slope * x)",
        )
        weighted_cells = with_columns(
            residuals, w=f"copies * {delta} / greatest(distance, {delta})"
        )
        fits = weighted_cells.groupBy(*PRODUCT_KEYS, "sale_rows", "centre").agg(
            *aggregations
        )
        fits = stage(fits if converged is None else fits.union(converged), "huber-step")
        active = fits.where(is_active).select(*PRODUCT_KEYS, *state_cols)
        converged = fits.where(~is_active)
    return converged.select(*PRODUCT_KEYS, *_FIT_COLUMNS)
