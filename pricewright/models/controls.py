"""Synthetic controls for regional price tests (Abadie, Diamond and Hainmueller, 2010).

A price test in one state needs a counterfactual: what that state would have sold without the test. It is
estimated from a weighted combination of other states that has closely tracked the state's weekly demand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join, get_shuffle_partitions
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.trends import add_period_start
from pricewright.sources.scratch import stage

# Approximate number of test states fitted per task. Each task receives all weekly series of its category.
_FITS_PER_TASK = 64
_WEIGHTS_SCHEMA = "category string, test_state string, control_state string, weight double, fit_loss double"


def regional_test_controls(
    sales: DataFrame, min_weeks: int = 18, ridge: float = 0.01
) -> DataFrame:
    """Return each control state's ``weight`` and the fit loss per category and ``test_state``.

    State names are matched ignoring case and tabs. A state needs sales of the category in at least ``min_weeks``
    weeks. Its series is its units in each of the category's weeks, divided by their mean. Weights are non-negative
    and sum to 1. They minimise the mean squared tracking error plus ``ridge`` times the sum of squared weights.
    """
    state_sales = with_columns(
        add_period_start(sales, "week"), state=r"replace(lower(state), '\t')"
    ).where("state <> ''")
    weekly = state_sales.groupBy("category", "state", "week_start").agg(
        *named_columns(units="sum(quantity * weight)")
    )
    weekly = stage(weekly, "state-weeks")
    series_aggs = named_columns(
        points="collect_list(struct(unix_date(week_start) AS week, units))"
    )
    series = (
        weekly.groupBy("category", "state")
        .agg(*series_aggs)
        .where(f"size(points) >= {min_weeks}")
    )
    count_aggs = named_columns(
        weeks="count(DISTINCT week_start)",
        tasks=f"count(DISTINCT state) div {_FITS_PER_TASK} + 1",
    )
    replicated = lookup_join(
        series, weekly.groupBy("category").agg(*count_aggs), ["category"]
    ).selectExpr(
        "* EXCEPT (points)",
        "points.week",
        "points.units",
        "explode(sequence(0, tasks - 1)) AS task",
    )
    repartitioned = replicated.repartition(
        get_shuffle_partitions(sales.sparkSession), "category", "task"
    )
    return repartitioned.groupBy("category", "task").applyInPandas(
        lambda states: _fit_controls(states, ridge), _WEIGHTS_SCHEMA
    )


def solve_control_weights(
    differences: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Return the optimal weights and loss, given one row per control of weekly differences from the test series.

    The loss is w'Gw, where G is the Gram matrix of the rows divided by the number of weeks, plus the ridge term.
    Minimising v'Gv - 2 sum(v) over v >= 0 gives the same solution up to scale, and the Lawson-Hanson
    active-set method finds it exactly.
    """
    scaled = differences / np.sqrt(differences.shape[1])
    solution = np.zeros(len(differences))
    while (
        neg_gradient := np.where(solution > 0, 0, 1 - scaled @ (solution @ scaled))
    ).max() > 1e-8:
        support = np.append(np.flatnonzero(solution), neg_gradient.argmax())
        while True:
            candidate = np.linalg.solve(
                scaled[support] @ scaled[support].T + ridge * np.eye(len(support)),
                np.ones(len(support)),
            )
            if (candidate > 0).all():
                break
            # Step towards the candidate until the first weight reaches zero, then drop it from the support.
            nonpositive = np.flatnonzero(candidate <= 0)
            step_sizes = solution[support[nonpositive]] / (
                solution[support[nonpositive]] - candidate[nonpositive]
            )
            solution[support] += step_sizes.min() * (candidate - solution[support])
            solution[support[nonpositive[step_sizes.argmin()]]] = 0
            support = support[solution[support] > 0]
        solution = np.zeros(len(differences))
        solution[support] = candidate
    return solution / solution.sum(), 1 / solution.sum()


def _fit_controls(states: pd.DataFrame, ridge: float) -> pd.DataFrame:
    states = states.sort_values("state", ignore_index=True)
    category, num_weeks, task_index, num_tasks = states.loc[
        0, ["category", "weeks", "task", "tasks"]
    ]
    all_weeks = np.unique(np.concatenate(states.week))
    series = np.zeros((len(states), num_weeks))
    for row, sale_weeks, units in zip(series, states.week, states.units, strict=True):
        row[np.searchsorted(all_weeks, sale_weeks)] = units
    series /= series.mean(axis=1, keepdims=True)

    rows = []
    for test_index in (
        range(task_index, len(states), num_tasks) if len(states) > 1 else ()
    ):
        weights, loss = solve_control_weights(
            np.delete(series, test_index, axis=0) - series[test_index], ridge
        )
        controls = zip(states.state.drop(test_index), weights, strict=True)
        rows += [
            (category, states.state[test_index], control, weight, loss)
            for control, weight in controls
        ]
    return pd.DataFrame(
        rows, columns=["category", "test_state", "control_state", "weight", "fit_loss"]
    )
