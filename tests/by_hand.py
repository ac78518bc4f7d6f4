"""Simple reference implementations used to verify the distributed versions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from pricewright.settings import DEFAULTS, Settings


def elasticity(
    sales: Sequence[tuple[float, int]], settings: Settings = DEFAULTS
) -> float | None:
    """Estimate price elasticity from (price, quantity) pairs that are already sorted by price."""
    rows = np.asarray(sales, dtype=float)
    ranks = (
        math.ceil(round(quantile * len(rows), 9))
        for quantile in (settings.trim_low, settings.trim_high)
    )
    min_price, max_price = (rows[max(rank, 1) - 1, 0] for rank in ranks)
    bands = np.array_split(
        rows[(rows[:, 0] >= min_price) & (rows[:, 0] <= max_price)], settings.bands
    )
    slopes, weights = [], []
    for lower, upper in pairwise(bands):
        if (
            len(upper) >= settings.min_band_orders
            and upper[:, 0].mean() - lower[:, 0].mean() > 1e-9
        ):
            slope = math.log(upper[:, 1].sum() / lower[:, 1].sum()) / math.log(
                upper[:, 0].mean() / lower[:, 0].mean()
            )
            slopes.append(np.clip(slope, -settings.step_limit, settings.step_limit))
            weights.append(len(upper))
    if not slopes:
        return None
    limit = settings.elasticity_limit
    return round(float(np.clip(np.average(slopes, weights=weights), -limit, limit)), 4)


def parse_csv_fields(line: str) -> list[str] | None:
    """Parse a CSV line into fields one character at a time. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields
