"""Exact quantiles of a whole table, without a global sort or collecting it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from pricewright.functions.numeric import clamp, quantile_rank
from pricewright.functions.sql import (
    CUMULATIVE_FRAME,
    FULL_PARTITION_FRAME,
    with_columns,
    named_columns,
    over,
)


def exact_quantiles(
    df: DataFrame, column: str, levels: dict[str, float], accuracy: int = 20_000
) -> DataFrame:
    """Return one row with a column per level: the value at rank ``ceil(n * level)``, or null for empty input.

    An approximate sketch first bounds each quantile. Clamping every value to those bounds preserves the
    quantile but leaves only about ``8 / accuracy`` of the values distinct, and those are counted
    and ranked exactly.
    """
    values = df.selectExpr(f"{column} AS value").where("value IS NOT NULL")
    margin = 4 / accuracy
    bound_levels = [
        bound
        for level in levels.values()
        for bound in (max(0.0, level - margin), min(1.0, level + margin))
    ]
    bounds = values.agg(percentile_approx("value", bound_levels, accuracy)).scalar()
    clamped = [
        clamp("value", f"brackets[{2 * index}]", f"brackets[{2 * index + 1}]")
        for index in range(len(levels))
    ]
    counts = (
        values.withColumn("brackets", bounds)
        .selectExpr(f"array({', '.join(clamped)}) AS clamped")
        .selectExpr("posexplode(clamped) AS (place, value)")
        .groupBy("place", "value")
        .agg(*named_columns(copies="count(*)"))
    )
    ranked = with_columns(
        counts,
        last_rank=f"sum(copies) {over(['place'], 'value', frame=CUMULATIVE_FRAME)}",
        size=f"sum(copies) {over(['place'], 'value', frame=FULL_PARTITION_FRAME)}",
    )
    quantile_exprs = {
        name: f"min(value) FILTER (WHERE place = {index} AND last_rank >= {quantile_rank('size', level)})"
        for index, (name, level) in enumerate(levels.items())
    }
    return ranked.agg(*named_columns(**quantile_exprs))
