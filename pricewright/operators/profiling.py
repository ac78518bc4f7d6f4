"""Summary statistics for sanity-checking recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from pricewright.functions import exact
from pricewright.functions.numeric import zero_if_negligible
from pricewright.functions.sql import with_columns, named_columns

LABEL_COLUMNS = ("elasticity_class", "action", "risk_level")

# Elasticity is clamped to [-3, 3] and rounded to four places, so it has at most 60,001 distinct values.
# This bounds the exact percentile's aggregation state regardless of the number of products.
_QUARTILES = "percentile(elasticity, array(0.25, 0.5, 0.75))"
_STATISTICS = {
    "count": exact.double("count(elasticity)"),
    "mean": exact.mean("elasticity"),
    "std": "stddev_samp(elasticity)",
    "min": "min(elasticity)",
    "25%": f"{_QUARTILES}[0]",
    "50%": f"{_QUARTILES}[1]",
    "75%": f"{_QUARTILES}[2]",
    "max": "max(elasticity)",
}


def profile_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return label counts, most frequent first in each section, followed by elasticity summary statistics."""
    profile = count_labels(recommendations).unionByName(
        describe_elasticity(recommendations)
    )
    section_order = array_position(lit([*LABEL_COLUMNS, "elasticity"]), col("section"))
    statistic_order = array_position(lit(list(_STATISTICS)), col("item"))
    return profile.orderBy(section_order, statistic_order, desc("figure"), "item")


def count_labels(
    recommendations: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Count occurrences of each non-null label (``item``) in each column (``section``)."""
    labels = recommendations.unpivot([], list(columns), "section", "item").where(
        "item IS NOT NULL"
    )
    return labels.groupBy("section", "item").agg(
        *named_columns(figure=exact.double("count(*)"))
    )


def describe_elasticity(recommendations: DataFrame) -> DataFrame:
    """Return elasticity count, mean, sample standard deviation, min, max and interpolated quartiles, one per row."""
    summary = recommendations.agg(*named_columns(**_STATISTICS)).unpivot(
        [], None, "item", "figure"
    )
    return with_columns(summary, figure=zero_if_negligible("figure", 1e-12)).selectExpr(
        "'elasticity' AS section", "*"
    )
