"""Sales reports by category, persona, geography and occasion, plus a market price comparison.

Set ``folded`` when the weighted sales are pre-aggregated with no dimensions beyond the report's own. Each
order then has one row per report group, so counting orders avoids the extra shuffle of a distinct count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions import exact
from pricewright.functions.sql import named_columns
from pricewright.operators.market import compute_market_average
from pricewright.operators.sales import ensure_weight_columns

# The dimensions that the reports group by, and all weighted sales columns that they require.
REPORT_LABELS = ("persona", "state", "tier_rank", "occasion")
REPORT_INPUTS = (
    "order_id",
    "user_id",
    "category",
    *REPORT_LABELS,
    "price",
    "quantity",
    "revenue",
    "weight",
)

_REVENUE = exact.total("revenue", "weight")
_MEAN_PRICE = exact.mean_price("price", "weight", places=2)

# Each report's sort measure and tie-breaker columns.
REPORT_SORT_KEYS = {
    "category_performance": ("revenue", ("category",)),
    "persona_spend": ("revenue", ("persona",)),
    "top_geographies": ("revenue", ("state", "tier_rank")),
    "occasion_volume": ("revenue", ("occasion",)),
    "category_vs_market": ("our_avg_price", ("category",)),
}

# Schema of the unioned reports: each column's type and its source columns in the individual reports.
_UNION_COLUMNS = {
    "label": ("string", ("category", "persona", "state", "occasion")),
    "tier_rank": ("int", ("tier_rank",)),
    "volume": ("bigint", ("orders", "customers", "units")),
    "revenue": ("double", ("revenue",)),
    "avg_price": ("double", ("avg_price", "avg_price_paid", "our_avg_price")),
    "market_avg_price": ("double", ("market_avg_price",)),
}


def rank_report(
    report: DataFrame, measure: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Sort by ``measure`` descending, then by ``tie_breakers``."""
    return report.orderBy(desc(measure), *tie_breakers)


def category_performance(sales: DataFrame, folded: bool = False) -> DataFrame:
    """Return order count, revenue and mean price per category, highest revenue first."""
    report = _summarise(
        sales,
        ["category"],
        orders=_order_count_expr(folded),
        revenue=_REVENUE,
        avg_price=_MEAN_PRICE,
    )
    return rank_report(report, *REPORT_SORT_KEYS["category_performance"])


def persona_spend(sales: DataFrame) -> DataFrame:
    """Return customer count, revenue and mean price per non-null persona, highest revenue first."""
    customer_count = "count(DISTINCT user_id)"
    report = _summarise(
        sales,
        ["persona"],
        customers=customer_count,
        revenue=_REVENUE,
        avg_price_paid=_MEAN_PRICE,
    )
    return rank_report(report, *REPORT_SORT_KEYS["persona_spend"])


def aggregate_revenue_by_geography(sales: DataFrame, folded: bool = False) -> DataFrame:
    """Return order count and revenue per state and city tier, highest revenue first. Null states are excluded."""
    report = _summarise(
        sales,
        ["state", "tier_rank"],
        orders=_order_count_expr(folded),
        revenue=_REVENUE,
    )
    return rank_report(report, *REPORT_SORT_KEYS["top_geographies"])


def top_geographies(sales: DataFrame, top: int = 15, folded: bool = False) -> DataFrame:
    """Return the ``top`` combinations of state and city tier by revenue."""
    return aggregate_revenue_by_geography(sales, folded).limit(top)


def occasion_volume(sales: DataFrame) -> DataFrame:
    """Return units and revenue per non-null purchase occasion, highest revenue first."""
    report = _summarise(
        sales, ["occasion"], units="sum(quantity * weight)", revenue=_REVENUE
    )
    return rank_report(report, *REPORT_SORT_KEYS["occasion_volume"])


def category_vs_market(sales: DataFrame, competitors: DataFrame) -> DataFrame:
    """Return each category's mean price, highest first, alongside the overall market mean."""
    report = _summarise(sales, ["category"], our_avg_price=_MEAN_PRICE)
    comparison = report.withColumn(
        "market_avg_price", compute_market_average(competitors).scalar()
    )
    return rank_report(comparison, *REPORT_SORT_KEYS["category_vs_market"])


def build_insight_reports(
    sales: DataFrame, competitors: DataFrame
) -> dict[str, DataFrame]:
    """Build all five sorted reports, keyed by name."""
    return {
        "category_performance": category_performance(sales),
        "persona_spend": persona_spend(sales),
        "top_geographies": top_geographies(sales),
        "occasion_volume": occasion_volume(sales),
        "category_vs_market": category_vs_market(sales, competitors),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports under a common schema and number the rows within each report."""
    combined = reduce(
        DataFrame.unionByName,
        (_align_report_schema(name, report) for name, report in reports.items()),
    )
    ordered = OrderedGroups.of(
        combined, ["report"], ["-coalesce(revenue, avg_price)", "label", "tier_rank"]
    )
    return (
        ordered.running_sums(row_rank="1")
        .frame()
        .selectExpr("report", "row_rank", *_UNION_COLUMNS)
    )


def _order_count_expr(folded: bool) -> str:
    return "count(order_id)" if folded else "count(DISTINCT order_id)"


def _summarise(sales: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    return (
        ensure_weight_columns(sales)
        .where(f"{keys[0]} IS NOT NULL")
        .groupBy(*keys)
        .agg(*named_columns(**measures))
    )


def _align_report_schema(name: str, report: DataFrame) -> DataFrame:
    report_columns = report.columns
    select_exprs = [
        f"CAST({next((source for source in sources if source in report_columns), 'NULL')} AS {data_type}) AS {column}"
        for column, (data_type, sources) in _UNION_COLUMNS.items()
    ]
    return report.selectExpr(f"'{name}' AS report", *select_exprs)
